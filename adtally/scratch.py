"""Materialize intermediate results in shared storage so they survive executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from adtally.session import MissingSettingError, is_local
from adtally.sources import files
from adtally.sources.parquet import write_parquet


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise MissingSettingError(
            "Set spark.checkpoint.dir to a folder that all executors reach"
        )
    return _get_local_scratch_dir()


@cache
def _get_local_scratch_dir() -> str:
    folder = tempfile.mkdtemp(prefix="adtally-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory for one step's staged tables and delete it on exit."""
    folder = new_scratch_path(spark, "work")
    files.make_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def stage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table and return a DataFrame that reads it.

    Spark has accurate size statistics for a staged table. In a join it is broadcast only if it is
    under ``spark.sql.autoBroadcastJoinThreshold``; a larger one is shuffled, and adaptive query
    execution then splits the skewed partitions of the other side.
    """
    spark = rows.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "stage")
    )
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and sort order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()
