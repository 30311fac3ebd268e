"""Replay a stored table through a streaming job, for backfills and test runs."""

import math
import uuid
from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adtally.schemas import TIMESTAMP
from adtally.scratch import new_scratch_path
from adtally.session import run_concurrently
from adtally.sources import files
from adtally.sources.parquet import read_parquet, stream_parquet, write_parquet
from adtally.streaming.runner import await_streams

DEFAULT_NUM_BATCHES = 3

Delivery = Callable[[], None]


def split_into_batches(
    df: DataFrame, order_by: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of ``order_by`` with roughly equal row counts.

    ``order_by`` must be a non-null numeric or timestamp column. Equal values share a batch. Each
    batch skips row groups outside its range, so a table sorted on it is scanned about once in total.
    """
    is_timestamp = df.schema[order_by].dataType == TIMESTAMP
    to_numeric, from_numeric = (
        (F.unix_micros, F.timestamp_micros) if is_timestamp else (F.col, F.lit)
    )
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(to_numeric(order_by), percentiles, 100)).first()[0]
        or []
    )
    exceeds_bounds = [
        F.col(order_by) > from_numeric(F.lit(bound))
        for bound in sorted(set(upper_bounds[:-1]))
    ]
    return [
        df.filter(a & ~b)
        for a, b in pairwise([F.lit(True), *exceeds_bounds, F.lit(False)])
    ]


def stage_deliveries(
    spark: SparkSession, batches: list[DataFrame], landing_dir: str
) -> list[Delivery]:
    """Stage ``batches`` and return callbacks, in order, that each deliver one to ``landing_dir``.

    All batches are written concurrently to underscore-prefixed paths, which streaming reads ignore.
    Delivery renames a batch to a partition of ``landing_dir``, so batch readers can also find it.
    """
    files.make_folder(spark, landing_dir)
    batches_by_id = {uuid.uuid4().hex: batch_df for batch_df in batches}
    write_tasks = [
        partial(write_parquet, batch_df, f"{landing_dir}/_{batch_id}")
        for batch_id, batch_df in batches_by_id.items()
    ]
    run_concurrently(spark, *write_tasks)
    return [
        partial(
            files.rename,
            spark,
            f"{landing_dir}/_{batch_id}",
            f"{landing_dir}/delivery=d{batch_id}",
        )
        for batch_id in batches_by_id
    ]


def replay(
    df: DataFrame,
    order_by: str,
    landing_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Deliver ``df`` to ``landing_dir`` in batches, running a streaming query after each one.

    ``start_query`` must start a query that terminates once it has caught up. The query never runs
    during a delivery, so it sees complete batches in order on any file system.
    """
    stream_df = stream_parquet(df.sparkSession, landing_dir, df.schema)
    for deliver in stage_deliveries(
        df.sparkSession, split_into_batches(df, order_by), landing_dir
    ):
        deliver()
        await_streams(start_query(stream_df))


def prepare_stream_source(
    spark: SparkSession, path: str, schema: StructType
) -> tuple[str, int]:
    """Return a source path and a files-per-trigger limit to stream a table in several batches.

    Intended for jobs that do not depend on input order. A table with enough files is streamed in
    place; otherwise, the columns in ``schema`` are first copied into smaller files.
    """
    df = read_parquet(spark, path, schema)
    if len(df.inputFiles()) < DEFAULT_NUM_BATCHES:
        path = new_scratch_path(spark, "replay")
        write_parquet(
            df, path, maxRecordsPerFile=math.ceil(df.count() / DEFAULT_NUM_BATCHES)
        )
        df = read_parquet(spark, path, schema)
    return path, max(math.ceil(len(df.inputFiles()) / DEFAULT_NUM_BATCHES), 1)
