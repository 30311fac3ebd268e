"""Hadoop FileSystem helpers for small metadata files on local disk, HDFS or an object store."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, class_name)


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local disk or network mount, not HDFS or an object store."""
    return get_filesystem_and_path(spark, path)[0].getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, which is independent of the working directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_existing_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, raising ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    return qualify_path(spark, path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def list_partition_values(spark: SparkSession, folder: str) -> list[str]:
    """List the values of ``column=value`` partitions directly under ``folder``, if it exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name.partition("=")[2] for name in names if "=" in name)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    create_file(spark, path, json.dumps(content, indent=1).encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raises ``FileExistsError`` if ``path`` already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    _, temp_path = get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{path} was already written by another job")


class Journal:
    """Append-only commit log of immutable JSON records, one file per version, starting at 1.

    A job writes its data first and then commits the record that references it. Data referenced by
    the journal is therefore complete, and a job that fails before committing publishes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def last_number(self) -> int:
        """Return the latest version, or 0. Exponential search keeps this fast for long journals."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, version: int | None = None) -> dict[str, Any]:
        """Read the record at ``version``, defaulting to the latest. Version 0 is empty."""
        version = self.last_number() if version is None else version
        return read_json(self.spark, self._file(version)) if version else {}

    def add(self, record: dict[str, Any], after: int) -> int:
        """Commit ``record`` as version ``after + 1``. Fails if another writer created it first."""
        create_json(self.spark, self._file(after + 1), record)
        return after + 1

    def _file(self, version: int) -> str:
        return f"{self.path}/{version:010d}.json"
