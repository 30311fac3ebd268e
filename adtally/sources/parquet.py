"""Helpers for reading and writing Parquet directories. All writes are append-only."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from adtally.session import defaulting
from adtally.sources import files

# The default timestamp encoding has no statistics, which prevents row group skipping on time filters.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Opening files dominates a small write to many partitions, so spread it across several tasks.
_PARTITIONED_WRITE_SETTINGS = {
    **_WRITE_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


def parquet_settings(
    spark: SparkSession, partitioned: bool = False
) -> AbstractContextManager:
    """Return a context manager that applies the write settings this library's readers expect."""
    return defaulting(
        spark, _PARTITIONED_WRITE_SETTINGS if partitioned else _WRITE_SETTINGS
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).filter("false")


def conform_to_schema(rows: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Select ``fields`` from ``rows`` in order, casting each to its declared type."""
    casts = [
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
    ]
    return rows.selectExpr(*casts)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving files under ``path``, oldest first."""
    if not files.exists(spark, path):
        files.make_folder(spark, path)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    file_number: Column | None = None,
    **options: str | int,
) -> None:
    """Append ``rows`` to ``path``, passing any extra ``options`` to the writer.

    Partitioned writes are rebalanced: a small partition produces one file, and a large one is split
    across tasks by size. If ``file_number`` is given, it determines which rows share a file instead.
    ``sort_by`` sorts rows within each file so that filters on those columns can skip row groups.
    """
    with parquet_settings(rows.sparkSession, bool(partition_by)):
        if file_number is not None:
            rows = rows.repartition(*partition_by, file_number)
        elif partition_by:
            rows = rows.hint("rebalance", *partition_by)
        if sort_by:
            rows = rows.sortWithinPartitions(*partition_by, *sort_by)
        rows.write.mode("append").options(**options).partitionBy(*partition_by).parquet(
            path
        )
