"""Long-term archive of raw events, partitioned by UTC event date as ``year=/month=/day=``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from adtally.functions.clock import utc_date
from adtally.operators.admission import filter_new_events
from adtally.schemas import EVENTS
from adtally.scratch import workspace
from adtally.sources import files
from adtally.sources.parquet import create_empty_df, write_parquet

_PARTITION_COLUMNS = {"year": F.year, "month": F.month, "day": F.dayofmonth}
_SCHEMA = StructType(
    [*EVENTS, *(StructField(name, IntegerType()) for name in _PARTITION_COLUMNS)]
)

# The (year, month, day) values of a partition, or a prefix of them.
_DayPartition = tuple[int, ...]


class Archive:
    """Deduplicated event archive. Late-arriving events are appended to existing partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, events: DataFrame) -> None:
        """Append the ``events`` that are not yet archived, so retrying a batch is idempotent."""
        event_date = utc_date("event_time")
        with workspace(self.spark) as staging_dir:
            if self._days() and not (existing_events := self._around(events)).isEmpty():
                events = filter_new_events(events, existing_events, staging_dir)
            output_df = events.select(
                *EVENTS.names,
                *[
                    extract(event_date).alias(name)
                    for name, extract in _PARTITION_COLUMNS.items()
                ],
            )
            write_parquet(output_df, self.path, list(_PARTITION_COLUMNS))

    def read(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read events in the inclusive date range, without listing files in other partitions."""
        return self._read(
            *[day and (day.year, day.month, day.day) for day in (start_date, end_date)]
        )

    def inventory(self) -> DataFrame:
        """Return summary statistics for each daily partition."""
        partition_cols = [
            F.col(name).alias(f"archive_{name}") for name in _PARTITION_COLUMNS
        ]
        by_partition = self.read().groupBy(*partition_cols)
        return by_partition.agg(
            F.count("*").alias("archived_events"),
            F.count_distinct("event_id").alias("distinct_ids"),
            F.sum("bid_price").alias("spend"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )

    def _days(self) -> list[_DayPartition]:
        partitions = [()]
        for _level in _PARTITION_COLUMNS:
            child_values = {
                prefix: files.list_partition_values(self.spark, self._folder(prefix))
                for prefix in partitions
            }
            partitions = [
                (*prefix, int(value))
                for prefix, values in child_values.items()
                for value in values
            ]
        return partitions

    def _folder(self, partition: _DayPartition) -> str:
        return "/".join(
            [
                self.path,
                *(
                    f"{name}={value}"
                    for name, value in zip(_PARTITION_COLUMNS, partition)
                ),
            ]
        )

    def _read(
        self, start: _DayPartition | None, end: _DayPartition | None
    ) -> DataFrame:
        partitions = [
            day for day in self._days() if (start or day) <= day <= (end or day)
        ]
        if not partitions:
            return create_empty_df(self.spark, _SCHEMA)
        reader = self.spark.read.schema(_SCHEMA).option("basePath", self.path)
        return reader.parquet(*map(self._folder, partitions))

    def _around(self, events: DataFrame) -> DataFrame:
        """Return archived events that could be duplicates of ``events``; empty for a new batch.

        Files from earlier batches are skipped using their ``created_at`` statistics.
        """
        date_bounds = [utc_date(agg_func("event_time")) for agg_func in (F.min, F.max)]
        *partition_bounds, min_created_at_micros = events.agg(
            *[
                F.array(*[extract(day) for extract in _PARTITION_COLUMNS.values()])
                for day in date_bounds
            ],
            F.unix_micros(F.min("created_at")),
        ).first()
        if min_created_at_micros is None:
            return create_empty_df(self.spark, _SCHEMA)
        min_created_at = F.timestamp_micros(F.lit(min_created_at_micros))
        return self._read(*map(tuple, partition_bounds)).filter(
            F.col("created_at") >= min_created_at
        )
