"""Incremental event extracts, stored as numbered batches with a watermark for the next run."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.timeline import filter_by_arrival_time, get_max_timestamp
from adtally.schemas import EVENTS
from adtally.sources import files
from adtally.sources.parquet import write_parquet


class ExtractStore:
    """Stores immutable batches so that downstream steps and retries read identical rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._taken = files.Journal(spark, f"{path}/taken")

    def last_number(self) -> int:
        """Return the latest batch number, or 0 if there are no batches."""
        return self._taken.last_number()

    def mark(self) -> datetime | None:
        """Return the watermark: the maximum ``created_at`` extracted so far."""
        watermark = self._taken.read().get("next_mark")
        return None if watermark is None else datetime.fromisoformat(watermark)

    def take(
        self,
        events: DataFrame,
        after: datetime | None = None,
        until: datetime | None = None,
    ) -> int:
        """Write events ingested after the watermark as the next batch and return its number.

        ``after`` overrides the stored watermark. While ingestion is running, set ``until`` slightly
        in the past: rows become visible some time after their ``created_at``, and the watermark
        must not advance past them. The watermark advances once the batch is written, and does not
        advance if the batch is empty.
        """
        after = after or self.mark()
        return self.add(filter_by_arrival_time(events, after, until), after)

    def add(self, batch_df: DataFrame, watermark: datetime | None) -> int:
        """Write the next batch, advancing ``watermark`` to its maximum ``created_at`` if later."""
        previous_batch = self.last_number()
        batch_dir = f"batches/{uuid.uuid4().hex}"
        write_parquet(batch_df.select(*EVENTS.names), f"{self.path}/{batch_dir}")
        next_watermark = (
            get_max_timestamp(
                filter_by_arrival_time(self._read([batch_dir]), watermark), "created_at"
            )
            or watermark
        )
        record = {
            "folder": batch_dir,
            "next_mark": next_watermark and next_watermark.isoformat(),
        }
        return self._taken.add(record, after=previous_batch)

    def read(self, first_batch: int, last_batch: int | None = None) -> DataFrame:
        """Read ``first_batch``, or all batches from ``first_batch`` to ``last_batch`` inclusive."""
        batch_numbers = range(first_batch, (last_batch or first_batch) + 1)
        return self._read(
            [self._taken.read(number)["folder"] for number in batch_numbers]
        )

    def _read(self, batch_dirs: list[str]) -> DataFrame:
        return self.spark.read.schema(EVENTS).parquet(
            *[f"{self.path}/{name}" for name in batch_dirs]
        )
