"""Event-time and arrival-time helpers for incremental jobs: watermarks, dates and batches."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import (
    from_micros,
    timestamp_literal,
    ceil_to_hour,
    utc_date,
)
from adtally.operators.ordering import with_previous_row
from adtally.schemas import AMOUNT


def get_max_timestamp(df: DataFrame, time_column: str) -> datetime | None:
    """Return the maximum value of ``time_column``, or ``None`` if there are no rows."""
    return from_micros(df.agg(F.unix_micros(F.max(time_column))).first()[0])


def count_rows_by_date(
    df: DataFrame, date_column: str = "event_date"
) -> dict[str, int]:
    """Return row counts keyed by ISO date. Only one row per date is collected to the driver."""
    counts = df.groupBy(date_column).count()
    return dict(counts.select(F.col(date_column).cast("string"), "count").collect())


def get_distinct_dates(df: DataFrame) -> list[str]:
    """Return the distinct ``event_date`` values as sorted ISO strings."""
    return sorted(count_rows_by_date(df))


def filter_by_arrival_time(
    events: DataFrame, watermark: datetime | None, until: datetime | None = None
) -> DataFrame:
    """Return events with ``watermark < created_at <= until``, regardless of event time."""
    if watermark is not None:
        events = events.filter(F.col("created_at") > timestamp_literal(watermark))
    if until is not None:
        events = events.filter(F.col("created_at") <= timestamp_literal(until))
    return events


def summarize_hourly_batches(events: DataFrame) -> DataFrame:
    """Summarize the batches in which an hourly schedule would have extracted ``events``.

    An event belongs to the first run at or after its arrival. Each non-empty run reports its
    previous and next watermarks and how many days and campaign-days the rollups would recompute.
    """
    run_at = ceil_to_hour(F.col("created_at")).alias("run_at")
    daily_stats = events.groupBy(
        run_at, utc_date("event_time").alias("event_date")
    ).agg(
        F.max("created_at").alias("next_mark"),
        F.count("*").alias("events"),
        F.sum("bid_price").alias("spend"),
        F.count_distinct("campaign_id").alias("campaigns"),
    )
    runs = daily_stats.groupBy("run_at").agg(
        F.max("next_mark").alias("next_mark"),
        F.sum("events").alias("batch_events"),
        F.sum("spend").cast(AMOUNT).alias("spend"),
        F.count("*").alias("dates_touched"),
        F.min("event_date").alias("oldest_date"),
        F.sum("campaigns").alias("keys_touched"),
    )
    previous_watermark = F.col("previous.next_mark").alias("previous_mark")
    return with_previous_row(runs, ["run_at"]).select(
        "run_at", previous_watermark, *runs.columns[1:]
    )
