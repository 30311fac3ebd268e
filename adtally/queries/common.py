"""Shared helpers for creating stores from input tables and reading query results."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import day_start
from adtally.schemas import EVENTS
from adtally.scratch import new_scratch_path
from adtally.session import run_concurrently
from adtally.sources.dataset import table_path
from adtally.sources.store import Store

# Default processing timestamp for output rows, fixed so that results are reproducible.
RUN_TIME = datetime(2025, 11, 15, tzinfo=UTC)

# Default arrival-time cutoff for splitting events into two batches.
BATCH_CUTOFF = datetime(2025, 11, 1, tzinfo=UTC)


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def create_store_with_events(spark: SparkSession, folder: str) -> Store:
    """Create a store whose event log is seeded with the events in ``folder``."""
    store = create_empty_store(spark)
    store.events.adopt(table_path(folder, "ad_events"))
    return store


def create_store_with_rollups(
    spark: SparkSession, folder: str, events: str | None = None
) -> Store:
    """Create a store seeded with the prior rollups and events in ``folder``.

    If given, ``events`` overrides the path of the events table.
    """
    store = create_empty_store(spark)
    store.events.adopt(events or table_path(folder, "ad_events"))
    run_concurrently(
        spark,
        lambda: store.daily.adopt(table_path(folder, "prior_daily")),
        lambda: store.hourly.adopt(table_path(folder, "prior_hourly")),
    )
    return store


def read_appended_events(store: Store, *position_cols: Column) -> DataFrame:
    """Read the events appended by ingestion, with ``position_cols`` as the leading columns."""
    supplied_id = F.when(F.col("id_supplied"), F.col("event_id")).alias("supplied_id")
    return store.events.read(adopted=False).select(
        *position_cols, supplied_id, *EVENTS.names
    )


def union_daily_and_hourly(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Union the daily and hourly delivery metrics, adding a ``grain`` column to distinguish them."""
    count_cols = ["impressions", "clicks"]
    bucket_start = day_start("event_date")
    daily_metrics = daily.select(
        F.lit("day"), "campaign_id", bucket_start, *count_cols, "total_spend"
    )
    hourly_metrics = hourly.select(
        F.lit("hour"), "campaign_id", "event_hour", *count_cols, "spend"
    )
    return daily_metrics.union(hourly_metrics).toDF(
        "grain", "campaign_id", "bucket_start", *count_cols, "spend"
    )
