"""Queries that compute, persist, refresh and validate rollups."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import reconciliation, rollups
from adtally.operators.rollup_rules import rollup_violations
from adtally.plans import refresh
from adtally.queries.common import (
    RUN_TIME,
    union_daily_and_hourly,
    create_empty_store,
    create_store_with_events,
    create_store_with_rollups,
)
from adtally.session import run_concurrently
from adtally.sources.archive import Archive
from adtally.sources.dataset import read_events, read_table, table_path


def campaign_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delivery metrics, prices and distinct devices per campaign and UTC day."""
    return rollups.campaign_daily(read_events(spark, folder))


def campaign_daily_local(
    spark: SparkSession, folder: str, *, zone: str = "America/New_York"
) -> DataFrame:
    """Compute the daily rollup using day boundaries in the reporting time zone."""
    return rollups.campaign_daily(read_events(spark, folder), zone)


def campaign_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate impressions, clicks and spend per campaign and UTC hour."""
    return rollups.campaign_hourly(read_events(spark, folder))


def publisher_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delivery metrics per campaign, publisher and UTC day."""
    return rollups.publisher_daily(read_events(spark, folder))


def advertiser_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delivery metrics and active campaign counts per advertiser and UTC day."""
    return rollups.advertiser_daily(read_events(spark, folder))


def daily_upsert(
    spark: SparkSession, folder: str, *, now: datetime = RUN_TIME
) -> DataFrame:
    """Upsert every campaign-day in the event log into the prior daily table and return it."""
    store = create_store_with_events(spark, folder)
    store.daily.adopt(table_path(folder, "prior_daily"))
    refresh.refresh_daily(store, now)
    return store.daily.read()


def hourly_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every campaign-hour in the event log into the prior hourly table and return it."""
    store = create_store_with_events(spark, folder)
    store.hourly.adopt(table_path(folder, "prior_hourly"))
    refresh.refresh_hourly(store)
    return store.hourly.read()


def refresh_cycle(
    spark: SparkSession, folder: str, *, now: datetime = RUN_TIME
) -> DataFrame:
    """Run a full refresh of the prior daily and hourly rollups and return their union."""
    store = create_store_with_rollups(spark, folder)
    refresh.refresh(store, now, tables=refresh.CAMPAIGN_TABLES)
    return union_daily_and_hourly(store.daily.read(), store.hourly.read())


def incremental_refresh(
    spark: SparkSession, folder: str, *, now: datetime = RUN_TIME
) -> DataFrame:
    """Refresh only the campaign-days with newly arrived events and return the daily table."""
    store = create_store_with_events(spark, folder)
    store.daily.adopt(table_path(folder, "prior_daily"))
    refresh.refresh_incremental(store, now)
    return store.daily.read()


def archive_backfill(
    spark: SparkSession,
    folder: str,
    *,
    start_date: date = date(2025, 10, 18),
    end_date: date = date(2025, 10, 24),
) -> DataFrame:
    """Backfill a date range from the archive into the prior daily table and return it."""
    store = create_empty_store(spark)
    archive = Archive(spark, f"{store.root}/archive")
    run_concurrently(
        spark,
        lambda: archive.add(read_events(spark, folder)),
        lambda: store.daily.adopt(table_path(folder, "prior_daily")),
    )
    refresh.backfill_days(store, archive, start_date, end_date)
    return store.daily.read().drop("updated_at")


def rollup_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily and hourly rows that violate reporting database constraints, with reasons."""
    events = read_events(spark, folder)
    return rollup_violations(
        rollups.campaign_daily(events), rollups.campaign_hourly(events)
    )


def rollup_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes a refresh would make to the prior hourly table (dry run)."""
    computed = rollups.campaign_hourly(read_events(spark, folder))
    return reconciliation.hourly_changes(
        computed, read_table(spark, folder, "prior_hourly")
    )


def rollup_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the campaign-days with mismatches between the prior daily and hourly tables."""
    return reconciliation.reconcile_rollups(
        read_table(spark, folder, "prior_daily"),
        read_table(spark, folder, "prior_hourly"),
    )
