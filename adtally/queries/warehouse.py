"""Queries that load the warehouse from the event log, as individual ETL steps or a full run."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import day_start, timestamp_literal, ceil_to_hour, utc_date
from adtally.functions.measures import sum_where
from adtally.operators import reconciliation, timeline
from adtally.plans.warehouse import (
    Warehouse,
    rebuild_reports,
    repair_warehouse,
    run_warehouse,
)
from adtally.queries.common import BATCH_CUTOFF
from adtally.scratch import new_scratch_path, workspace
from adtally.sources.archive import Archive
from adtally.sources.dataset import read_events, read_table, table_path
from adtally.sources.extracts import ExtractStore
from adtally.sources.rollup_table import RollupTable


def incremental_extract(
    spark: SparkSession,
    folder: str,
    *,
    watermark: datetime = datetime(2025, 11, 7, tzinfo=UTC)
) -> DataFrame:
    """Extract events that arrived after ``watermark`` and return them with the next watermark."""
    extracts = ExtractStore(spark, new_scratch_path(spark, "extracts"))
    batch = extracts.read(extracts.take(read_events(spark, folder), after=watermark))
    return batch.withColumn("next_mark", timestamp_literal(extracts.mark()))


def extract_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the full event log as hourly extract batches."""
    return timeline.summarize_hourly_batches(read_events(spark, folder))


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run a warehouse load and summarize existing and newly loaded rows per event date."""
    warehouse = _create_warehouse(spark, folder)
    watermark = warehouse.mark()
    run_warehouse(warehouse, read_events(spark, folder), tasks=["load"])
    is_new = (
        F.lit(True)
        if watermark is None
        else F.col("created_at") > timestamp_literal(watermark)
    )
    by_day = warehouse.events.read().groupBy(utc_date("event_time").alias("event_date"))
    return by_day.agg(
        F.count_if(~is_new).alias("rows_before"),
        F.count_if(is_new).alias("loaded_events"),
        sum_where(is_new, "bid_price").alias("loaded_spend"),
        F.count_distinct("event_id").alias("distinct_events"),
    )


def warehouse_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all four reporting tables from the warehouse's events and return their union."""
    warehouse = _create_warehouse(spark, folder)
    with workspace(spark) as staging_dir:
        rebuild_reports(warehouse, warehouse.distinct_events(staging_dir))

    def read_report(table: RollupTable, *columns: Column | str) -> DataFrame:
        return table.read().select(F.lit(table.name), *columns)

    day = day_start("event_date")
    no_publisher = F.lit("")
    count_cols = ("impressions", "clicks")
    total_cols = ("total_impressions", "total_clicks", "total_spend")
    return (
        read_report(
            warehouse.daily,
            "campaign_id",
            no_publisher,
            day,
            *count_cols,
            "total_spend"
        )
        .union(
            read_report(
                warehouse.hourly,
                "campaign_id",
                no_publisher,
                "event_hour",
                *count_cols,
                "spend"
            )
        )
        .union(
            read_report(
                warehouse.publishers,
                "campaign_id",
                "publisher_id",
                day,
                *count_cols,
                "spend"
            )
        )
        .union(
            read_report(
                warehouse.advertisers, "advertiser_id", no_publisher, day, *total_cols
            )
        )
        .toDF(
            "table_name",
            "owner_id",
            "publisher_id",
            "bucket_start",
            *count_cols,
            "spend"
        )
    )


def warehouse_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Return events that are missing, duplicated or modified in the warehouse, or exist only there."""
    warehouse_events = read_table(spark, folder, "warehouse_events")
    return reconciliation.reconcile_warehouse(
        read_events(spark, folder), warehouse_events
    )


def warehouse_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing warehouse events and summarize them by the hourly run that missed them."""
    warehouse = _create_warehouse(spark, folder)
    repair_warehouse(warehouse, read_events(spark, folder), tasks=["load"])
    recovered = warehouse.events.read(adopted=False)
    return recovered.groupBy(ceil_to_hour(F.col("created_at")).alias("run_at")).agg(
        F.count("*").alias("recovered_events"),
        F.sum("bid_price").alias("recovered_spend"),
        F.min(utc_date("event_time")).alias("oldest_date"),
    )


def raw_archive(
    spark: SparkSession, folder: str, *, cutoff: datetime = BATCH_CUTOFF
) -> DataFrame:
    """Archive events that arrived up to ``cutoff``, then the rest, and summarize each date partition."""
    events = read_events(spark, folder)
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.add(timeline.filter_by_arrival_time(events, None, until=cutoff))
    archive.add(timeline.filter_by_arrival_time(events, cutoff))
    return archive.inventory()


def scheduled_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full warehouse pipeline and return the advertiser summary with archived event counts."""
    warehouse = _create_warehouse(spark, folder)
    run_warehouse(warehouse, read_events(spark, folder))
    archived_counts = (
        warehouse.archive.read()
        .groupBy("advertiser_id", utc_date("event_time").alias("event_date"))
        .agg(F.count("*").alias("archived_events"))
    )
    summary = warehouse.advertisers
    return (
        summary.read()
        .join(archived_counts, summary.keys, "left")
        .fillna(0, "archived_events")
    )


def _create_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.events.adopt(table_path(folder, "warehouse_events"))
    return warehouse
