"""Exact and approximate audience queries: reach, frequency, publisher overlap and attribution."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import attribution, audiences, estimates, reach
from adtally.queries.common import create_empty_store
from adtally.sources.dataset import read_events


def campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return each campaign's lifetime distinct device count and average frequency."""
    return reach.campaign_reach(read_events(spark, folder))


def reach_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return device counts and spend by campaign and impression frequency."""
    return reach.reach_frequency(read_events(spark, folder))


def reach_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return new, rolling seven-day and cumulative device counts per campaign and day."""
    return reach.reach_over_time(read_events(spark, folder))


def ctv_exclusive_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the devices each campaign reached only on connected TV, only elsewhere, or on both."""
    return reach.ctv_exclusive_reach(read_events(spark, folder))


def publisher_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audience overlap between pairs of publishers."""
    return audiences.publisher_overlap(read_events(spark, folder))


def publisher_reach_plan(
    spark: SparkSession, folder: str, *, steps: int = 5
) -> DataFrame:
    """Greedily select the publishers with the highest incremental reach for each advertiser."""
    return audiences.plan_publishers(read_events(spark, folder), steps)


def click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each click to its most recent preceding impression."""
    return attribution.attribute_clicks(read_events(spark, folder))


def approx_unique_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily rollup with approximate distinct device counts."""
    return estimates.estimated_campaign_daily(read_events(spark, folder))


def approx_reach_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly, monthly and lifetime reach using only the stored daily sketches."""
    sketches = create_empty_store(spark).device_sketches
    sketches.upsert(estimates.device_sketches(read_events(spark, folder)))
    return estimates.reach_by_period(sketches.read())


def approx_heavy_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the device ids that account for more than 0.1% of all events."""
    return estimates.heavy_devices(read_events(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate price quantiles per publisher and content type."""
    return estimates.price_quantiles(read_events(spark, folder))
