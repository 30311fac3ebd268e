"""Daily and hourly rollups of the event log.

Rollups are sparse: a key without events has no row. Each takes one scan with partial aggregation
before the shuffle, so a high-volume campaign does not cause skew. Exact distinct counts are
partitioned by the counted value before the final aggregation.

``by`` lists extra grouping columns that are functionally dependent on the rollup's key. Streaming
queries must include their watermark column in it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import local_date, utc_date, utc_hour
from adtally.functions.measures import (
    click_rate,
    delivery_aggregates,
    is_ctv,
    is_impression,
)
from adtally.functions.numbers import mean_price


def campaign_daily(
    events: DataFrame,
    time_zone: str = "UTC",
    unique_devices: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate delivery, bid prices and distinct devices per campaign and date in ``time_zone``.

    Price and device metrics include all event types. ``unique_devices`` overrides the exact
    distinct count with another aggregate, such as an approximate count.
    """
    if unique_devices is None:
        unique_devices = F.count_distinct("device_id")
    day = local_date("event_time", time_zone).alias("event_date")
    totals = events.groupBy("campaign_id", day, *by).agg(
        *delivery_aggregates(),
        F.count("bid_price").alias("prices"),
        unique_devices.alias("unique_devices"),
        F.count_if(is_impression() & is_ctv()).alias("ctv_impressions"),
    )
    return totals.select(
        "campaign_id",
        "event_date",
        "impressions",
        "clicks",
        click_rate().alias("ctr"),
        F.col("spend").alias("total_spend"),
        mean_price(F.col("spend"), F.col("prices")).alias("avg_bid_price"),
        "unique_devices",
        "ctv_impressions",
    )


def campaign_hourly(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate impressions, clicks and spend per campaign and UTC hour."""
    hour = utc_hour("event_time").alias("event_hour")
    return (
        events.groupBy("campaign_id", hour, *by).agg(*delivery_aggregates()).drop(*by)
    )


def publisher_daily(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate delivery metrics and CTR per campaign, publisher and UTC date."""
    day = utc_date("event_time").alias("event_date")
    totals = events.groupBy("campaign_id", "publisher_id", day, *by).agg(
        *delivery_aggregates()
    )
    return totals.select(
        "campaign_id",
        "publisher_id",
        "event_date",
        "impressions",
        "clicks",
        click_rate().alias("ctr"),
        "spend",
    )


def advertiser_daily(events: DataFrame) -> DataFrame:
    """Aggregate delivery metrics and active campaign counts per advertiser and UTC date."""
    totals = events.groupBy(
        "advertiser_id", utc_date("event_time").alias("event_date")
    ).agg(
        F.count_distinct("campaign_id").alias("total_campaigns"), *delivery_aggregates()
    )
    return totals.select(
        "advertiser_id",
        "event_date",
        "total_campaigns",
        F.col("impressions").alias("total_impressions"),
        F.col("clicks").alias("total_clicks"),
        click_rate().alias("overall_ctr"),
        F.col("spend").alias("total_spend"),
    )
