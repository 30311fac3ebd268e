"""Metric definitions for the rollups.

Spend sums the price of every event, including bids and clicks, and is not divided by 1,000.
The click rate divides a bucket's clicks by its impressions without attributing clicks to
impressions, so it can exceed 1. It is null for a bucket with no impressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions.numbers import ratio
from adtally.schemas import AMOUNT


def is_impression() -> Column:
    return F.col("event_type") == "impression"


def is_click() -> Column:
    return F.col("event_type") == "click"


def is_ctv() -> Column:
    """Check whether the content type is connected TV, regardless of device type."""
    return F.col("content_type") == "ctv"


def delivery_aggregates() -> list[Column]:
    """Return the ``impressions``, ``clicks`` and ``spend`` aggregates over raw events."""
    return [
        F.count_if(is_impression()).alias("impressions"),
        F.count_if(is_click()).alias("clicks"),
        F.sum("bid_price").alias("spend"),
    ]


def delivery_rollup_aggregates() -> list[Column]:
    """Return the ``impressions``, ``clicks`` and ``spend`` aggregates over pre-aggregated rows."""
    return [
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend").cast(AMOUNT).alias("spend"),
    ]


def click_rate() -> Column:
    """Compute the click-through rate from the ``clicks`` and ``impressions`` columns."""
    return ratio(F.col("clicks"), F.col("impressions"))


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows matching ``condition``, returning zero if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(value_col))), F.lit(0))
