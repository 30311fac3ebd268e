"""Approximate reports from bounded-size sketches, for when exact results need a costly shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import utc_date
from adtally.operators.rollups import campaign_daily

# Theta sketches keep the 2**12 smallest hashes: at most 32 KB, exact up to 4,096 devices and with
# a standard error of 1.6% beyond. They are unaffected by input order or duplicates.
SKETCH_LOG_SIZE = 12

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# At most one in this many hash buckets can exceed the threshold and need per-device counts.
_BUCKETS_PER_HEAVY_DEVICE = 8


def _device_sketch() -> Column:
    # Hash the ids first: sketches ignore the empty string, which is a valid device id.
    return F.theta_sketch_agg(F.xxhash64("device_id"), SKETCH_LOG_SIZE)


def estimated_campaign_daily(events: DataFrame) -> DataFrame:
    """Build the daily rollup with estimated distinct devices, in one shuffle without device ids."""
    return campaign_daily(
        events, unique_devices=F.theta_sketch_estimate(_device_sketch())
    )


def device_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable Theta sketch of the devices for each campaign and UTC day."""
    day = utc_date("event_time").alias("event_date")
    return events.groupBy("campaign_id", day).agg(_device_sketch().alias("devices"))


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each campaign's distinct devices per week (starting Monday), month and lifetime."""
    periods = F.create_map(
        *(F.lit("week"), F.trunc("event_date", "week")),
        *(F.lit("month"), F.trunc("event_date", "month")),
        *(F.lit("lifetime"), F.lit(None)),
    )
    merged_sketch = F.theta_union_agg("devices", SKETCH_LOG_SIZE)
    return (
        sketches.select("*", F.explode(periods).alias("period_kind", "period"))
        .groupBy("campaign_id", "period_kind", "period")
        .agg(
            F.coalesce("period", F.min("event_date")).alias("period_start"),
            F.count("*").alias("active_days"),
            F.theta_sketch_estimate(merged_sketch).alias("unique_devices"),
        )
        .drop("period")
    )


def price_quantiles(events: DataFrame) -> DataFrame:
    """Compute the exact price range and approximate percentiles per publisher and content type."""
    percentiles = (50, 90, 99)
    prices = F.percentile_approx(
        "bid_price", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return events.groupBy("publisher_id", "content_type").agg(
        F.count("*").alias("total_events"),
        F.min("bid_price").alias("min_price"),
        *[prices[index].alias(f"p{p}_price") for index, p in enumerate(percentiles)],
        F.max("bid_price").alias("max_price"),
    )


def heavy_devices(events: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return event counts for heavy hitters: devices with over ``1 / one_in`` of all events.

    The first pass counts events in a fixed number of buckets by device hash. A heavy hitter's
    bucket always exceeds the threshold too, so there are no false negatives. The second pass counts
    only the devices in those buckets, so most devices are never shuffled.
    """
    bucket = F.pmod(F.xxhash64("device_id"), F.lit(one_in * _BUCKETS_PER_HEAVY_DEVICE))
    bucket_sizes = dict(events.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    heavy_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size * one_in > total
    ]
    return (
        events.filter(bucket.isin(heavy_buckets))
        .groupBy("device_id")
        .agg(F.count("*").alias("estimated_events"))
        .filter(F.col("estimated_events") * one_in > total)
        .withColumn("total_events", F.lit(total).cast("long"))
    )
