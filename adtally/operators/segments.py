"""Delivery metrics and exact reach for every audience segment, including all subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import hour_of_day
from adtally.functions.measures import (
    click_rate,
    delivery_aggregates,
    delivery_rollup_aggregates,
)
from adtally.functions.numbers import single_bit_mask
from adtally.operators.skew import build_hot_key_condition

# Each dimension's bit in the grouping id (``summed_over``), set when that dimension is rolled up.
_CATEGORY_BITS = {"content_type": 8, "device_type": 4, "geo_region": 2}
_HOUR_BIT = 1
_DIMENSIONS = (*_CATEGORY_BITS, "hour_of_day")


def segment_breakdown(events: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """Cube by content type, device type, region and UTC hour. Rolled-up dimensions are null."""
    events = events.withColumn("hour_of_day", hour_of_day("event_time"))
    totals = (
        events.groupBy(*_DIMENSIONS)
        .agg(*delivery_aggregates())
        .cube(*_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("summed_over"),
            *delivery_rollup_aggregates(),
        )
    )
    keys = ["summed_over", *_DIMENSIONS]
    return (
        totals.unionByName(
            _device_cube(events, rows_per_task), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(
            *delivery_rollup_aggregates(),
            F.max("unique_devices").alias("unique_devices"),
        )
        .withColumn("ctr", click_rate())
        .select(*keys, "impressions", "clicks", "ctr", "spend", "unique_devices")
    )


def _device_cube(events: DataFrame, rows_per_task: int) -> DataFrame:
    """Count distinct devices in all sixteen grouping sets.

    A plain cube would shuffle sixteen copies of every device. Instead, each device's hours are
    packed into a bitmask and its few category rows are rolled up within one partition, so only
    counts are shuffled afterwards. Hot devices, with more than roughly ``rows_per_task`` events,
    use a distributed aggregation to avoid skew.
    """
    hour_bit = single_bit_mask(F.col("hour_of_day"))
    activity = events.groupBy(*_CATEGORY_BITS, "device_id").agg(
        F.bit_or(hour_bit).alias("hours")
    )

    grouping_ids = F.sequence(F.lit(0), F.lit(sum(_CATEGORY_BITS.values())), F.lit(2))
    grouping_columns = [
        F.when(F.col("summed_over").bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in _CATEGORY_BITS.items()
    ]

    def roll_up_by_device(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("summed_over", F.explode(grouping_ids))
        by_device = exploded.groupBy("device_id", "summed_over", *grouping_columns)
        return by_device.agg(F.bit_or("hours").alias("hours"))

    is_hot_key = build_hot_key_condition(events, ["device_id"], rows_per_task)
    non_skewed_rollup = roll_up_by_device(
        activity.filter(~is_hot_key).repartition("device_id")
    )
    device_rollup = non_skewed_rollup.union(
        roll_up_by_device(activity.filter(is_hot_key))
    )

    hourly_counts = [F.sum(F.bit_get("hours", F.lit(hour))) for hour in range(24)]
    counts = device_rollup.groupBy("summed_over", *_CATEGORY_BITS).agg(
        F.array(*hourly_counts, F.count("*")).alias("counts")
    )
    is_total = F.col("hour") == 24
    return (
        counts.select("*", F.posexplode("counts").alias("hour", "unique_devices"))
        .filter(F.col("unique_devices") > 0)
        .select(
            (F.col("summed_over") + F.when(is_total, _HOUR_BIT).otherwise(0)).alias(
                "summed_over"
            ),
            *_CATEGORY_BITS,
            F.when(~is_total, F.col("hour")).alias("hour_of_day"),
            "unique_devices",
        )
    )
