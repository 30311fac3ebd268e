"""Campaign reach reports based on exact distinct device counts.

Each report first aggregates events to one row per campaign and device. Partial aggregation before
the shuffle prevents skew from a high-volume campaign or a placeholder device id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.clock import utc_date
from adtally.functions.measures import is_click, is_ctv, is_impression
from adtally.functions.numbers import ratio
from adtally.schemas import AMOUNT


def _active_days() -> Column:
    """Collect a group's distinct UTC dates. The set stays small regardless of event volume."""
    return F.collect_set(utc_date("event_time"))


def campaign_reach(events: DataFrame) -> DataFrame:
    """Count each campaign's lifetime distinct devices and the detail report's device-days."""
    devices = events.groupBy("campaign_id", "device_id").agg(
        F.size(_active_days()).alias("days"),
        F.count_if(is_impression()).alias("impressions"),
        F.bool_or(is_click()).alias("clicked"),
    )
    reached_devices = F.count_if(F.col("impressions") > 0)
    return devices.groupBy("campaign_id").agg(
        F.count("*").alias("unique_devices"),
        F.sum("days").alias("total_device_days"),
        reached_devices.alias("reached_devices"),
        F.count_if("clicked").alias("clicking_devices"),
        ratio(F.sum("impressions"), reached_devices).alias("avg_frequency"),
    )


def reach_frequency(events: DataFrame) -> DataFrame:
    """Compute device counts and impression spend per campaign and impression frequency."""
    devices = (
        events.filter(is_impression())
        .groupBy("campaign_id", "device_id")
        .agg(F.count("*").alias("frequency"), F.sum("bid_price").alias("spend"))
    )
    histogram = devices.groupBy("campaign_id", "frequency").agg(
        F.count("*").alias("devices"),
        F.sum("spend").cast(AMOUNT).alias("impression_spend"),
    )
    frequency_window = Window.partitionBy("campaign_id").orderBy(F.desc("frequency"))
    n_plus_reach = F.sum("devices").over(frequency_window).alias("devices_at_least")
    return histogram.select(
        "campaign_id", "frequency", "devices", n_plus_reach, "impression_spend"
    )


def reach_over_time(events: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Compute daily, new, trailing and cumulative device counts per campaign and active day.

    Each active day counts a device in the trailing window from the date its previous active day
    expires. These intervals never overlap, so a running sum of their start and end deltas gives
    the exact distinct count without exploding each device-day into every window that contains it.
    """
    devices = events.groupBy("campaign_id", "device_id").agg(
        F.sort_array(_active_days()).alias("days")
    )
    device_days = devices.select(
        "campaign_id", "days", F.posexplode("days").alias("index", "day")
    )
    days_since_previous = F.datediff("day", F.get("days", F.col("index") - 1))
    cohorts = device_days.groupBy(
        "campaign_id",
        "day",
        days_since_previous.isNull().alias("is_new"),
        F.greatest(trailing_days - days_since_previous, F.lit(0)).alias(
            "still_covered"
        ),
    ).count()

    def build_delta(day_offset: Column | int, seen: Column, trailing: Column) -> Column:
        event_date = F.date_add("day", day_offset).alias("event_date")
        return F.struct(event_date, seen.alias("seen"), trailing.alias("trailing"))

    cohort_size = F.col("count")
    zero = F.lit(0).cast("long")
    deltas = F.array(
        build_delta(0, seen=cohort_size, trailing=zero),
        build_delta(F.col("still_covered"), seen=zero, trailing=cohort_size),
        build_delta(trailing_days, seen=zero, trailing=-cohort_size),
    )
    daily_counts = (
        cohorts.select("campaign_id", "is_new", F.inline(deltas))
        .groupBy("campaign_id", "event_date")
        .agg(
            F.sum("seen").alias("unique_devices"),
            F.sum(F.when(F.col("is_new"), F.col("seen")).otherwise(0)).alias(
                "new_devices"
            ),
            F.sum("trailing").alias("trailing"),
        )
    )
    cumulative_window = Window.partitionBy("campaign_id").orderBy("event_date")
    return daily_counts.select(
        "campaign_id",
        "event_date",
        "unique_devices",
        "new_devices",
        F.sum("trailing").over(cumulative_window).alias(f"devices_{trailing_days}d"),
        F.sum("new_devices").over(cumulative_window).alias("devices_to_date"),
    ).filter(F.col("unique_devices") > 0)


def ctv_exclusive_reach(events: DataFrame) -> DataFrame:
    """Count each campaign's devices reached on connected TV (CTV) only, non-CTV only, or both."""
    devices = (
        events.filter(is_impression())
        .groupBy("campaign_id", "device_id")
        .agg(
            F.bool_or(is_ctv()).alias("on_ctv"), F.bool_or(~is_ctv()).alias("elsewhere")
        )
    )
    has_ctv = F.col("on_ctv")
    has_non_ctv = F.col("elsewhere")
    return devices.groupBy("campaign_id").agg(
        F.count_if(~has_non_ctv).alias("ctv_only_devices"),
        F.count_if(~has_ctv).alias("other_only_devices"),
        F.count_if(has_ctv & has_non_ctv).alias("both_devices"),
        ratio(F.count_if(~has_non_ctv), F.count("*")).alias("ctv_only_share"),
    )
