"""Last-touch attribution: an as-of join from clicks to impressions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import is_click, is_impression
from adtally.operators.joins import join_group_columns
from adtally.operators.skew import build_hot_key_condition

_VIEWER_KEYS = ("campaign_id", "device_id")

# Hot keys are split into time slices of 2**_SLICE_BITS microseconds, about eight seconds.
_SLICE_BITS = 23


def attribute_clicks(events: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """Match each click to the latest impression of its campaign and device at or before it.

    Ties are broken by lowest event id. Unmatched clicks are kept, with null attribution columns.

    A single shuffle partitions events by campaign and device, and a running aggregate in time order
    forward-fills the latest impression. This avoids joining clicks to every candidate and needs no
    staging. Hot keys with more than about ``rows_per_task`` events, such as a placeholder device
    id, are split into time slices instead.
    """
    negated_time = (-F.unix_micros("event_time")).alias("age")
    touchpoints = events.filter(is_impression() | is_click()).select(
        *_VIEWER_KEYS,
        F.unix_micros("event_time").alias("time"),
        F.when(is_click(), F.col("event_id")).alias("click_id"),
        F.when(
            is_impression(), F.struct(negated_time, "event_id", "publisher_id")
        ).alias("match"),
    )
    is_hot_key = build_hot_key_condition(touchpoints, _VIEWER_KEYS, rows_per_task)
    non_skewed = touchpoints.filter(~is_hot_key).withColumn(
        "match", _running_best_match("time")
    )
    return (
        non_skewed.filter(F.col("click_id").isNotNull())
        .unionByName(_match_in_slices(touchpoints.filter(is_hot_key)))
        .select(
            "click_id",
            "campaign_id",
            F.col("match.event_id").alias("impression_id"),
            F.col("match.publisher_id").alias("impression_publisher_id"),
            (F.col("time") + F.col("match.age")).alias("delay_us"),
        )
    )


def _running_best_match(
    order_col: str, *extra_keys: str, until: int = Window.currentRow
) -> Column:
    """Return the latest impression (the minimum ``match``) up to each row, including tied rows."""
    window = Window.partitionBy(*_VIEWER_KEYS, *extra_keys).orderBy(order_col)
    return F.min("match").over(window.rangeBetween(Window.unboundedPreceding, until))


def _match_in_slices(touchpoints: DataFrame) -> DataFrame:
    """Match clicks to impressions when a key, or even one timestamp, may be too large for a task.

    Events are first aggregated to one row per key and timestamp. Time slices then run in parallel,
    each seeded with the latest impression from the preceding slices.
    """
    sliced = touchpoints.withColumn("slice", F.shiftright("time", _SLICE_BITS))
    by_time = sliced.groupBy(*_VIEWER_KEYS, "slice", "time").agg(
        F.min("match").alias("match")
    )
    by_slice = by_time.groupBy(*_VIEWER_KEYS, "slice").agg(
        F.min("match").alias("match")
    )
    prior_matches = by_slice.withColumn("match", _running_best_match("slice", until=-1))
    seeded = by_time.unionByName(prior_matches, allowMissingColumns=True)
    matches = seeded.withColumn("match", _running_best_match("time", "slice")).drop(
        "slice"
    )
    clicks = touchpoints.filter(F.col("click_id").isNotNull()).drop("match")
    return join_group_columns(clicks, matches, *_VIEWER_KEYS, "time")
