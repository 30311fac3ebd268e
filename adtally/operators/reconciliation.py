"""Reconciliation checks that report mismatches between tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import timestamp_literal, utc_date
from adtally.functions.measures import delivery_rollup_aggregates
from adtally.operators.timeline import get_max_timestamp
from adtally.schemas import AMOUNT, EVENTS

_MEASURES = ("impressions", "clicks", "spend")


def _diff_rollups(keys: list[str], **rollups: DataFrame) -> DataFrame:
    """Return the keys where two rollups differ, with each side's measures as a struct or null."""
    left, right = (
        rollup.select(*keys, F.struct(*_MEASURES).alias(name))
        for name, rollup in rollups.items()
    )
    return left.join(right, keys, "full").filter(~F.equal_null(*rollups))


def hourly_changes(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Preview an upsert of ``computed`` into ``stored``.

    Each difference is an ``insert``, ``update`` or ``orphan``. An orphan is a stored row that no
    longer has events and would be retained. Deltas treat a missing side as zero.
    """
    keys = ["campaign_id", "event_hour"]
    change_kind = (
        F.when(F.col("stored").isNull(), "insert")
        .when(F.col("computed").isNull(), "orphan")
        .otherwise("update")
    )

    def compute_delta(measure: str) -> Column:
        return F.zeroifnull(f"computed.{measure}") - F.zeroifnull(f"stored.{measure}")

    return _diff_rollups(keys, computed=computed, stored=stored).select(
        *keys,
        change_kind.alias("change_kind"),
        compute_delta("impressions").alias("impressions_delta"),
        compute_delta("clicks").alias("clicks_delta"),
        compute_delta("spend").cast(AMOUNT).alias("spend_delta"),
    )


def reconcile_rollups(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Find campaign-days whose hourly and daily totals differ or that exist in only one rollup."""
    keys = ["campaign_id", "event_date"]
    rollups = {
        "daily": daily.withColumnRenamed("total_spend", "spend"),
        "hourly": hourly.groupBy(
            "campaign_id", utc_date("event_hour").alias("event_date")
        ).agg(*delivery_rollup_aggregates()),
    }
    finding = (
        F.when(F.col("hourly").isNull(), "daily_only")
        .when(F.col("daily").isNull(), "hourly_only")
        .otherwise("differs")
    )
    measures = [
        F.col(f"{name}.{m}").alias(f"{name}_{m}") for name in rollups for m in _MEASURES
    ]
    return _diff_rollups(keys, **rollups).select(
        *keys, finding.alias("finding"), *measures
    )


def reconcile_warehouse(events: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Compare ``events`` with ``warehouse`` and return the first applicable finding per event.

    ``missing`` arrived by the warehouse's high-water mark but was not loaded, ``unknown`` exists
    only in the warehouse, ``changed`` differs in some column and ``repeated`` was loaded more than
    once. Rows are compared by id and a 64-bit hash of their columns, in a single shuffle.
    """
    watermark = get_max_timestamp(warehouse, "created_at")
    due = (
        F.lit(False)
        if watermark is None
        else F.col("created_at") <= timestamp_literal(watermark)
    )
    row_hash = F.xxhash64(*EVENTS.names)
    day = utc_date("event_time")
    source = events.select(
        "event_id", row_hash.alias("logged"), day.alias("day"), due.alias("due")
    )
    target = warehouse.select(
        "event_id", row_hash.alias("loaded"), day.alias("loaded_day")
    )

    finding = (
        F.when(F.count("loaded") == 0, F.when(F.bool_or("due"), "missing"))
        .when(F.count("logged") == 0, "unknown")
        .when(F.max("logged") != F.max("loaded"), "changed")
        .when(F.count("loaded") > 1, "repeated")
    )
    return (
        source.unionByName(target, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            finding.alias("finding"),
            F.count("loaded").alias("copies"),
            F.coalesce(F.max("day"), F.max("loaded_day")).alias("event_date"),
        )
        .filter(F.col("finding").isNotNull())
    )
