"""Data quality checks for the event log: late arrivals, duplicate payloads and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import micros_between, utc_date
from adtally.functions.measures import sum_where
from adtally.operators.joins import join_group_columns
from adtally.operators.quantiles import exact_percentiles
from adtally.schemas import AMOUNT, PRODUCER_FIELDS
from adtally.scratch import stage


def arrival_lag(events: DataFrame) -> DataFrame:
    """Compute each publisher's arrival lag and the spend that arrived after its UTC event date.

    Lag is negative when the producer's clock runs ahead. The percentiles are exact.
    """
    lags = events.withColumn("lag", micros_between("event_time", "created_at"))
    is_late_day = utc_date("created_at") > utc_date("event_time")
    totals = lags.groupBy("publisher_id").agg(
        F.count("*").alias("total_events"),
        F.count_if(F.col("lag") < 0).alias("early_events"),
        F.max("lag").alias("max_lag_us"),
        F.count_if(is_late_day).alias("late_day_events"),
        sum_where(is_late_day, "bid_price").alias("late_day_spend"),
    )
    percentiles = {"median_lag_us": 50, "p99_lag_us": 99}
    lag_percentiles = exact_percentiles(lags, "publisher_id", "lag", percentiles)
    return totals.join(lag_percentiles, "publisher_id").select(
        "publisher_id",
        "total_events",
        "early_events",
        *percentiles,
        "max_lag_us",
        "late_day_events",
        "late_day_spend",
    )


def repeated_payloads(events: DataFrame) -> DataFrame:
    """Find payloads stored under multiple event ids and the spend they overcount in the rollups.

    Only an eight-byte hash of each event is shuffled to find candidates. The candidates are then
    compared field by field, so hash collisions cannot produce false positives.
    """
    hashed = events.withColumn("fingerprint", F.xxhash64(*PRODUCER_FIELDS))
    duplicate_hashes = (
        hashed.groupBy("fingerprint").count().filter(F.col("count") > 1).drop("count")
    )
    candidates = join_group_columns(hashed, stage(duplicate_hashes), "fingerprint")
    payloads = candidates.groupBy(*PRODUCER_FIELDS).agg(
        F.min(F.struct("created_at", "event_id"))["event_id"].alias("first_event_id"),
        F.count("*").alias("copies"),
    )
    extra_spend = (
        (F.col("bid_price") * (F.col("copies") - 1)).cast(AMOUNT).alias("extra_spend")
    )
    return payloads.filter(F.col("copies") > 1).select(
        "first_event_id",
        "campaign_id",
        "event_type",
        "event_time",
        "copies",
        extra_spend,
    )


def deduplicate_events(events: DataFrame, folder: str | None = None) -> DataFrame:
    """Deduplicate events, assuming rows with the same id are exact copies from retried loads.

    Deduplication takes one shuffle, and the result is staged in ``folder`` for downstream reuse.
    ``event_id`` is dropped because it accounts for nearly half of the data size.
    """
    return stage(events.distinct().drop("event_id"), folder)
