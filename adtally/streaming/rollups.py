"""Streaming rollups over the event log.

These queries read the stored log, so they see exactly the accepted events from every ingestion job.
Running totals for the last ``open_days`` are kept in Spark's state store, so the cost of a
micro-batch is proportional to its size. Older days are evicted to keep state bounded. A late event
for an evicted day is not lost: its campaign-day is recomputed from the log. A query starting on a
long history backfills older days the same way, unless ``files_per_batch`` loads them incrementally.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.clock import DAY_SECONDS, day_start, utc_date
from adtally.functions.measures import delivery_aggregates
from adtally.operators.rollups import campaign_daily, campaign_hourly, publisher_daily
from adtally.plans.refresh import add_updated_at
from adtally.schemas import CLOSED_HOURS
from adtally.scratch import stage, workspace
from adtally.sources.files import Journal
from adtally.sources.rollup_table import RollupTable
from adtally.sources.store import Store
from adtally.streaming.runner import start_parquet_append, start_foreach_batch

OPEN_DAYS = 15

# Spark's watermark starts at the Unix epoch and would drop earlier events, so event times are
# shifted forward by this many days for hourly windowing.
_WATERMARK_OFFSET_DAYS = 800_000

# An aggregation function that takes events and additional grouping columns in ``by``.
Rollup = Callable[..., DataFrame]


def maintain_daily(
    store: Store,
    every: str | None = None,
    files_per_batch: int | None = None,
    open_days: int = OPEN_DAYS,
) -> StreamingQuery:
    """Incrementally update the daily table, with exact distinct device counts."""
    rollups = campaign_daily, _aggregate_campaign_daily_stream
    return _start_rollup_stream(
        store, "daily", *rollups, every, files_per_batch, open_days
    )


def maintain_hourly(
    store: Store,
    every: str | None = None,
    files_per_batch: int | None = None,
    open_days: int = OPEN_DAYS,
) -> StreamingQuery:
    """Incrementally update the hourly table."""
    rollups = campaign_hourly, campaign_hourly
    return _start_rollup_stream(
        store, "hourly", *rollups, every, files_per_batch, open_days
    )


def maintain_publishers(
    store: Store,
    every: str | None = None,
    files_per_batch: int | None = None,
    open_days: int = OPEN_DAYS,
) -> StreamingQuery:
    """Incrementally update the publisher table."""
    rollups = publisher_daily, publisher_daily
    return _start_rollup_stream(
        store, "publishers", *rollups, every, files_per_batch, open_days
    )


def maintain_rollups(store: Store, every: str | None = None) -> list[StreamingQuery]:
    """Start a separate streaming query for each of the daily, hourly and publisher tables."""
    return [
        job(store, every)
        for job in (maintain_daily, maintain_hourly, maintain_publishers)
    ]


def _start_rollup_stream(
    store: Store,
    table_name: str,
    batch_rollup: Rollup,
    streaming_rollup: Rollup,
    every: str | None,
    files_per_batch: int | None,
    open_days: int,
) -> StreamingQuery:
    """Start a query that upserts running totals and recomputes closed days with late events.

    Each micro-batch contains the updated totals and the affected campaign-day keys. The watermark
    has day granularity, so a day closes all at once. An affected day with no totals is closed.
    """
    table: RollupTable = getattr(store, table_name)
    event_date = utc_date("event_time")
    events = store.events.stream(files_per_batch)
    recent_events = events.filter(
        _is_recent(store, table_name, None if files_per_batch else open_days)
    )
    watermarked_df = recent_events.withColumn(
        "day", day_start(event_date)
    ).withWatermark("day", f"{open_days} days")
    totals_df = streaming_rollup(watermarked_df, by=["day"]).withColumn(
        "event_date", table.day()
    )
    # Spark uses the minimum of the two watermarks, so future-dated events cannot close current days.
    affected_df = events.withColumn("now", F.current_timestamp()).withWatermark(
        "now", f"{open_days} days"
    )
    changes_df = totals_df.unionByName(
        affected_df.select("campaign_id", event_date.alias("event_date")), True
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        with workspace(store.spark) as staging_dir:
            batch_df = stage(batch_df.distinct(), staging_dir)
            by_day = batch_df.groupBy(F.col("event_date").cast("string"))
            update_counts = dict(by_day.agg(F.count("impressions")).collect())
            updates_df = batch_df.filter(F.col("impressions").isNotNull())
            if closed_days := [
                day for day, count in update_counts.items() if not count
            ]:
                recomputed_df = batch_rollup(
                    store.events.on_dates(closed_days)
                ).withColumn("event_date", table.day())
                late_updates_df = recomputed_df.join(
                    batch_df, ["campaign_id", "event_date"], "left_semi"
                )
                updates_df = late_updates_df.unionByName(updates_df)
            if update_counts:
                table.upsert(add_updated_at(updates_df))

    return start_foreach_batch(
        changes_df, upsert_batch, store.progress(table_name), every, "update"
    )


def _is_recent(store: Store, table_name: str, open_days: int | None) -> Column:
    """Return a filter excluding days that were already closed at the query's initial full load.

    The cutoff is persisted on the first start with ``open_days`` set. Until then, all events match.
    """
    start_journal = Journal(store.spark, store.progress(f"{table_name}_start"))
    if open_days is not None and not start_journal.last_number():
        latest_time = F.least(F.max("event_time"), F.current_timestamp())
        first_open_day = F.when(
            F.count("*") > 0, F.unix_date(utc_date(latest_time)) - open_days + 1
        )
        start_journal.add(
            {"first_open_day": store.events.read().agg(first_open_day).first()[0]},
            after=0,
        )
    first_open_day = start_journal.read().get("first_open_day")
    return (
        F.lit(True)
        if first_open_day is None
        else F.unix_date(utc_date("event_time")) >= first_open_day
    )


def _aggregate_campaign_daily_stream(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the daily campaign rollup as a streaming aggregation.

    Streaming does not support distinct counts, and a device set per campaign-day would put a large
    campaign into a single state row. Instead, devices are deduplicated to one row per campaign-day
    and device, and those rows are counted alongside the events. Streaming deduplication has no
    map-side step, so each task deduplicates locally first to avoid skew from placeholder device IDs.
    """

    # Defined locally so that it is serialized by value with the task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    devices_df = events.select(
        "campaign_id", "day", F.col("device_id").alias("sighted")
    )
    distinct_devices_df = devices_df.mapInArrow(
        deduplicate_batches, devices_df.schema
    ).dropDuplicates()
    combined_df = events.unionByName(
        distinct_devices_df.withColumn("event_time", day_start(utc_date("day"))), True
    )
    return campaign_daily(combined_df, unique_devices=F.count("sighted"), by=by)


def publish_closed_hours(
    events: DataFrame,
    path: str,
    progress: str,
    every: str | None = None,
    grace: str = "2 hours",
) -> StreamingQuery:
    """Append each finalized campaign-hour to the table at ``path`` once, then evict its state.

    A window closes once the latest event time is ``grace`` past its end. This does not require a
    stored event log, but late events for closed windows are dropped.
    """

    def shift_timestamp(column_name: str, days: int) -> Column:
        return F.timestamp_micros(
            F.unix_micros(column_name) + days * DAY_SECONDS * 1_000_000
        )

    hourly_df = (
        events.withColumn(
            "event_time", shift_timestamp("event_time", _WATERMARK_OFFSET_DAYS)
        )
        .withWatermark("event_time", grace)
        .groupBy("campaign_id", F.window("event_time", "1 hour"))
        .agg(F.count("*").alias("counted_events"), *delivery_aggregates())
        .withColumn(
            "event_hour", shift_timestamp("window.start", -_WATERMARK_OFFSET_DAYS)
        )
        .select(*CLOSED_HOURS.names)
    )
    return start_parquet_append(hourly_df, path, progress, every)
