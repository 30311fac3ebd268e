"""Queries that run the streaming jobs by replaying input tables in micro-batches."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.clock import timestamp_literal, utc_date
from adtally.operators.rollups import campaign_daily, campaign_hourly
from adtally.queries.common import (
    BATCH_CUTOFF,
    read_appended_events,
    union_daily_and_hourly,
    create_empty_store,
    create_store_with_events,
)
from adtally.schemas import CAMPAIGN_FACTS, CLOSED_HOURS
from adtally.scratch import new_scratch_path
from adtally.sources.dataset import read_events, read_table, table_path
from adtally.sources.parquet import read_parquet
from adtally.sources.store import Store
from adtally.streaming.ingest import consume_topic, ingest_feed
from adtally.streaming.replay import prepare_stream_source, replay
from adtally.streaming.rollups import (
    maintain_daily,
    maintain_hourly,
    publish_closed_hours,
)
from adtally.streaming.runner import await_streams


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the payload feed into the event log, then summarize the log per campaign and day."""
    store = create_store_with_events(spark, folder)
    payloads = read_table(spark, folder, "event_payloads")
    replay(payloads, "payload_id", f"{store.root}/inbox", partial(ingest_feed, store))
    by_day = store.events.read().groupBy(
        "campaign_id", utc_date("event_time").alias("event_date")
    )
    return by_day.agg(
        F.count("*").alias("stored_events"),
        F.count("source").alias("appended_events"),
        F.count_distinct("event_id").alias("distinct_ids"),
        F.sum("bid_price").alias("spend"),
    )


def message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic and return the appended events with their Kafka partition and offset."""
    store = create_store_with_events(spark, folder)
    messages = read_table(spark, folder, "topic_messages")
    replay(
        messages, "published_at", f"{store.root}/inbox", partial(consume_topic, store)
    )
    return read_appended_events(
        store,
        F.col("source_partition").alias("kafka_partition"),
        F.col("source_offset").alias("kafka_offset"),
    )


def stream_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily rollup by streaming the event log in micro-batches."""
    return (
        _run_rollup_stream(spark, folder, maintain_daily)
        .daily.read()
        .drop("updated_at")
    )


def stream_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly rollup by streaming the event log in micro-batches."""
    return _run_rollup_stream(spark, folder, maintain_hourly).hourly.read()


def stream_late_data(
    spark: SparkSession, folder: str, *, cutoff: datetime = BATCH_CUTOFF
) -> DataFrame:
    """Return old and new metrics for the days and hours before ``cutoff`` updated by late data."""
    store = create_empty_store(spark)
    events = read_events(spark, folder)
    is_on_time = F.col("created_at") < timestamp_literal(cutoff)
    snapshots = []
    for batch in (events.filter(is_on_time), events.filter(~is_on_time)):
        store.events.append(batch.select(*CAMPAIGN_FACTS.names))
        await_streams(maintain_daily(store), maintain_hourly(store))
        snapshots.append(
            union_daily_and_hourly(store.daily.read(), store.hourly.read())
        )

    join_keys = ["grain", "campaign_id", "bucket_start"]
    late_events = events.filter(~is_on_time)
    affected_keys = union_daily_and_hourly(
        campaign_daily(late_events), campaign_hourly(late_events)
    ).select(*join_keys)
    before, after = snapshots
    rename_map = {
        name: f"{name}_before" for name in before.columns if name not in join_keys
    }
    return (
        affected_keys.filter(F.col("bucket_start") < timestamp_literal(cutoff))
        .join(before.withColumnsRenamed(rename_map), join_keys, "left")
        .join(after, join_keys)
    )


def stream_hourly_closed(
    spark: SparkSession, folder: str, *, grace: str = "2 hours"
) -> DataFrame:
    """Return the campaign-hours that a bounded-state stream emits as each hourly window closes."""
    root = new_scratch_path(spark, "closed-hours")
    output_dir = f"{root}/table"
    job = partial(
        publish_closed_hours, path=output_dir, progress=f"{root}/progress", grace=grace
    )
    required_cols = [
        "campaign_id",
        "event_time",
        "event_type",
        "bid_price",
        "created_at",
    ]
    replay(
        read_events(spark, folder).select(*required_cols),
        "created_at",
        f"{root}/inbox",
        job,
    )
    return read_parquet(spark, output_dir, CLOSED_HOURS)


def _run_rollup_stream(
    spark: SparkSession, folder: str, start_stream: Callable[..., StreamingQuery]
) -> Store:
    store = create_empty_store(spark)
    source_dir, files_per_batch = prepare_stream_source(
        spark, table_path(folder, "ad_events"), CAMPAIGN_FACTS
    )
    store.events.adopt(source_dir)
    await_streams(start_stream(store, files_per_batch=files_per_batch))
    return store
