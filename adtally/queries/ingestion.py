"""Queries that ingest payloads, messages and manual requests into the event log and audit it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import timestamp_literal
from adtally.operators import event_quality, ingestion_audits, submissions, validation
from adtally.operators.admission import classify_submissions
from adtally.plans import ingest
from adtally.queries.common import (
    RUN_TIME,
    read_appended_events,
    create_empty_store,
    create_store_with_events,
)
from adtally.schemas import SOURCE_METADATA_FIELDS
from adtally.scratch import new_scratch_path, stage, workspace
from adtally.sources.dataset import read_events, read_table, table_path
from adtally.sources.topic import FolderTopic


def events_coerce(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each payload's id, time and price to the event schema and flag malformed values."""
    return validation.coerce_payloads(read_table(spark, folder, "event_payloads"))


def events_defaults(
    spark: SparkSession, folder: str, *, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the id and ``created_at`` each payload would be stored with, or nulls if invalid."""
    validated = submissions.from_payloads(read_table(spark, folder, "event_payloads"))
    return validated.select(
        F.col("source_offset").alias("payload_id"),
        "supplied_id",
        "event_id",
        F.when(submissions.is_valid(), timestamp_literal(now)).alias("created_at"),
    )


def events_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate payloads and return one row per validation error from the quarantine table."""
    store = create_empty_store(spark)
    with workspace(spark) as staging_dir:
        ingest.validate_and_stage_payloads(
            store, read_table(spark, folder, "event_payloads"), folder=staging_dir
        )
    return store.quarantine.read().select(
        F.col("source_offset").alias("payload_id"),
        F.explode("faults").alias("field", "problem"),
    )


def events_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each valid payload with a supplied id as new, duplicate or already stored."""
    payloads = read_table(spark, folder, "event_payloads")
    validated = submissions.from_payloads(
        payloads.filter(F.col("event_id").isNotNull())
    )
    incoming_ids = (
        stage(validated.select(*SOURCE_METADATA_FIELDS, "supplied_id"))
        .filter(F.col("supplied_id").isNotNull())
        .withColumn("event_id", F.col("supplied_id"))
    )
    existing_ids = create_store_with_events(spark, folder).event_ids.holders(
        incoming_ids, incoming_ids.count()
    )
    return classify_submissions(incoming_ids, existing_ids, ingest.FEED_ORDER).select(
        F.col("source_offset").alias("payload_id"),
        "event_id",
        "outcome",
        F.col("kept_offset").alias("kept_payload_id"),
    )


def events_append(
    spark: SparkSession, folder: str, *, now: datetime = RUN_TIME
) -> DataFrame:
    """Ingest all payloads and read back the events appended to the event log."""
    store = create_store_with_events(spark, folder)
    ingest.append_payloads(store, read_table(spark, folder, "event_payloads"), now)
    return read_appended_events(store, F.col("source_offset").alias("payload_id"))


def message_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all events to a file-backed topic as keyed JSON messages and read them back."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    topic.publish(submissions.encode_messages(read_events(spark, folder)))
    return topic.read().select("message_key", "kafka_partition", "message_value")


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Classify topic messages as unreadable, invalid or valid, with parsed fields for valid ones."""
    return submissions.decode_messages(read_table(spark, folder, "topic_messages"))


def ingestion_log(spark: SparkSession, folder: str) -> DataFrame:
    """Consume all topic messages and return their logged status: success, skipped or failed."""
    store = create_store_with_events(spark, folder)
    ingest.consume_messages(store, read_table(spark, folder, "topic_messages"))
    return store.ingestion_log.read().select(
        "log_id",
        "kafka_partition",
        "kafka_offset",
        "supplied_id",
        "event_id",
        "processed_at",
        "status",
        "error_message",
    )


def consumer_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume a stopped consumer and return its starting offset and backlog summary per partition."""
    store = create_store_with_events(spark, folder)
    store.ingestion_log.adopt(table_path(folder, "consumer_log"))
    return ingest.resume_consumer(store, read_table(spark, folder, "topic_messages"))


def manual_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest manual requests and report each as inserted or rejected, based on the stored tables."""
    store = create_store_with_events(spark, folder)
    ingest.insert_manually(store, read_table(spark, folder, "manual_requests"))
    request_id = F.col("source_offset").alias("request_id")
    log_statuses = store.ingestion_log.read().select(
        "event_id", F.col("status").alias("log_status")
    )
    inserted = (
        read_appended_events(store, request_id)
        .join(log_statuses, "event_id", "left")
        .select(
            "request_id",
            F.lit("inserted").alias("status"),
            "log_status",
            "event_id",
            "event_time",
            "event_type",
            "campaign_id",
            "bid_price",
        )
    )
    rejected = store.quarantine.read().select(
        request_id, F.lit("rejected").alias("status")
    )
    return inserted.unionByName(rejected, allowMissingColumns=True)


def ingestion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return ingestion log rows with no event id, or that reference a missing or duplicate event."""
    consumer_log = read_table(spark, folder, "consumer_log")
    return ingestion_audits.audit_ingestion_log(
        consumer_log, read_events(spark, folder)
    )


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offset ranges missing from the ingestion log."""
    return ingestion_audits.offset_gaps(read_table(spark, folder, "consumer_log"))


def offset_gap_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the topic offsets missing from the ingestion log and return the outcomes.

    Each retained message produces a row with its ingestion status and, if stored, its event.
    Each offset range that is unavailable in the topic produces one row with status ``lost``.
    """
    store = create_store_with_events(spark, folder)
    store.ingestion_log.adopt(table_path(folder, "consumer_log"))
    lost_ranges = ingest.replay_gaps(
        store, read_table(spark, folder, "retained_messages")
    ).selectExpr(
        "kafka_partition",
        "first_missing AS first_offset",
        "last_missing AS last_offset",
        "'lost' AS status",
    )
    log_cols = ["status", "supplied_id", "event_id"]
    event_cols = ["event_time", "campaign_id", "bid_price"]
    appended_events = store.events.read(adopted=False).selectExpr(
        "source_partition AS kafka_partition",
        "source_offset AS kafka_offset",
        *event_cols
    )
    offset_bounds = [
        F.col("kafka_offset").alias(name) for name in ("first_offset", "last_offset")
    ]
    return (
        store.ingestion_log.read(adopted=False)
        .join(appended_events, ["kafka_partition", "kafka_offset"], "left")
        .select("kafka_partition", *offset_bounds, *log_cols, *event_cols)
        .unionByName(lost_ranges, allowMissingColumns=True)
    )


def ingestion_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly throughput, failure rate and most frequent error per topic partition."""
    return ingestion_audits.ingestion_health(read_table(spark, folder, "consumer_log"))


def publisher_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher's payload rejection rate and most frequent validation errors."""
    validated = submissions.from_payloads(read_table(spark, folder, "event_payloads"))
    return ingestion_audits.rejections_by_publisher(validated)


def arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize event arrival lag per publisher."""
    return event_quality.arrival_lag(read_events(spark, folder))


def repeated_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate payloads stored under different event ids, with their excess spend."""
    return event_quality.repeated_payloads(read_events(spark, folder))
