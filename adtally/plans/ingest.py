"""Ingest batches of payloads, topic messages or manual requests into the event log.

Invalid input is quarantined and never fails a batch. Writes are idempotent: each table skips rows
written by an earlier attempt, so a batch can be retried, in full or in part, after a failure at any
point. Ids are unique as long as only one of these jobs writes to a store at a time.
"""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from adtally.functions.clock import Span, timestamp_or_now
from adtally.functions.identifiers import split_monotonic_id
from adtally.operators import submissions
from adtally.operators.admission import classify_submissions
from adtally.operators.ingestion_audits import (
    latest_logged_offsets,
    offset_gaps,
    filter_to_offset_gaps,
)
from adtally.operators.joins import join_group_columns
from adtally.operators.submissions import is_valid
from adtally.schemas import SOURCE_METADATA_FIELDS
from adtally.scratch import stage, workspace
from adtally.session import run_concurrently
from adtally.sources.store import Store

logger = logging.getLogger(__name__)

FEED_ORDER = ("source_offset",)
TOPIC_ORDER = ("received_at", "source_partition", "source_offset")


@dataclass(frozen=True)
class Receipt:
    """Row counts by ingestion outcome. The four counts sum to the batch size."""

    appended: int = 0
    replayed: int = 0
    skipped: int = 0
    rejected: int = 0


def append_payloads(
    store: Store, payloads: DataFrame, now: datetime | None = None, source: str = "feed"
) -> Receipt:
    """Append a feed's valid, new payloads, keeping the lowest ``payload_id`` per event id.

    ``now`` sets their ``created_at`` and defaults to the write time.
    """
    validated = submissions.from_payloads(
        _repartition_evenly(payloads, "payload_id"), source
    )
    return _ingest(store, validated, FEED_ORDER, now)


def consume_messages(
    store: Store, messages: DataFrame, now: datetime | None = None
) -> Receipt:
    """Append the valid, new events from topic messages, and log the status of every message."""
    return _ingest(
        store,
        submissions.from_messages(messages),
        TOPIC_ORDER,
        now,
        _build_message_log_entries,
    )


def insert_manually(
    store: Store, requests: DataFrame, now: datetime | None = None
) -> Receipt:
    """Append manually submitted events with generated ids, and log each as ``manual``."""
    validated = submissions.from_manual_requests(
        _repartition_evenly(requests, "request_id")
    )
    return _ingest(store, validated, FEED_ORDER, now, _build_manual_log_entries)


def load_events(store: Store, events: DataFrame) -> None:
    """Append events from another log unchanged, skipping ids that are already in the store."""
    existing = store.event_ids.holders(events, events.count())
    with workspace(store.spark) as folder:
        existing_ids = stage(existing.select("event_id").distinct(), folder)
        store.events.append(events.join(existing_ids, "event_id", "left_anti"))


def validate_and_stage_payloads(
    store: Store, payloads: DataFrame, source: str = "feed", folder: str | None = None
) -> DataFrame:
    """Quarantine the invalid payloads and return the valid ones, typed and staged in ``folder``."""
    batch = _Batch.of(
        submissions.from_payloads(_repartition_evenly(payloads, "payload_id"), source),
        folder,
    )
    _quarantine_rejected(store, batch)
    return batch.rows.filter(is_valid()).drop("problems", "original", "serial")


def resume_consumer(
    store: Store, messages: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Consume messages after each partition's last logged offset, and report the progress.

    Gaps before that offset are not consumed; use ``offset_gaps`` to find them.
    """
    offsets = latest_logged_offsets(store.ingestion_log.read())
    resume_offsets = stage(offsets.withColumnRenamed("kafka_offset", "resume_after"))

    def filter_new_offsets(df: DataFrame) -> DataFrame:
        is_new = F.col("resume_after").isNull() | (
            F.col("kafka_offset") > F.col("resume_after")
        )
        return join_group_columns(
            df, resume_offsets, "kafka_partition", how="left"
        ).filter(is_new)

    consume_messages(store, filter_new_offsets(messages), now)

    status_by_column = {
        "succeeded": "success",
        "skipped": "skipped",
        "failed": "failed",
    }
    partition_stats = (
        filter_new_offsets(
            store.ingestion_log.read().filter(F.col("kafka_offset").isNotNull())
        )
        .groupBy("kafka_partition")
        .agg(
            F.count("*").alias("consumed"),
            *[
                F.count_if(F.col("status") == status).alias(name)
                for name, status in status_by_column.items()
            ],
            F.max("kafka_offset").alias("reached"),
        )
    )
    return (
        messages.select("kafka_partition")
        .distinct()
        .join(resume_offsets, "kafka_partition", "left")
        .join(partition_stats, "kafka_partition", "left")
        .select(
            "kafka_partition",
            "resume_after",
            *[
                F.zeroifnull(name).alias(name)
                for name in ("consumed", *status_by_column)
            ],
            F.coalesce("reached", "resume_after").alias("committed_offset"),
        )
    )


def replay_gaps(
    store: Store, messages: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Consume the ``messages`` in the ingestion log's offset gaps, and return the remaining gaps.

    The remaining offsets are unrecoverable, as the topic no longer retains them. They stay unlogged.
    """
    with workspace(store.spark) as folder:
        consume_messages(
            store,
            filter_to_offset_gaps(messages, store.ingestion_log.read(), folder),
            now,
        )
    return offset_gaps(store.ingestion_log.read())


def _repartition_evenly(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance ``df``. Validation costs far more than a shuffle, and a batch may be one file."""
    return df.hint("rebalance", partition_column)


@dataclass(frozen=True)
class _Batch:
    """Submissions validated and staged once, with statistics used to prune later lookups."""

    rows: DataFrame
    size: int
    rejected: int
    supplied_ids: int
    received: Span
    serials: int

    @classmethod
    def of(cls, validated: DataFrame, folder: str | None = None) -> "_Batch":
        """Stage ``validated`` in ``folder``. Each row gets a unique ``serial`` below ``serials``."""
        partition_id, row_index = split_monotonic_id(F.col("serial"))
        observation = Observation()
        observed = validated.withColumn(
            "serial", F.monotonically_increasing_id()
        ).observe(
            observation,
            F.count(F.lit(1)).alias("size"),
            F.count("problems").alias("rejected"),
            F.count("supplied_id").alias("supplied_ids"),
            F.unix_micros(F.min("received_at")).alias("first"),
            F.unix_micros(F.max("received_at")).alias("last"),
            (F.max(partition_id) + 1).alias("tasks"),
            (F.max(row_index) + 1).alias("longest"),
        )
        staged = stage(observed, folder)
        metrics = Counter(
            {name: value for name, value in observation.get.items() if value}
        )
        return cls(
            staged.withColumn("serial", partition_id * metrics["longest"] + row_index),
            *(metrics[name] for name in ("size", "rejected", "supplied_ids")),
            Span(metrics["first"], metrics["last"]),
            metrics["tasks"] * metrics["longest"],
        )


def _ingest(
    store: Store,
    validated: DataFrame,
    arrival_order: Sequence[str],
    now: datetime | None,
    build_log_entries: Callable[[DataFrame], DataFrame] | None = None,
) -> Receipt:
    with workspace(store.spark) as folder:
        batch = _Batch.of(validated, folder)
        if batch.size == 0:
            return Receipt()

        (classified, outcome_counts), _ = run_concurrently(
            store.spark,
            lambda: _append_new_events(store, batch, arrival_order, now, folder),
            lambda: _quarantine_rejected(store, batch),
        )

        # Write the ingestion log last so that it never references an event that is not stored.
        if build_log_entries is not None:
            outcomes = classified.unionByName(
                batch.rows.filter(~is_valid()), allowMissingColumns=True
            )
            _append_ingestion_log(
                store,
                batch,
                build_log_entries(outcomes).withColumn(
                    "processed_at", timestamp_or_now(now)
                ),
            )

    skipped = outcome_counts["repeat"] + outcome_counts["already_stored"]
    result = Receipt(
        outcome_counts["new"], outcome_counts["replayed"], skipped, batch.rejected
    )
    logger.info("Ingested into %s: %s", store.root, result)
    return result


def _append_new_events(
    store: Store,
    batch: _Batch,
    arrival_order: Sequence[str],
    now: datetime | None,
    folder: str,
) -> tuple[DataFrame, Counter[str]]:
    """Append the batch's new events. Return the classified valid submissions and outcome counts."""
    valid = batch.rows.filter(is_valid())
    lookup_filter = None
    if batch.supplied_ids == 0:
        # A derived id can only match an earlier attempt at the same submission or a supplied id.
        lookup_filter = batch.received.contains("received_at") | (
            F.col("looks_derived") == F.lit(True)
        )
    while True:
        existing = store.event_ids.holders(valid, batch.size, lookup_filter)
        classified = classify_submissions(valid, existing, arrival_order, folder)
        outcome_counts = Counter(dict(classified.groupBy("outcome").count().collect()))
        if not outcome_counts["displaced"]:
            break
        reassigned = submissions.reassign_colliding_ids(
            classified, F.col("outcome") == "displaced"
        )
        valid = stage(reassigned.select(*valid.columns), folder)

    if outcome_counts["new"]:
        audit_columns = {
            "created_at": timestamp_or_now(now),
            "id_supplied": F.col("supplied_id").isNotNull(),
        }
        store.events.append(
            classified.filter(F.col("outcome") == "new").withColumns(audit_columns)
        )
    return classified, outcome_counts


def _quarantine_rejected(store: Store, batch: _Batch) -> None:
    if batch.rejected:
        existing = store.quarantine.during(batch.received)
        rejected = submissions.build_quarantine_rows(batch.rows)
        store.quarantine.append(
            rejected.join(existing, list(SOURCE_METADATA_FIELDS), "left_anti")
        )


def _append_ingestion_log(store: Store, batch: _Batch, entries: DataFrame) -> None:
    join_key = F.struct("kafka_partition", "kafka_offset", "event_id")
    logged_keys = store.ingestion_log.during(batch.received, adopted=False).select(
        join_key.alias("logged")
    )
    new_entries = entries.join(logged_keys, join_key == F.col("logged"), "left_anti")
    first_id = store.reserve_log_ids(batch.serials)
    store.ingestion_log.append(
        new_entries.withColumn("log_id", first_id + F.col("serial"))
    )


def _build_message_log_entries(outcomes: DataFrame) -> DataFrame:
    was_stored = F.col("outcome").isin("new", "replayed")
    status = (
        F.when(~is_valid(), "failed").when(was_stored, "success").otherwise("skipped")
    )
    return outcomes.withColumns(
        {
            "kafka_partition": F.col("source_partition"),
            "kafka_offset": F.col("source_offset"),
            "status": status,
            "error_message": F.col("problems"),
        }
    )


def _build_manual_log_entries(outcomes: DataFrame) -> DataFrame:
    null_long = F.lit(None).cast("long")
    return outcomes.filter(is_valid()).withColumns(
        {
            "kafka_partition": null_long,
            "kafka_offset": null_long,
            "status": F.lit("manual"),
        }
    )
