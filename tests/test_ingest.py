from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from adtally import schemas
from adtally.operators import submissions
from adtally.plans import ingest
from adtally.plans.ingest import Receipt
from adtally.session import overriding
from adtally.sources import id_index
from adtally.sources.store import Store
from tests.support import (
    parse_utc,
    make_json_body,
    column,
    corrupt_parquet_files,
    event,
    make_events_df,
    make_df,
    message,
    payload,
    get_physical_plan,
    rows,
    uid,
)

PAYLOADS = [
    payload(1, event_id=uid(0xA), event_type="view"),
    payload(2, event_id=uid(0xA).upper(), campaign_id="first"),
    payload(3, event_id=uid(0xA), campaign_id="second"),
    payload(4, event_id=uid(1)),
    payload(5),
    payload(6),
]

# Synthetic test messages, including one that is deliberately malformed.
MESSAGES = [
    message(
        1, make_json_body(event_id=uid(0xA), campaign_id="second"), published="12:05"
    ),
    message(9, make_json_body(event_id=uid(0xA), campaign_id="first"), partition=1),
    message(2, make_json_body(event_id=uid(1))),
    message(3, "cut off {"),
    message(4, make_json_body()),
    message(4, make_json_body()),
]

EXPECTED_STATUSES = [
    (0, 1, "skipped"),
    (0, 2, "skipped"),
    (0, 3, "failed"),
    (0, 4, "success"),
    (1, 9, "success"),
]


@pytest.fixture(autouse=True)
def one_old_event(spark, store):
    existing_event = event("2020-01-01", event_id=uid(1), campaign_id="old")
    store.events.append(make_events_df(spark, existing_event))


def read_campaign_ids(store) -> list[str]:
    return sorted(column(store.events.read(), "campaign_id"))


def read_log_statuses(store) -> list[tuple]:
    return rows(store.ingestion_log.read(), "kafka_partition", "kafka_offset", "status")


def ingest_payloads(store, *payloads) -> Receipt:
    return ingest.append_payloads(
        store, make_df(store.spark, schemas.PAYLOADS, payloads)
    )


def get_derived_id(spark, record) -> str:
    return (
        submissions.from_payloads(make_df(spark, schemas.PAYLOADS, [record]))
        .first()
        .event_id
    )


@pytest.mark.parametrize("limits", [(9, 9), (1, 9), (0, 9), (0, 0)], ids=str)
def test_deduplication_prefers_stored_event_then_first_valid_payload(
    spark, store, monkeypatch, limits
):
    monkeypatch.setattr(id_index, "MAX_LISTED_IDS", limits[0])
    monkeypatch.setattr(id_index, "MAX_BROADCAST_IDS", limits[1])
    result = ingest.append_payloads(
        store, make_df(spark, schemas.PAYLOADS, PAYLOADS), parse_utc("13:00")
    )
    assert result == Receipt(appended=3, skipped=2, rejected=1)
    assert read_campaign_ids(store) == ["first", "old", "spring", "spring"]
    assert len(set(column(store.events.read(), "event_id"))) == 4
    assert column(store.events.read(), "created_at").count(parse_utc("13:00")) == 3
    assert column(store.quarantine.read(), "source_offset") == [1]


def test_payload_ingestion_is_idempotent_across_batches(spark, store):
    results = [
        ingest.append_payloads(store, make_df(spark, schemas.PAYLOADS, batch))
        for batch in (PAYLOADS[:2], PAYLOADS[4:5], PAYLOADS[4:], [], PAYLOADS)
    ]
    assert results[2:] == [
        Receipt(1, 1),
        Receipt(),
        Receipt(replayed=3, skipped=2, rejected=1),
    ]
    assert read_campaign_ids(store) == ["first", "old", "spring", "spring"]
    assert store.quarantine.read().count() == 1


def test_task_retries_do_not_change_stored_events(spark, store, tmp_path):
    @F.udf("long")
    def fail_on_first_attempt(payload_id):
        if payload_id % 50 == 25 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return payload_id

    payloads_df = make_df(spark, schemas.PAYLOADS, map(payload, range(100)))
    baseline_store = Store(spark, str(tmp_path / "undisturbed"))
    ingest.append_payloads(baseline_store, payloads_df, parse_utc("13:00"))
    flaky_df = payloads_df.repartition(2).withColumn(
        "payload_id", fail_on_first_attempt("payload_id")
    )
    assert ingest.append_payloads(store, flaky_df, parse_utc("13:00")) == Receipt(
        appended=100
    )
    appended_df = store.events.read().filter("campaign_id != 'old'")
    assert rows(appended_df) == rows(baseline_store.events.read())


def test_same_offset_with_different_source_or_timestamp_is_not_a_duplicate(
    spark, store
):
    later_payload = {**payload(1), "received_at": parse_utc("12:01")}
    for source, record in [
        ("east", payload(1)),
        ("west", payload(1)),
        ("west", later_payload),
    ]:
        ingest.append_payloads(
            store, make_df(spark, schemas.PAYLOADS, [record]), source=source
        )
    assert read_campaign_ids(store) == ["old", "spring", "spring", "spring"]


def test_deduplicates_against_full_history_without_scanning_old_partitions(store):
    ingest_payloads(store, payload(1, event_id=uid(2)))
    corrupt_parquet_files(Path(store.events.path, "utc_date=2020-01-01"))
    batch = [payload(10 + n, event_id=uid(n)) for n in (1, 2, 3)]
    assert ingest_payloads(store, *batch) == Receipt(appended=1, skipped=2)


@pytest.mark.parametrize("together", [True, False], ids=["one-batch", "two-batches"])
def test_derived_id_is_reassigned_on_collision_with_supplied_id(spark, store, together):
    without_id = payload(1, campaign_id="plain")
    colliding = {
        **payload(2, event_id=get_derived_id(spark, without_id)),
        "received_at": parse_utc("2025-01-01"),
    }
    for batch in [[without_id, colliding]] if together else [[colliding], [without_id]]:
        assert ingest_payloads(store, *batch) == Receipt(appended=len(batch))
    assert ingest_payloads(store, without_id) == Receipt(replayed=1)
    assert ingest_payloads(store, without_id, colliding) == Receipt(replayed=2)
    ids = dict(rows(store.events.read(), "campaign_id", "event_id"))
    assert len(set(ids.values())) == 3 and ids["spring"] == colliding["event_id"]


def test_recovers_from_crash_during_index_write(store, monkeypatch):
    original_write = store.event_ids._write

    def write_and_crash(*args):
        original_write(*args)
        raise OSError("power cut")

    batch = [payload(1, event_id=uid(2)), payload(2)]
    ingest_payloads(store, *batch)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(store.event_ids, "_write", write_and_crash)
        ingest_payloads(store, *batch)
    assert ingest_payloads(store, *batch, payload(3, event_id=uid(2))) == Receipt(
        replayed=2, skipped=1
    )


def test_large_batch_join_does_not_shuffle_bucketed_index(spark, store, monkeypatch):
    for name in ("MAX_LISTED_IDS", "MAX_BROADCAST_IDS", "MOST_MERGED_IN_PASSING"):
        monkeypatch.setattr(id_index, name, 0)
    monkeypatch.setattr(id_index, "IDS_PER_BUCKET", 2)
    for start in (10, 20):
        ingest_payloads(
            store, *(payload(n, event_id=uid(n)) for n in range(start, start + 10))
        )
    store.event_ids.compact()
    batch_df = spark.createDataFrame(
        [(uid(1),), (uid(5),), (uid(25),)], "event_id string"
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = store.event_ids.holders(batch_df, 3)
        plan = get_physical_plan(matched_df)
    assert rows(matched_df, "event_id") == [(uid(1),), (uid(25),)]
    assert plan.count("FileScan") == plan.count("Bucketed: true") == 1
    assert "Exchange" not in plan[: plan.index("FileScan")]


def test_gap_replay_backfills_retained_offsets_exactly_once(spark, store):
    messages = [message(offset, make_json_body()) for offset in (0, 1, 2, 5, 6, 7)]
    ingest.consume_messages(
        store, make_df(spark, schemas.MESSAGES, [messages[1], messages[4]])
    )
    for _attempt in range(2):
        remaining_gaps_df = ingest.replay_gaps(
            store, make_df(spark, schemas.MESSAGES, messages)
        )
        assert rows(remaining_gaps_df) == [(0, 3, 4, 2)]
        assert [offset for _, offset, _ in read_log_statuses(store)] == [1, 2, 5, 6]


def test_log_ids_are_unique_across_tasks_batches_and_imported_log(
    spark, store, tmp_path
):
    existing_entries = [
        {"log_id": log_id, "processed_at": parse_utc("09:00")} for log_id in range(1, 6)
    ]
    make_df(spark, schemas.CONSUMER_LOG, existing_entries).write.parquet(
        str(tmp_path / "earlier")
    )
    store.ingestion_log.adopt(str(tmp_path / "earlier"))
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for partition in (0, 1):
            messages = [
                message(offset, make_json_body(), partition) for offset in range(40)
            ]
            ingest.consume_messages(store, make_df(spark, schemas.MESSAGES, messages))
    assert len(set(column(store.ingestion_log.read(), "log_id"))) == 85


def test_validation_returns_valid_payloads_and_quarantines_invalid(spark, store):
    valid_df = ingest.validate_and_stage_payloads(
        store, make_df(spark, schemas.PAYLOADS, PAYLOADS)
    )
    assert sorted(column(valid_df, "source_offset")) == [2, 3, 4, 5, 6]
    assert column(store.quarantine.read(), "source_offset") == [1]
    assert read_campaign_ids(store) == ["old"]


@pytest.mark.parametrize("failing_table", ["quarantine", "events", "ingestion_log"])
def test_consumer_retry_after_partial_failure_is_idempotent(
    spark, store, monkeypatch, failing_table
):
    def fail_append(_df):
        raise OSError("disk full")

    messages_df = make_df(spark, schemas.MESSAGES, MESSAGES)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(getattr(store, failing_table), "append", fail_append)
        ingest.consume_messages(store, messages_df)
    assert read_log_statuses(store) == []

    ingest.consume_messages(store, messages_df)
    assert read_log_statuses(store) == EXPECTED_STATUSES
    assert read_campaign_ids(store) == ["first", "old", "spring"]
    assert column(store.quarantine.read(), "original") == ["cut off {"]


def test_redelivery_in_later_batch_is_logged_once_with_unique_id(spark, store):
    for batch in (MESSAGES[1:5], MESSAGES):
        ingest.consume_messages(store, make_df(spark, schemas.MESSAGES, batch))
    log_df = store.ingestion_log.read()
    assert read_log_statuses(store) == EXPECTED_STATUSES
    assert len(set(column(log_df, "log_id"))) == 5
    assert None not in column(log_df, "processed_at")
    assert set(column(log_df, "event_id")) == {
        None,
        *column(store.events.read(), "event_id"),
    }
    assert rows(log_df.dropna(subset="error_message"), "status") == [("failed",)]


def test_resume_skips_offset_gaps_and_is_idempotent(spark, store):
    ingest.consume_messages(store, make_df(spark, schemas.MESSAGES, MESSAGES[2:3]))
    messages_df = make_df(spark, schemas.MESSAGES, MESSAGES)
    first_run = rows(ingest.resume_consumer(store, messages_df))
    assert first_run == [(0, 2, 2, 1, 0, 1, 4), (1, None, 1, 1, 0, 0, 9)]
    second_run = rows(ingest.resume_consumer(store, messages_df))
    assert second_run == [(0, 4, 0, 0, 0, 0, 4), (1, 9, 0, 0, 0, 0, 9)]


def test_manual_requests_get_new_ids_and_are_logged_without_offsets(spark, store):
    bodies = [
        make_json_body(event_id=uid(1)),
        make_json_body(event_id=7, created_at="x"),
        make_json_body(bid_price=None),
        None,
    ]
    requests = [
        {"request_id": request_id, "received_at": parse_utc("12:00"), "body": body}
        for request_id, body in enumerate(bodies)
    ]
    for _attempt in range(2):
        ingest.insert_manually(store, make_df(spark, schemas.MANUAL_REQUESTS, requests))
    assert read_campaign_ids(store) == ["old", "spring", "spring"]
    assert read_log_statuses(store) == [(None, None, "manual")] * 2
