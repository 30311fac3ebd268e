import json
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from adtally import schemas
from adtally.operators.submissions import encode_messages
from adtally.plans.refresh import refresh, refresh_incremental
from adtally.sources import json_reports, topic
from adtally.sources.files import get_java_class
from adtally.sources.jdbc import CLOCK, Database, JdbcTable, trial_database
from adtally.sources.store import Store
from adtally.streaming.ingest import consume_topic
from adtally.streaming.publishing import publish_events
from adtally.streaming.runner import await_streams
from tests.support import parse_utc, column, event, make_events_df, rows

# The first two events have the same local time in New York, on the night DST ends.
EVENTS = [
    event("2025-11-02 05:30:00.000001", price="-999999.9999", campaign_id=""),
    event("2025-11-02 06:30:00.000001", price="0", campaign_id=' "quoted" \\ \n '),
    event("10:00", price="0.0001", campaign_id="📺" * 50),
]


@pytest.fixture
def database(spark):
    with trial_database(spark) as database:
        yield database


@pytest.fixture
def jvm_in_new_york(spark):
    timezone_class = get_java_class(spark, "java.util.TimeZone")
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


@pytest.mark.usefixtures("jvm_in_new_york")
@pytest.mark.parametrize("time_type", [None, CLOCK])
def test_jdbc_read_returns_each_row_once_for_any_partition_bounds(
    spark, database, time_type
):
    unusual_id_events = [
        event(event_id=key) for key in ("", "8000", "ffff", "it's", "Z", "📺")
    ]
    dst_gap_events = [] if time_type else [event("2025-03-09 02:30")]
    pre_epoch_event = event("1969-12-31 23:59:59.999999")
    events = make_events_df(
        spark, *EVENTS, *unusual_id_events, pre_epoch_event, *dst_gap_events
    )
    table = JdbcTable(spark, database, "events", time_type=time_type)
    table.append(events)
    assert table.read().rdd.getNumPartitions() == database.connections
    for partition_bounds in (None, [], ["it's", "", "8000"]):
        assert rows(table.read(partition_bounds)) == rows(events)


def test_jdbc_append_recovers_from_duplicate_task_commit(spark, database, monkeypatch):
    table = JdbcTable(spark, database, "events")
    original_insert = table._insert

    def insert_first_event_twice(_missing_df):
        monkeypatch.undo()
        original_insert(make_events_df(spark, EVENTS[0]))
        original_insert(make_events_df(spark, EVENTS[0]))

    monkeypatch.setattr(table, "_insert", insert_first_event_twice)
    table.append(make_events_df(spark, *EVENTS))
    assert rows(table.read()) == rows(make_events_df(spark, *EVENTS))


def test_create_if_absent_propagates_errors_other_than_missing_table(spark, database):
    with pytest.raises(Py4JJavaError, match="executeQuery"):
        JdbcTable(spark, database, "not a name").create_if_absent()


def test_missing_jdbc_config_error_includes_key(spark):
    with pytest.raises(ValueError, match="spark.adtally.jdbc.url"):
        Database.from_session(spark)


def test_published_events_are_ingested_unchanged_and_deduplicated(
    spark, store, tmp_path
):
    events = make_events_df(spark, *EVENTS)
    folder_topic = topic.FolderTopic(spark, str(tmp_path / "topic"))
    for _ in range(2):
        folder_topic.publish(encode_messages(events))
    await_streams(consume_topic(store, folder_topic.subscribe()))
    expected_df = events.drop("created_at")
    assert rows(store.events.read(), *expected_df.columns) == rows(expected_df)
    assert (
        sorted(column(store.ingestion_log.read(), "status"))
        == ["skipped"] * 3 + ["success"] * 3
    )


def test_events_replicate_between_stores_via_topic(spark, store, tmp_path):
    folder_topic = topic.FolderTopic(spark, f"{tmp_path}/topic")
    replica = Store(spark, f"{tmp_path}/copy")
    for batch in (EVENTS[:1], EVENTS[1:]):
        store.events.append(make_events_df(spark, *batch))
        await_streams(
            publish_events(
                store.events.stream(), folder_topic.publish, store.progress("publish")
            )
        )
    await_streams(consume_topic(replica, folder_topic.subscribe()))
    expected_df = make_events_df(spark, *EVENTS).drop("created_at")
    assert rows(replica.events.read(), *expected_df.columns) == rows(expected_df)
    assert folder_topic.read().count() == len(EVENTS)


def test_messages_round_trip_through_kafka_connector_schema(spark):
    messages = encode_messages(make_events_df(spark, *EVENTS))
    records = topic.to_kafka_records(messages).selectExpr(
        "*", "'events' AS topic", "2 AS partition", "7L AS offset", "now() AS timestamp"
    )
    received = topic.from_kafka_records(records)
    assert received.schema.simpleString() == schemas.MESSAGES.simpleString()
    assert rows(received, *messages.columns) == rows(messages)


def test_campaign_documents_round_trip_as_standard_json(spark, store, tmp_path):
    store.events.append(
        make_events_df(spark, *EVENTS, event("2026-03-02", "bid"), event())
    )
    refresh(store, parse_utc("12:00:00.000001"))
    documents = json_reports.build_campaign_documents(
        store.daily.read(), store.hourly.read()
    )
    path = tmp_path / "documents"
    json_reports.export_json(documents, str(path))

    lines = [
        line for part in path.glob("*.json") for line in part.read_bytes().splitlines()
    ]
    parsed = [json.loads(line, parse_float=Decimal) for line in lines]
    by_campaign = {document["campaign_id"]: document for document in parsed}
    assert by_campaign.keys() == {"spring", *(row["campaign_id"] for row in EVENTS)}
    first, second = by_campaign["spring"]["daily"]
    assert (date.fromisoformat(first["event_date"]), second["ctr"]) == (
        date(2026, 3, 1),
        None,
    )
    assert first["updated_at"] == "2026-03-01T12:00:00.000001+00:00"
    assert by_campaign[""]["hourly"][0]["spend"] == Decimal("-999999.9999")

    imported = json_reports.import_json(
        spark, str(path), json_reports.CAMPAIGN_DOCUMENT
    )
    assert rows(imported) == rows(documents)
