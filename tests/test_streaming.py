from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from adtally import schemas
from adtally.operators.rollups import campaign_daily
from adtally.plans.ingest import Receipt
from adtally.queries import load_expected_sql
from adtally.queries.applications import refresh_with_live_readers
from adtally.sources.parquet import read_parquet, stream_parquet, write_parquet
from adtally.streaming.ingest import ingest_feed
from adtally.streaming.replay import split_into_batches, prepare_stream_source
from adtally.streaming.rollups import (
    maintain_daily,
    maintain_hourly,
    publish_closed_hours,
)
from adtally.streaming.runner import await_streams
from tests.support import (
    assert_same_table,
    parse_utc,
    column,
    event,
    make_events_df,
    make_df,
    payload,
    rows,
    run_sql,
    write_dataset,
)


def test_late_event_updates_rollups_without_double_counting_device(spark, store):
    store.events.append(make_events_df(spark, event(), event("2026-03-11")))
    await_streams(maintain_daily(store), maintain_hourly(store))
    store.events.append(
        make_events_df(spark, event("10:30", stored="2026-03-11 10:00"))
    )
    daily_query = maintain_daily(store)
    await_streams(daily_query, maintain_hourly(store))

    assert rows(store.daily.read(), "impressions", "unique_devices") == [(1, 1), (2, 1)]
    assert rows(store.hourly.read(), "event_hour", "impressions")[0] == (
        parse_utc("10:00"),
        2,
    )
    assert [
        state.numRowsUpdated for state in daily_query.lastProgress.stateOperators
    ] == [1, 0]


def test_state_stays_bounded_and_evicted_day_is_recomputed_exactly(spark, store):
    def process_batch(*events) -> int:
        store.events.append(make_events_df(spark, *events))
        await_streams(query := maintain_daily(store, open_days=2))
        return sum(state.numRowsTotal for state in query.lastProgress.stateOperators)

    def make_events(*days):
        return [
            event(f"2026-03-{day:02d}", device_id=device)
            for day in days
            for device in "ab"
        ]

    state_sizes = [
        process_batch(*make_events(*range(1, 13))),
        *(process_batch(*make_events(day)) for day in (13, 14, 15)),
    ]
    late_events = [event(device_id=device, stored="2026-03-15") for device in "ac"]
    assert [*state_sizes, process_batch(*late_events, event("1969-12-31"))] == [6] * 5
    assert rows(store.daily.read().drop("updated_at")) == rows(
        campaign_daily(store.events.read())
    )
    assert (
        spark.conf.get("spark.sql.streaming.statefulOperator.checkCorrectness.enabled")
        == "true"
    )


def test_live_readers_see_late_event_after_state_eviction(spark, tmp_path):
    events = [
        event("2025-09-01"),
        event("2025-10-31"),
        event("2025-09-01", stored="2025-11-05"),
    ]
    data_dir = write_dataset(tmp_path, ad_events=events)
    actual = refresh_with_live_readers(spark, data_dir, every="1 second").toArrow()
    assert_same_table(
        actual, run_sql(data_dir, load_expected_sql("refresh_with_live_readers"))
    )


def test_far_future_event_does_not_evict_current_window(spark, store):
    today = datetime.now(UTC).date().isoformat()
    for time in (today, "9999-01-01", today):
        store.events.append(make_events_df(spark, event(time)))
        await_streams(query := maintain_hourly(store))
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert rows(store.hourly.read(), "impressions") == [(1,), (2,)]


def test_devices_are_deduplicated_within_and_across_batches(spark, store):
    for batch_id in range(4):
        blank_device_events = [event(device_id="") for _ in range(20)]
        store.events.append(
            make_events_df(
                spark, *blank_device_events, event(device_id=f"tv-{batch_id}")
            )
        )
    await_streams(maintain_daily(store, files_per_batch=1))
    snapshots = [
        store.daily.read(version) for version in range(1, store.daily.version() + 1)
    ]
    assert [
        rows(daily_df, "impressions", "unique_devices") for daily_df in snapshots
    ] == [[(21 * num_batches, 1 + num_batches)] for num_batches in (1, 2, 3, 4)]


def test_ingest_is_idempotent_after_crash_before_checkpoint_commit(
    spark, store, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    payloads = [payload(1), payload(2), payload(3, event_type=None)]
    write_parquet(make_df(spark, schemas.PAYLOADS, payloads), input_dir)
    source_df = stream_parquet(spark, input_dir, schemas.PAYLOADS)
    results = []

    def crash(_result):
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        await_streams(ingest_feed(store, source_df, on_batch=crash))
    for _restart in range(2):
        await_streams(ingest_feed(store, source_df, on_batch=results.append))
    assert results == [Receipt(replayed=2, rejected=1)]
    assert (store.events.read().count(), store.quarantine.read().count()) == (2, 1)


def test_replayed_rollup_batch_is_not_double_counted(spark, store, monkeypatch):
    original_upsert = store.daily.upsert

    def upsert_and_crash(daily_df):
        original_upsert(daily_df)
        raise OSError("power cut")

    store.events.append(make_events_df(spark, event()))
    await_streams(maintain_daily(store))
    store.events.append(make_events_df(spark, event(), event(device_id="other")))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(store.daily, "upsert", upsert_and_crash)
        await_streams(maintain_daily(store))
    await_streams(maintain_daily(store))
    assert rows(store.daily.read(), "impressions", "unique_devices") == [(3, 2)]


def test_long_running_streams_propagate_payloads_to_rollup(spark, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    interval = "200 milliseconds"
    source_df = stream_parquet(spark, input_dir, schemas.PAYLOADS)
    queries = [
        ingest_feed(store, source_df, interval),
        maintain_hourly(store, interval),
    ]
    try:
        for count in (1, 2):
            write_parquet(make_df(spark, schemas.PAYLOADS, [payload(count)]), input_dir)
            for query in queries:
                query.processAllAvailable()
            assert column(store.hourly.read(), "impressions") == [count]
    finally:
        for query in queries:
            query.stop()


def test_closed_hour_is_published_once_and_evicted_from_state(spark, store, tmp_path):
    output_dir = str(tmp_path / "closed")

    def process_batch(*times):
        store.events.append(make_events_df(spark, *map(event, times)))
        query = publish_closed_hours(
            store.events.stream(), output_dir, store.progress("closed")
        )
        await_streams(query)
        published_df = read_parquet(spark, output_dir, schemas.CLOSED_HOURS)
        num_open_windows = query.lastProgress.stateOperators[0].numRowsTotal
        return rows(published_df, "event_hour", "counted_events"), num_open_windows

    assert process_batch("10:15", "12:59:59.999999") == ([], 2)
    assert process_batch("10:45", "13:00") == ([(parse_utc("10:00"), 2)], 2)
    assert process_batch("10:50") == ([(parse_utc("10:00"), 2)], 2)


def test_on_time_pre_epoch_event_is_published(spark, store, tmp_path):
    output_dir = str(tmp_path / "closed")
    store.events.append(make_events_df(spark, event("1969-12-31 20:10"), event()))
    await_streams(
        publish_closed_hours(
            store.events.stream(), output_dir, store.progress("closed")
        )
    )
    published_df = read_parquet(spark, output_dir, schemas.CLOSED_HOURS)
    assert rows(published_df, "event_hour", "counted_events") == [
        (parse_utc("1969-12-31 20:00"), 1)
    ]


def test_replay_batches_are_ordered_and_complete(spark):
    df = spark.range(90).selectExpr("id div 2 AS tick")
    batches = [
        sorted(column(batch_df, "tick")) for batch_df in split_into_batches(df, "tick")
    ]
    assert [len(batch) for batch in batches] == [30, 30, 30]
    assert sum(batches, []) == column(df, "tick")


@pytest.mark.parametrize("files", [1, 6])
def test_static_table_is_replayed_in_three_micro_batches(spark, store, tmp_path, files):
    input_dir = str(tmp_path / "recorded")
    events_df = make_events_df(
        spark, *[event(f"10:{minute:02d}") for minute in range(60)]
    )
    events_df.repartition(files).write.parquet(input_dir)
    stream_dir, files_per_batch = prepare_stream_source(
        spark, input_dir, schemas.EVENTS
    )
    assert (stream_dir == input_dir) == (files > 1)

    store.events.adopt(stream_dir)
    await_streams(maintain_hourly(store, files_per_batch=files_per_batch))
    assert store.hourly.version() == 3
    assert column(store.hourly.read(), "impressions") == [60]
