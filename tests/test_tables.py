from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally import schemas
from adtally.plans import refresh
from adtally.plans.ingest import append_payloads
from adtally.sources import log_table
from adtally.sources.archive import Archive
from adtally.sources.files import Journal
from adtally.streaming.rollups import maintain_hourly
from adtally.streaming.runner import await_streams
from tests.support import (
    parse_utc,
    column,
    corrupt_parquet_files,
    event,
    make_events_df,
    make_df,
    payload,
    rows,
)


def make_hourly_df(spark, *entries):
    """Build an hourly rollup DataFrame from (campaign, hour, impressions) tuples."""
    records = [
        {
            "campaign_id": c,
            "event_hour": parse_utc(h),
            "impressions": n,
            "clicks": 0,
            "spend": Decimal(n),
        }
        for c, h, n in entries
    ]
    return make_df(spark, schemas.HOURLY, records)


def impressions(df) -> list[tuple]:
    return rows(df, "campaign_id", "impressions")


def test_journal_numbers_records_sequentially_and_rejects_conflicting_write(
    spark, tmp_path
):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.read() == {}
    for seq_num in range(10):
        assert journal.last_number() == seq_num
        journal.add({"after": seq_num}, after=seq_num)
    with pytest.raises(FileExistsError):
        journal.add({"after": "late"}, after=9)
    assert (journal.read(1), journal.read()) == ({"after": 0}, {"after": 9})


def test_upsert_inserts_updates_and_preserves_unmatched_rows(spark, store):
    store.hourly.replace(
        make_hourly_df(
            spark, ("a", "10:00", 1), ("b", "10:00", 2), ("a", "2026-03-02", 3)
        )
    )
    base_files = store.hourly.read().inputFiles()
    for _attempt in range(2):
        store.hourly.upsert(
            make_hourly_df(spark, ("a", "10:00", 10), ("c", "11:00", 4))
        )
    assert impressions(store.hourly.read()) == [("a", 3), ("a", 10), ("b", 2), ("c", 4)]
    assert base_files and set(base_files) <= set(store.hourly.read().inputFiles())
    assert impressions(store.hourly.read(version=1)) == [("a", 1), ("a", 3), ("b", 2)]


def test_small_upserts_avoid_partition_rewrite_and_keep_file_count_bounded(
    spark, store
):
    store.hourly.replace(
        make_hourly_df(spark, *[(f"c{i}", "10:00", 0) for i in range(100)])
    )
    base_files = set(store.hourly.read().inputFiles())
    expected = {f"c{i}": 0 for i in range(100)}
    for value, campaign in enumerate(
        ["c1", "c2", "new", "c1", "c3", "c4", "c2"], start=1
    ):
        store.hourly.upsert(make_hourly_df(spark, (campaign, "10:00", value)))
        expected[campaign] = value
        current_df = store.hourly.read()
        assert impressions(current_df) == sorted(expected.items())
        assert (
            base_files < set(current_df.inputFiles())
            and len(current_df.inputFiles()) <= 4
        )
    assert spark.read.parquet(f"{store.hourly.path}/data").count() < 125


def test_compaction_preserves_rows_and_is_not_reprocessed_by_streams(
    spark, store, monkeypatch
):
    log = store.events
    events = [event(), event(), event("2026-03-02"), event(), event("11:00")]
    for batch in (events[:1], events[1:3], events[3:4]):
        log.append(make_events_df(spark, *batch))
    await_streams(maintain_hourly(store))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(log._compactions, "add", None)
        log.compact()
    assert log.files_per_day() == {"2026-03-01": 3, "2026-03-02": 1}
    assert (log.compact(), log.compact()) == (["2026-03-01"], [])
    assert log.files_per_day() == {"2026-03-01": 1, "2026-03-02": 1}

    corrupt_parquet_files(Path(log.path, "utc_date=2026-03-01"))
    log.append(make_events_df(spark, events[4]))
    await_streams(maintain_hourly(store))
    assert impressions(store.hourly.read()) == [
        ("spring", 1),
        ("spring", 1),
        ("spring", 3),
    ]
    for _state in ("with a later append", "compacted again"):
        assert rows(log.read(), *schemas.EVENTS.names) == rows(
            make_events_df(spark, *events)
        )
        log.compact()


def test_compaction_skips_in_progress_append(spark, store, monkeypatch):
    log = store.events
    events = [event() for _ in range(3)]
    for record in events[:2]:
        log.append(make_events_df(spark, record))

    def write_and_compact(*args):
        monkeypatch.undo()
        log_table.write_parquet(*args)
        assert log.compact() == ["2026-03-01"]

    monkeypatch.setattr(log_table, "write_parquet", write_and_compact)
    log.append(make_events_df(spark, events[2]))
    assert log.files_per_day() == {"2026-03-01": 2}
    assert rows(log.read(), *schemas.EVENTS.names) == rows(
        make_events_df(spark, *events)
    )


def test_replace_overwrites_all_partitions(spark, store):
    store.hourly.replace(
        make_hourly_df(spark, ("a", "10:00", 1), ("a", "2026-03-02", 3))
    )
    store.hourly.replace(make_hourly_df(spark, ("b", "10:00", 2)))
    assert impressions(store.hourly.read()) == [("b", 2)]


def test_adopted_rollup_supports_upserts_without_modifying_source_files(
    spark, store, tmp_path
):
    history_dir = tmp_path / "history"
    history_df = make_hourly_df(
        spark, ("a", "10:00", 1), ("b", "10:00", 2), ("a", "2026-03-02", 3)
    )
    history_df.write.parquet(str(history_dir))
    original_contents = {path: path.read_bytes() for path in history_dir.iterdir()}

    store.hourly.adopt(str(history_dir))
    for value in (8, 9):
        store.hourly.upsert(make_hourly_df(spark, ("a", "10:00", value)))
    assert impressions(store.hourly.read()) == [("a", 3), ("a", 9), ("b", 2)]
    assert rows(store.hourly.read(version=1)) == rows(history_df)
    assert impressions(store.hourly.changed_days(since=1, until=3)) == [
        ("a", 9),
        ("b", 2),
    ]

    superseded_dirs = store.hourly.superseded_folders(keep_versions=1)
    assert superseded_dirs and all(
        path.startswith(store.hourly.path) for path in superseded_dirs
    )
    assert {
        path: path.read_bytes() for path in history_dir.iterdir()
    } == original_contents
    with pytest.raises(FileExistsError):
        store.hourly.adopt(str(history_dir))


def test_draft_is_hidden_from_readers_and_conflicts_with_later_commit(spark, store):
    store.hourly.replace(make_hourly_df(spark, ("a", "10:00", 1)))
    draft = store.hourly.draft_upsert(make_hourly_df(spark, ("a", "10:00", 2)))
    assert impressions(store.hourly.read()) == [("a", 1)]
    store.hourly.upsert(make_hourly_df(spark, ("b", "10:00", 3)))
    with pytest.raises(FileExistsError):
        store.hourly.publish(draft)
    assert impressions(store.hourly.read()) == [("a", 1), ("b", 3)]


def test_failed_upsert_leaves_table_unchanged(spark, store):
    store.hourly.replace(make_hourly_df(spark, ("a", "10:00", 1), ("b", "10:00", 2)))
    failing_expr = F.when(
        F.col("campaign_id") == "b", F.raise_error(F.lit("lost"))
    ).otherwise(7)
    with pytest.raises(PySparkException, match="lost"):
        store.hourly.upsert(store.hourly.read().withColumn("impressions", failing_expr))
    assert impressions(store.hourly.read()) == [("a", 1), ("b", 2)]


def test_upsert_is_atomic_for_concurrent_readers(spark, store):
    def make_multi_day_df(value, *campaigns):
        days = [f"2026-03-{day:02d}" for day in range(1, 9)]
        return make_hourly_df(
            spark, *[(c, day, value) for c in campaigns for day in days]
        )

    store.hourly.replace(make_multi_day_df(0, "changing", "kept"))
    snapshots = []
    with ThreadPoolExecutor(1) as pool:
        futures = [
            pool.submit(store.hourly.upsert, make_multi_day_df(n, "changing"))
            for n in (1, 2, 3)
        ]
        while not futures[-1].done():
            snapshots.append(impressions(store.hourly.read()))
    assert [future.result() for future in futures] == [2, 3, 4]
    valid_snapshots = [[("changing", n)] * 8 + [("kept", 0)] * 8 for n in range(4)]
    assert snapshots and all(snapshot in valid_snapshots for snapshot in snapshots)


def test_retained_versions_do_not_read_superseded_folders(spark, store):
    store.hourly.replace(
        make_hourly_df(spark, ("a", "10:00", 1), ("a", "2026-03-02", 9))
    )
    for value in (2, 3):
        store.hourly.upsert(make_hourly_df(spark, ("a", "10:00", value)))
    unreferenced_dirs = set(store.hourly.superseded_folders(keep_versions=3))
    for path in unreferenced_dirs:
        corrupt_parquet_files(Path(path))
    assert impressions(store.hourly.read(version=1)) == [("a", 1), ("a", 9)]
    assert impressions(store.hourly.read(version=2)) == [("a", 2), ("a", 9)]
    [path] = set(store.hourly.superseded_folders(keep_versions=1)) - unreferenced_dirs
    corrupt_parquet_files(Path(path))
    assert impressions(store.hourly.read()) == [("a", 3), ("a", 9)]


def test_events_between_is_half_open_and_prunes_partitions(spark, store):
    times = [
        "2026-02-28 23:59",
        "09:59:59.999999",
        "10:00",
        "23:59:59.999999",
        "2026-03-02",
    ]
    store.events.append(
        make_events_df(spark, *map(event, times), event("11:00", campaign_id="fall"))
    )
    for day in ("2026-02-28", "2026-03-02"):
        corrupt_parquet_files(Path(store.events.path, f"utc_date={day}"))
    start = parse_utc("10:00")
    end = parse_utc("2026-03-02")
    assert store.events_between(start, end).count() == 3
    spring_rows = rows(store.events_between(start, end, "spring"), "event_time")
    assert spring_rows == [(parse_utc("10:00"),), (parse_utc("23:59:59.999999"),)]


def test_log_adopts_existing_table_once_without_modifying_it(spark, store, tmp_path):
    history_dir = tmp_path / "history"
    with pytest.raises(FileNotFoundError):
        store.events.adopt(str(history_dir))
    make_events_df(spark, event(campaign_id="old")).write.parquet(str(history_dir))
    original_files = sorted(history_dir.iterdir())

    store.events.adopt(str(history_dir))
    store.events.append(make_events_df(spark, event(campaign_id="new")))
    assert rows(store.events.on_dates([date(2026, 3, 1)]), "campaign_id") == [
        ("new",),
        ("old",),
    ]
    assert sorted(history_dir.iterdir()) == original_files
    with pytest.raises(FileExistsError):
        store.events.adopt(str(history_dir))


def test_ingest_refresh_and_archive_handle_extreme_timestamps(spark, store):
    times = [
        "0001-01-01T00:00:00+15:00",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-15:00",
    ]
    payloads = [payload(i, event_time=time) for i, time in enumerate(times)]
    append_payloads(store, make_df(spark, schemas.PAYLOADS, payloads))
    refresh.refresh_incremental(store)
    assert column(store.daily.read(), "impressions") == [1, 1, 1]
    refresh.refresh(store)
    assert store.daily.read().count() == store.hourly.read().count() == 3
    archive = Archive(spark, f"{store.root}/archive")
    for _attempt in range(2):
        archive.add(store.events.read())
    assert rows(archive.read(), "year") == [(0,), (1582,), (10000,)]


def test_refresh_recovers_from_interruption_after_daily_table(spark, store):
    store.events.append(make_events_df(spark, event(), event("11:00")))
    refresh.refresh_daily(store, parse_utc("12:00"))
    for _attempt in range(2):
        refresh.refresh(store, parse_utc("13:00"))
    assert rows(store.daily.read(), "impressions", "updated_at") == [
        (2, parse_utc("13:00"))
    ]
    assert impressions(store.hourly.read()) == [("spring", 1)] * 2


def test_strict_refresh_publishes_nothing_when_validation_fails(spark, store):
    store.events.append(make_events_df(spark, event()))
    refresh.refresh(store, strict=True)
    store.events.append(make_events_df(spark, event(), event("2026-03-02", "bid")))
    with pytest.raises(refresh.RollupValidationError, match="ctr_null"):
        refresh.refresh(store, strict=True)
    assert (
        impressions(store.daily.read())
        == impressions(store.hourly.read())
        == [("spring", 1)]
    )


def test_incremental_refresh_fully_recomputes_only_affected_keys(spark, store):
    store.events.append(make_events_df(spark, event(), event(campaign_id="fall")))
    refresh.refresh_incremental(store, parse_utc("12:00"))
    store.events.append(make_events_df(spark, event(stored="2026-03-09")))
    refresh.refresh_incremental(store, parse_utc("2026-03-10"))
    assert rows(store.daily.read(), "campaign_id", "impressions", "updated_at") == [
        ("fall", 1, parse_utc("12:00")),
        ("spring", 2, parse_utc("2026-03-10")),
    ]
    refresh.refresh_incremental(store)
    assert store.daily.version() == 2


def test_overlap_window_includes_batch_committed_after_last_refresh(spark, store):
    store.events.append(make_events_df(spark, event()))
    refresh.refresh(store, parse_utc("12:00"))
    store.events.append(make_events_df(spark, event(stored="11:59")))
    overlap = timedelta(minutes=5)
    refresh.refresh_incremental(store, overlap=overlap, tables=refresh.REPORTING_TABLES)
    assert (
        impressions(store.daily.read())
        == impressions(store.hourly.read())
        == [("spring", 2)]
    )
    assert impressions(store.publishers.read()) == [("spring", 2)]
    assert column(store.advertisers.read(), "total_impressions") == [2]


def test_archive_deduplicates_events_across_retried_batches(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    events = [event(), event("2026-02-28"), event("2026-02-28", stored="2026-03-05")]
    for batch in (events[:1], events[:2], events[2:], events[2:], []):
        archive.add(make_events_df(spark, *batch))
    assert rows(archive.read(), *schemas.EVENTS.names) == rows(
        make_events_df(spark, *events)
    )


def test_incremental_refresh_includes_pending_events_after_backfill(
    spark, store, tmp_path
):
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.add(make_events_df(spark, event("2026-01-01", campaign_id="winter")))
    refresh.refresh(store, parse_utc("09:00"))
    store.events.append(make_events_df(spark, event()))
    refresh.backfill_days(
        store, archive, date(2026, 1, 1), date(2026, 1, 1), parse_utc("11:00")
    )
    refresh.refresh_incremental(store, parse_utc("12:00"))
    assert impressions(store.daily.read()) == [("spring", 1), ("winter", 1)]


def test_backfill_prunes_archive_partitions_outside_date_range(spark, store, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    days = ["2025-12-30", "2025-12-31", "2026-01-01", "2026-03-01"]
    archive.add(make_events_df(spark, *map(event, days)))
    corrupt_parquet_files(tmp_path / "archive/year=2025/month=12/day=30")
    corrupt_parquet_files(tmp_path / "archive/year=2026/month=3")
    refresh.backfill_days(store, archive, date(2025, 12, 31), date(2026, 1, 1))
    assert rows(store.daily.read(), "event_date") == [
        (date(2025, 12, 31),),
        (date(2026, 1, 1),),
    ]
