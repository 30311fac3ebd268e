from pathlib import Path

import pytest

from adtally.plans.warehouse import Warehouse, repair_warehouse, run_warehouse
from adtally.sources.extracts import ExtractStore
from tests.support import (
    parse_utc,
    column,
    corrupt_parquet_files,
    event,
    make_events_df,
    rows,
)

LOADED = event("09:00", campaign_id="loaded")
MISSED = event("08:00", campaign_id="missed")
LATE = event("2026-02-01", stored="10:00", campaign_id="late")
FRESH = event("11:00", campaign_id="fresh")
NEXT = event("12:00", campaign_id="next")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.events.append(make_events_df(spark, LOADED, LOADED))
    return warehouse


def collect_campaign_ids(df) -> list[str]:
    return sorted(column(df, "campaign_id"))


def test_extracts_filter_by_ingestion_time_and_keep_watermark_when_empty(
    spark, tmp_path
):
    extracts = ExtractStore(spark, str(tmp_path / "extracts"))
    events_df = make_events_df(spark, LOADED, LATE, FRESH, NEXT)
    first_extract = extracts.take(
        events_df, after=parse_utc("09:00"), until=parse_utc("11:30")
    )
    assert (collect_campaign_ids(extracts.read(first_extract)), extracts.mark()) == (
        ["fresh", "late"],
        parse_utc("11:00"),
    )
    assert collect_campaign_ids(extracts.read(extracts.take(events_df))) == ["next"]
    assert collect_campaign_ids(extracts.read(extracts.take(events_df))) == []
    assert extracts.mark() == parse_utc("12:00")


def test_partial_load_does_not_advance_watermark(spark, warehouse, monkeypatch):
    original_append = warehouse.events.append

    def append_latest_and_crash(batch_df):
        original_append(batch_df.filter("campaign_id = 'fresh'"))
        raise OSError("power cut")

    events_df = make_events_df(spark, LOADED, MISSED, LATE, FRESH)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(warehouse.events, "append", append_latest_and_crash)
        run_warehouse(warehouse, events_df, ["load"])
    for _attempt in range(2):
        run_warehouse(warehouse, events_df, ["load"])
    assert collect_campaign_ids(warehouse.events.read()) == [
        "fresh",
        "late",
        "loaded",
        "loaded",
    ]


@pytest.mark.parametrize(
    ("table", "method"),
    [
        ("events", "append"),
        ("hourly", "replace"),
        ("archive", "add"),
        ("models", "publish"),
    ],
)
def test_failed_run_resumes_with_same_batch(
    spark, warehouse, monkeypatch, table, method
):
    original_write = getattr(getattr(warehouse, table), method)

    def write_and_crash(*args):
        original_write(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(getattr(warehouse, table), method, write_and_crash)
        run_warehouse(warehouse, make_events_df(spark, LOADED, LATE, FRESH))

    assert (
        run_warehouse(warehouse, make_events_df(spark, LOADED, LATE, FRESH, NEXT)) == 1
    )
    for rollup in (warehouse.daily, warehouse.hourly, warehouse.publishers):
        counts = rows(rollup.read(), "campaign_id", "impressions")
        assert counts == [("fresh", 1), ("late", 1), ("loaded", 1)]
    assert collect_campaign_ids(warehouse.archive.read()) == ["fresh", "late"]
    assert warehouse.models.versions() == ["v1"]
    assert warehouse.models.load().trained_on.events == 3


def test_task_catches_up_on_skipped_runs(spark, warehouse):
    run_warehouse(warehouse, make_events_df(spark, FRESH), ["load"])
    run_warehouse(warehouse, make_events_df(spark, FRESH, NEXT), ["load"])
    run_warehouse(warehouse, make_events_df(spark, FRESH, NEXT), ["load", "archive"])
    assert collect_campaign_ids(warehouse.archive.read()) == ["fresh", "next"]
    with pytest.raises(ValueError, match="Unknown tasks"):
        run_warehouse(warehouse, make_events_df(spark), ["vacuum"])


def test_incremental_run_reads_and_recomputes_only_affected_partitions(
    spark, warehouse
):
    run_warehouse(warehouse, make_events_df(spark, LATE, FRESH))
    new_event = event("12:00", campaign_id="loaded")
    run_warehouse(warehouse, make_events_df(spark, new_event), ["load"])
    corrupt_parquet_files(Path(warehouse.events.path, "utc_date=2026-02-01"))
    assert run_warehouse(warehouse, make_events_df(spark, new_event)) == 2

    assert rows(
        warehouse.daily.read(), "campaign_id", "impressions", "unique_devices"
    ) == [
        ("fresh", 1, 1),
        ("late", 1, 1),
        ("loaded", 2, 1),
    ]
    summary = rows(warehouse.advertisers.read(), "total_campaigns", "total_impressions")
    assert summary == [(1, 1), (2, 3)]
    assert [warehouse.models.load(name).trained_on.events for name in ("v1", "v2")] == [
        3,
        4,
    ]


def test_load_deduplicates_without_scanning_earlier_partitions(spark, warehouse):
    for record in (LATE, FRESH):
        run_warehouse(warehouse, make_events_df(spark, record), ["load"])
    corrupt_parquet_files(Path(warehouse.events.path, "utc_date=2026-02-01"))
    duplicates = [
        {**NEXT, "event_id": original["event_id"]} for original in (LOADED, LATE)
    ]
    run_warehouse(warehouse, make_events_df(spark, *duplicates), ["load"])
    assert collect_campaign_ids(warehouse.events.on_dates(["2026-03-01"])) == [
        "fresh",
        "loaded",
        "loaded",
    ]


def test_repair_runs_all_tasks_on_missed_events_without_changing_watermark(
    spark, warehouse
):
    events_df = make_events_df(spark, LOADED, MISSED, FRESH)
    repair_warehouse(warehouse, events_df)
    assert collect_campaign_ids(warehouse.daily.read()) == ["loaded", "missed"]
    assert collect_campaign_ids(warehouse.archive.read()) == ["missed"]
    assert (warehouse.mark(), warehouse.models.load().trained_on.events) == (
        parse_utc("09:00"),
        2,
    )

    repair_warehouse(warehouse, events_df, ["load"])
    run_warehouse(warehouse, events_df, ["load"])
    assert collect_campaign_ids(warehouse.events.read()) == [
        "fresh",
        "loaded",
        "loaded",
        "missed",
    ]
