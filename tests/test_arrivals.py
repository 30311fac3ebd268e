from pathlib import Path

import pytest

from adtally.plans.refresh import refresh_incremental
from adtally.sources import log_table
from adtally.sources.arrivals import ArrivalTracker
from tests.support import (
    parse_utc,
    column,
    corrupt_parquet_files,
    event,
    make_events_df,
    rows,
)


@pytest.fixture
def since(store):
    """Return a function that lists the campaign IDs of events stored after a given time.

    Each call creates a new tracker to simulate a separate job run.
    """

    def get_campaign_ids(time: str | None) -> list[str]:
        new_events = ArrivalTracker(store.events, store.progress("test")).after(
            time and parse_utc(time)
        )
        return sorted(column(new_events, "campaign_id"))

    return get_campaign_ids


def append(store, campaign_id: str, created_at: str, time: str = "08:00") -> None:
    store.events.append(
        make_events_df(
            store.spark, event(time, stored=created_at, campaign_id=campaign_id)
        )
    )


def test_handles_out_of_order_watermarks_and_appends(store, since):
    assert since("09:00") == []
    append(store, "b", "11:00")
    assert since("09:00") == ["b"]
    append(store, "a", "10:00")
    assert since("11:00") == []
    append(store, "c", "12:00")
    store.events.compact()
    assert [since(time) for time in ("12:00", "11:00", "10:00")] == [
        [],
        ["c"],
        ["b", "c"],
    ]
    assert since("09:00") == since(None) == ["a", "b", "c"]


def test_in_flight_append_is_not_skipped(store, since, monkeypatch):
    original_write = log_table.write_parquet

    def poll_then_write(*args):
        assert since("09:00") == []
        original_write(*args)

    monkeypatch.setattr(log_table, "write_parquet", poll_then_write)
    append(store, "slow", "10:00")
    assert since("09:00") == ["slow"]


def test_table_adopted_later_is_read_until_watermark_passes_it(
    spark, store, since, tmp_path
):
    assert since("09:00") == []
    make_events_df(spark, event("10:00", campaign_id="old")).write.parquet(
        str(tmp_path / "history")
    )
    store.events.adopt(str(tmp_path / "history"))
    assert since("09:00") == ["old"]
    corrupt_parquet_files(tmp_path / "history")
    append(store, "new", "11:00")
    assert since("10:00") == ["new"]


def test_incremental_refresh_skips_unchanged_date_partitions(store):
    append(store, "winter", "09:00", time="2026-01-01")
    for time in ("10:00", "11:00"):
        refresh_incremental(store, parse_utc(time))
    corrupt_parquet_files(Path(store.events.path, "utc_date=2026-01-01"))
    append(store, "late", "11:30", time="2026-02-01")
    refresh_incremental(store, parse_utc("12:00"))
    assert rows(store.daily.read(), "campaign_id", "impressions") == [
        ("late", 1),
        ("winter", 1),
    ]
