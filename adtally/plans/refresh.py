"""Refresh the stored rollups from the event log.

Refreshes recompute and replace rows; they never increment a stored metric. They are therefore
idempotent, even after a failure between two tables. A key with no events keeps its existing row.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from adtally.functions.clock import timestamp_or_now, utc_date
from adtally.operators.rollup_rules import rollup_violations
from adtally.operators.rollups import (
    advertiser_daily,
    campaign_daily,
    campaign_hourly,
    publisher_daily,
)
from adtally.operators.timeline import get_distinct_dates, get_max_timestamp
from adtally.scratch import stage, workspace
from adtally.session import run_concurrently
from adtally.sources.archive import Archive
from adtally.sources.arrivals import ArrivalTracker
from adtally.sources.files import Journal
from adtally.sources.rollup_table import RollupTable
from adtally.sources.store import Store

CAMPAIGN_TABLES = ("daily", "hourly")
REPORTING_TABLES = (*CAMPAIGN_TABLES, "publishers", "advertisers")


class RollupValidationError(ValueError):
    """Raised when a strict refresh computes rows that violate reporting database constraints."""


def add_updated_at(daily: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the daily table's ``updated_at`` column, set to ``now`` (default: the write time)."""
    return daily.withColumn("updated_at", timestamp_or_now(now))


def refresh_daily(store: Store, now: datetime | None = None) -> None:
    """Recompute every campaign-day in the event log."""
    store.daily.upsert(add_updated_at(campaign_daily(store.events.read()), now))


def refresh_hourly(store: Store) -> None:
    """Recompute every campaign-hour in the event log."""
    store.hourly.upsert(campaign_hourly(store.events.read()))


def compute_rollups(
    store: Store, events: DataFrame, tables: Sequence[str], now: datetime | None = None
) -> dict[RollupTable, DataFrame]:
    """Aggregate ``events`` for each of the named ``tables``, and return the results by table."""
    aggregators = {
        "daily": lambda events: add_updated_at(campaign_daily(events), now),
        "hourly": campaign_hourly,
        "publishers": publisher_daily,
        "advertisers": advertiser_daily,
    }
    return {getattr(store, name): aggregators[name](events) for name in tables}


def refresh(
    store: Store,
    now: datetime | None = None,
    strict: bool = False,
    tables: Sequence[str] = REPORTING_TABLES,
) -> None:
    """Run a full refresh: upsert the named ``tables``, in order, from the same events.

    All tables are written concurrently before any is published, so they are inconsistent only
    briefly rather than for the duration of a job. With ``strict``, nothing is published if any
    daily or hourly row violates a rule in :mod:`adtally.operators.rollup_rules`.
    """
    now = now or datetime.now(UTC)
    events = store.events.read()
    rollups = compute_rollups(store, events, tables, now)
    with workspace(store.spark) as folder:
        if strict:
            campaign_rollups = compute_rollups(store, events, CAMPAIGN_TABLES, now)
            campaign_rollups = {
                table: stage(df, folder) for table, df in campaign_rollups.items()
            }
            violations = (
                rollup_violations(*campaign_rollups.values())
                .groupBy("broken_rule")
                .count()
                .collect()
            )
            if violations:
                raise RollupValidationError(
                    f"Nothing published; rows per broken rule: {dict(violations)}"
                )
            rollups = {
                table: campaign_rollups.get(table, df) for table, df in rollups.items()
            }
        _upsert_tables(store, rollups)
    _record_refresh(store, now)


def refresh_incremental(
    store: Store,
    now: datetime | None = None,
    overlap: timedelta = timedelta(0),
    tables: Sequence[str] = ("daily",),
) -> None:
    """Recompute the campaign-days and advertiser-days with new events since the last refresh.

    Only the affected date partitions of the log are aggregated, and only affected rows are written.
    While ingestion is running, set ``overlap`` to the maximum batch duration: rows can become
    visible that long after their ``created_at``.
    """
    # Capture the time before reading the log, so the next run picks up events arriving meanwhile.
    now = now or datetime.now(UTC)
    watermark = _get_last_refresh_time(store)
    event_date = utc_date("event_time").alias("event_date")

    # Semi-join after aggregating to avoid shuffling raw events by campaign-day.
    def filter_to_affected_keys(table: RollupTable, df: DataFrame) -> DataFrame:
        with_date = df.withColumn("event_date", table.day())
        return with_date.join(affected_keys, [table.keys[0], "event_date"], "left_semi")

    with workspace(store.spark) as folder:
        new_events = ArrivalTracker(store.events, store.progress("arrivals")).after(
            watermark and watermark - overlap
        )
        affected_keys = stage(
            new_events.select("campaign_id", "advertiser_id", event_date).distinct(),
            folder,
        )
        rollups = compute_rollups(
            store, store.events.on_dates(get_distinct_dates(affected_keys)), tables, now
        )
        _upsert_tables(
            store,
            {
                table: filter_to_affected_keys(table, df)
                for table, df in rollups.items()
            },
        )
    _record_refresh(store, now)


def backfill_days(
    store: Store,
    archive: Archive,
    start_date: date,
    end_date: date,
    now: datetime | None = None,
) -> None:
    """Recompute the daily table from ``start_date`` to ``end_date`` using only the archive."""
    store.daily.upsert(
        add_updated_at(campaign_daily(archive.read(start_date, end_date)), now)
    )


def _upsert_tables(store: Store, rollups: dict[RollupTable, DataFrame]) -> None:
    writes = [partial(table.draft_upsert, df) for table, df in rollups.items()]
    for table, draft in zip(rollups, run_concurrently(store.spark, *writes)):
        table.publish(draft)


def _get_last_refresh_time(store: Store) -> datetime | None:
    """Return the last refresh's start time, or else the daily table's latest ``updated_at``.

    The journal takes precedence because a backfill also sets ``updated_at`` without reading the log.
    """
    started_at = Journal(store.spark, store.progress("refresh")).read().get("began")
    return (
        datetime.fromisoformat(started_at)
        if started_at
        else get_max_timestamp(store.daily.read(), "updated_at")
    )


def _record_refresh(store: Store, started_at: datetime) -> None:
    journal = Journal(store.spark, store.progress("refresh"))
    journal.add({"began": started_at.isoformat()}, after=journal.last_number())
