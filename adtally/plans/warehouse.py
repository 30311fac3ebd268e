"""The scheduled warehouse pipeline: extract, load, rebuild, archive, retrain.

The extract is persisted first, and each downstream task checkpoints the last extract it completed.
A run interrupted at any point therefore resumes with the same batch and reruns any partially
completed task.

All derived data is stored by day. The first run computes all days and later runs only the days in
their batch, which produces the same tables and model without rescanning the history.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.clock import utc_date
from adtally.ml.features import CELL_COLUMNS, PRICE_BINS, count_cells, price_borders
from adtally.ml.registry import ModelRegistry
from adtally.ml.training import train_on_cells
from adtally.operators.admission import find_missing_events
from adtally.operators.event_quality import deduplicate_events
from adtally.operators.timeline import (
    filter_by_arrival_time,
    get_distinct_dates,
    get_max_timestamp,
)
from adtally.plans.ingest import load_events
from adtally.plans.refresh import REPORTING_TABLES, compute_rollups
from adtally.schemas import CLICK_CELLS, EVENTS
from adtally.scratch import workspace
from adtally.session import run_concurrently
from adtally.sources.archive import Archive
from adtally.sources.extracts import ExtractStore
from adtally.sources.files import Journal
from adtally.sources.rollup_table import RollupTable
from adtally.sources.store import Store

TASKS = ("load", "rebuild", "archive", "retrain")

# UTC dates as ISO strings, or ``None`` for all dates.
Days = Collection[str] | None


class Warehouse(Store):
    """A store loaded from another event log, with its extracts, archive and models."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.extracts = ExtractStore(spark, f"{self.root}/extracts")
        self.archive = Archive(spark, f"{self.root}/archive")
        self.models = ModelRegistry(spark, f"{self.root}/models")
        self.click_cells = RollupTable(
            spark,
            f"{self.root}/rollups/click_cells",
            CLICK_CELLS,
            ["event_date", "label", *CELL_COLUMNS],
        )

    def mark(self) -> datetime | None:
        """Return the extract watermark, or the latest ``created_at`` before the first extract."""
        return self.extracts.mark() or get_max_timestamp(
            self.events.read(), "created_at"
        )

    def distinct_events(
        self, folder: str | None = None, days: Days = None
    ) -> DataFrame:
        """Return deduplicated events; imported history may have duplicates from retried loads."""
        events = self.events.read() if days is None else self.events.on_dates(days)
        return deduplicate_events(events.select(*EVENTS.names), folder)


def rebuild_reports(
    store: Store, events: DataFrame, now: datetime | None = None, days: Days = None
) -> None:
    """Overwrite the four reporting tables with the rollups of ``events``.

    With ``days``, ``events`` must be all the events of those days; other days are left unchanged.
    """
    rollups = compute_rollups(store, events, REPORTING_TABLES, now)
    run_concurrently(
        store.spark,
        *[partial(_overwrite_rollup, *item, days) for item in rollups.items()],
    )


def run_warehouse(
    warehouse: Warehouse,
    events: DataFrame,
    tasks: Sequence[str] = TASKS,
    until: datetime | None = None,
) -> int:
    """Extract the new ``events``, run ``tasks`` on them, and return the extract number.

    The load task always runs, even if ``tasks`` omits it. The first run starts after the latest
    event already in the warehouse, and an incomplete run is resumed instead of starting a new one.
    For ``until``, see :meth:`ExtractStore.take`.
    """
    if not _process_pending_extracts(warehouse, tasks):
        warehouse.extracts.take(events, warehouse.mark(), until)
        _process_pending_extracts(warehouse, tasks)
    return warehouse.extracts.last_number()


def repair_warehouse(
    warehouse: Warehouse, events: DataFrame, tasks: Sequence[str] = TASKS
) -> None:
    """Run ``tasks`` on the ``events`` that arrived up to the watermark but were never loaded.

    Regular runs would never pick them up. They get their own extract; the watermark is unchanged.
    """
    _process_pending_extracts(warehouse, tasks)
    if watermark := warehouse.mark():
        expected_events = filter_by_arrival_time(events, None, until=watermark)
        with workspace(warehouse.spark) as folder:
            warehouse.extracts.add(
                find_missing_events(warehouse.events.read(), expected_events, folder),
                watermark,
            )
        _process_pending_extracts(warehouse, tasks)


def _process_pending_extracts(warehouse: Warehouse, tasks: Sequence[str]) -> bool:
    """Run each task on its pending extracts, and return whether any task ran."""
    if unknown := set(tasks).difference(TASKS):
        raise ValueError(f"Unknown tasks {sorted(unknown)}; choose from {TASKS}")
    latest_extract = warehouse.extracts.last_number()
    processed_any = False
    with workspace(warehouse.spark) as folder:
        for task, handler in _build_task_handlers(
            warehouse, f"v{latest_extract}", folder
        ).items():
            journal = Journal(warehouse.spark, warehouse.progress(task))
            last_completed = journal.read().get("extract", 0)
            if last_completed < latest_extract and task in ("load", *tasks):
                handler(
                    warehouse.extracts.read(last_completed + 1, latest_extract),
                    last_completed == 0,
                )
                journal.add({"extract": latest_extract}, after=journal.last_number())
                processed_any = True
    return processed_any


def _build_task_handlers(
    warehouse: Warehouse, version: str, folder: str
) -> dict[str, Callable[[DataFrame, bool], None]]:
    """Map each of :data:`TASKS` to a handler taking a batch and whether it is that task's first."""
    event_date = utc_date("event_time").alias("event_date")
    get_events = cache(partial(warehouse.distinct_events, folder))

    def get_days_to_compute(batch: DataFrame, is_first_run: bool) -> Days:
        return (
            None
            if is_first_run
            else tuple(get_distinct_dates(batch.select(event_date)))
        )

    def rebuild(batch: DataFrame, is_first_run: bool) -> None:
        days = get_days_to_compute(batch, is_first_run)
        rebuild_reports(warehouse, get_events(days), days=days)

    def retrain(batch: DataFrame, is_first_run: bool) -> None:
        if version not in warehouse.models.versions():
            days = get_days_to_compute(batch, is_first_run)
            # Store daily counts in finer price bins so each model can derive its own bin edges.
            bin_edges = price_borders(get_events(days), bins=4 * PRICE_BINS)
            _overwrite_rollup(
                warehouse.click_cells,
                count_cells(get_events(days), bin_edges, event_date),
                days,
            )
            cells = warehouse.click_cells.read()
            warehouse.models.publish(
                train_on_cells(cells, price_borders(cells, "events")), version
            )

    return {
        "load": lambda batch, _is_first_run: load_events(warehouse, batch),
        "rebuild": rebuild,
        "archive": lambda batch, _is_first_run: warehouse.archive.add(batch),
        "retrain": retrain,
    }


def _overwrite_rollup(table: RollupTable, rows: DataFrame, days: Days) -> int:
    return table.replace(rows) if days is None else table.replace_days(rows)
