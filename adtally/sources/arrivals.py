"""Incrementally read events ingested after a watermark, without scanning older log files.

The log is partitioned by event time, so a late event can land in any partition. Completed appends
are immutable, so one can be skipped once the watermark has reached its maximum ``created_at``.
"""

from bisect import bisect_left
from datetime import datetime

from pyspark.sql import DataFrame

from adtally.functions.clock import from_micros, to_micros
from adtally.operators.timeline import filter_by_arrival_time, get_max_timestamp
from adtally.sources.files import Journal, qualify_path
from adtally.sources.log_table import LogTable


class ArrivalTracker:
    """One job's read-only incremental view of ``log``, with checkpoints stored at ``path``.

    Each checkpoint records an upper bound (``latest``) on ``created_at`` for the adopted table and
    all appends up to number ``through``. Checkpoints are only an optimization, so losing them does
    not affect results. An adopted table is assumed to be immutable.
    """

    def __init__(self, log: LogTable, path: str):
        self.log = log
        self._notes = Journal(log.spark, path)

    def after(self, watermark: datetime | None) -> DataFrame:
        """Return events with ``created_at`` after ``watermark``, or all events if it is ``None``."""
        if watermark is None:
            return self.log.read()
        source = [qualify_path(self.log.spark, self.log.path), self.log.history()]

        def exceeds_watermark(version: int) -> bool:
            latest_micros = self._notes.read(version)["latest"]
            return latest_micros is not None and latest_micros > to_micros(watermark)

        versions = range(1, self._take_note(source) + 1)
        checkpoint = self._notes.read(
            bisect_left(versions, True, key=exceeds_watermark)
        )
        return filter_by_arrival_time(self._beyond(checkpoint, source), watermark)

    def _take_note(self, source: list) -> int:
        """Checkpoint any newly completed appends and return the latest checkpoint version."""
        version = self._notes.last_number()
        checkpoint = self._notes.read(version)
        log_position = {"source": source, "through": self.log.last_settled_append()}
        if checkpoint == checkpoint | log_position:
            return version
        timestamps = (
            from_micros(checkpoint.get("latest")),
            get_max_timestamp(self._beyond(checkpoint, source), "created_at"),
        )
        latest_micros = max((to_micros(ts) for ts in timestamps if ts), default=None)
        return self._notes.add(log_position | {"latest": latest_micros}, after=version)

    def _beyond(self, checkpoint: dict, source: list) -> DataFrame:
        """Return all events not covered by ``checkpoint``, possibly including some that are."""
        is_same_source = checkpoint.get("source") == source
        return (
            self.log.appended_after(checkpoint["through"])
            if is_same_source
            else self.log.read()
        )
