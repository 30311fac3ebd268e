"""Timestamp conversions and day and hour bucketing.

Buckets are computed with epoch arithmetic, so they do not depend on the session time zone.
They are half-open: 11:00:00 belongs to hour 11.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
_DAY_MICROS = DAY_SECONDS * 1_000_000

# Bound for open-ended ranges; further from the epoch than any event timestamp.
_MICROS_SENTINEL = 1 << 62

# JSON timestamp format: ISO-8601 in UTC with microsecond precision.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta.resolution


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(dt)))


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return ``dt`` as a timestamp literal, or the query's current timestamp if it is ``None``."""
    return F.current_timestamp() if dt is None else timestamp_literal(dt)


@dataclass(frozen=True)
class Span:
    """An inclusive time range from ``first`` to ``last``, in epoch microseconds.

    Unlike a datetime, this can represent any timestamp that a producer might send.
    """

    first: int
    last: int

    @classmethod
    def half_open(cls, start: datetime, end: datetime) -> "Span":
        return cls(to_micros(start), to_micros(end) - 1)

    @classmethod
    def of_days(cls, start_date: date | None, end_date: date | None) -> "Span":
        """Build a span from an inclusive UTC date range. ``None`` leaves that end unbounded."""
        return cls(
            (
                day_number(str(start_date)) * _DAY_MICROS
                if start_date
                else -_MICROS_SENTINEL
            ),
            (
                (day_number(str(end_date)) + 1) * _DAY_MICROS - 1
                if end_date
                else _MICROS_SENTINEL
            ),
        )

    @staticmethod
    def aggregate(ts_col: str) -> Column:
        """Aggregate ``ts_col`` to ``[min, max]`` in epoch microseconds; zeros if it has no values."""
        return F.array(
            *[F.zeroifnull(F.unix_micros(agg_fn(ts_col))) for agg_fn in (F.min, F.max)]
        )

    def contains(self, ts_col: str) -> Column:
        return F.col(ts_col).between(
            *[F.timestamp_micros(F.lit(n)) for n in (self.first, self.last)]
        )

    def touches(self, day: str) -> bool:
        """Return whether the span overlaps ``day``, a UTC date in ISO format."""
        return self.first // _DAY_MICROS <= day_number(day) <= self.last // _DAY_MICROS


def day_number(day: str) -> int:
    """Return days since the epoch. Unlike ``date``, this supports years outside 1 to 9999."""
    return int(np.datetime64(day, "D").astype(np.int64))


def is_date_in_days(day: Column | str, days: Collection[str]) -> Column:
    """Check whether the date column ``day`` is in ``days``, given as ISO date strings.

    On a stored column, predicate pushdown skips row groups outside the date range.
    """
    epoch_days = sorted(map(day_number, days))
    if not epoch_days:
        return F.lit(False)
    day = F.col(day) if isinstance(day, str) else day
    in_range = day.between(
        *(F.date_from_unix_date(F.lit(epoch_days[i])) for i in (0, -1))
    )
    has_gaps = epoch_days[-1] - epoch_days[0] >= len(epoch_days)
    return in_range & F.unix_date(day).isin(epoch_days) if has_gaps else in_range


def is_timestamp_in_days(ts_col: str, days: Collection[str]) -> Column:
    """Check whether ``ts_col`` falls on one of the UTC ``days``. Out-of-range files are skipped."""
    day_starts = [day_number(day) * _DAY_MICROS for day in days] or [0]
    bounding_span = Span(min(day_starts), max(day_starts) + _DAY_MICROS - 1)
    return bounding_span.contains(ts_col) & is_date_in_days(utc_date(ts_col), days)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_SECONDS).cast("int"))


def local_date(ts: Column | str, time_zone: str) -> Column:
    """Return the date in ``time_zone``, accounting for offset changes such as DST."""
    return utc_date(ts if time_zone == "UTC" else F.from_utc_timestamp(ts, time_zone))


def epoch_hour(ts: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return F.floor(F.unix_seconds(ts) / HOUR_SECONDS)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an :func:`epoch_hour` value."""
    return F.timestamp_seconds(hour * HOUR_SECONDS)


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return hour_start(epoch_hour(ts))


def ceil_to_hour(ts: Column) -> Column:
    """Return the first UTC hour boundary at or after ``ts``."""
    return hour_start(epoch_hour(ts) + (ts > utc_hour(ts)).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(epoch_hour(ts), F.lit(24)).cast("int")


def day_start(day: Column | str) -> Column:
    """Return the start timestamp of a UTC day."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)
