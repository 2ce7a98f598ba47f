"""Arithmetic on timezone-naive timestamps.

All helpers use interval arithmetic on ``timestamp_ntz``. ``date_trunc``, ``unix_micros`` and
``sequence`` depend on the session time zone, which would shift timestamps around daylight saving
time (DST) transitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Data logger reporting interval, and the interval for forecast steps and scheduled runs.
LOGGER_STEP = timedelta(minutes=5)
FORECAST_STEP = timedelta(hours=3)

_EPOCH = datetime(1970, 1, 1)

# Up to this many range predicates are cheaper to evaluate than computing the slice index.
_MAX_FILTER_RANGES = 16


def moment(value: datetime | date | str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def event_date() -> Column:
    return F.col("event_timestamp").cast("date").alias("event_date")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a ``timestamp_ntz`` in UTC."""
    return moment(_EPOCH) + F.lit(SECOND) * seconds


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds as a double, with microsecond precision."""
    return interval.cast("decimal(18,6)").cast("double")


def count_whole_steps(interval: Column, step: timedelta) -> Column:
    """Floor-divide ``interval`` by ``step``, which must be a whole number of seconds."""
    truncated = interval.cast("long")
    seconds = truncated - (interval < F.lit(SECOND) * truncated).cast("long")
    return F.floor(seconds / (step // SECOND))


def step_number(timestamp: Column, step: timedelta) -> Column:
    """Return the index of the epoch-aligned window of length ``step`` containing ``timestamp``."""
    return count_whole_steps(timestamp - moment(_EPOCH), step)


def floor_time(timestamp: Column, step: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``step`` since the epoch."""
    return moment(_EPOCH) + F.lit(step) * step_number(timestamp, step)


def ceil_time(timestamp: Column, step: timedelta) -> Column:
    """Round ``timestamp`` up to a multiple of ``step`` since the epoch."""
    return floor_time(timestamp + F.lit(step - MICROSECOND), step)


def in_period(
    timestamp: Column, start: datetime | date | str, end: datetime | date | str
) -> Column:
    """Check whether ``timestamp`` is in the half-open range ``[start, end)``."""
    return (timestamp >= moment(start)) & (timestamp < moment(end))


def utc_offset() -> Column:
    """Return a registered field's UTC offset (local time minus UTC) as an interval."""
    return F.lit(MINUTE) * F.col("utc_offset_minutes")


@dataclass(frozen=True)
class TimeSlices:
    """A set of epoch-aligned time windows of equal ``length``, indexed by :func:`step_number`."""

    length: timedelta
    numbers: frozenset[int]

    @classmethod
    def of_dates(cls, start_date: date, end_date: date) -> TimeSlices:
        """Create daily slices from ``start_date`` to ``end_date``, inclusive."""
        start, end = ((day - _EPOCH.date()).days for day in (start_date, end_date))
        return cls(DAY, frozenset(range(start, end + 1)))

    def __bool__(self) -> bool:
        return bool(self.numbers)

    def covered_by(self, length: timedelta) -> TimeSlices:
        """Return the slices of the given ``length`` that overlap these slices."""
        source_secs = self.length // SECOND
        target_secs = length // SECOND
        ranges = (
            range(
                n * source_secs // target_secs,
                ((n + 1) * source_secs - 1) // target_secs + 1,
            )
            for n in self.numbers
        )
        return TimeSlices(length, frozenset().union(*ranges))

    def hold(self, timestamp: Column) -> Column:
        """Check whether ``timestamp`` is in any slice, using range predicates for data skipping."""
        if not self:
            return F.lit(False)

        def in_range(*indices: int) -> Column:
            start, end = (
                moment(_EPOCH) + F.lit(self.length) * index for index in indices
            )
            return (timestamp >= start) & (timestamp < end)

        starts = sorted(n for n in self.numbers if n - 1 not in self.numbers)
        ends = sorted(n + 1 for n in self.numbers if n + 1 not in self.numbers)
        in_bounds = in_range(starts[0], ends[-1])
        if len(starts) > _MAX_FILTER_RANGES:
            return in_bounds & step_number(timestamp, self.length).isin(*self.numbers)
        return in_bounds & reduce(or_, map(in_range, starts, ends))
