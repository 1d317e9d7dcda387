"""Date and time helpers. Timestamps are compared in UTC regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    lit,
    next_day,
    pmod,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

# Durations in microseconds, the unit of `unix_micros`.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def covers(self, column: str = "date") -> Column:
        """Return a range filter on `column` that supports partition pruning."""
        return col(column).between(self.first, self.last)


def date_partition_filter(dates: Iterable[date]) -> Column:
    """Return a filter for rows whose `date` is in `dates`. Supports partition pruning."""
    # Compare as epoch days: date literals before 1583 get shifted when pushed down to Parquet.
    epoch_days = ", ".join(str((day - date(1970, 1, 1)).days) for day in sorted(dates))
    return expr(f"unix_date(date) IN ({epoch_days})") if epoch_days else lit(False)


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before `day`."""
    return next_day(date_sub(day, 7), "Sunday")


def date_spine(start_date: Column, end_date: Column) -> Column:
    """Generate one row per date in the inclusive range, or none if it is empty or a bound is null."""
    return explode(when(start_date <= end_date, sequence(start_date, end_date)))


def time_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, counted from the epoch."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, bucket_micros), lit(bucket_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def timestamp_range_filter(column: str, first_day: int, last_day: int) -> Column:
    """Return a filter for timestamps from UTC epoch day `first_day` through `last_day`.

    Unlike a filter on `utc_date`, this lets Parquet skip row groups. Bounds outside the years 1970
    to 9999 may not be pushed down correctly, so in that case the filter keeps every row.
    """
    if first_day < 0 or last_day > (date.max - date(1970, 1, 1)).days:
        return lit(True)
    start, end = (
        timestamp_micros(lit(day * MICROS_PER_DAY)) for day in (first_day, last_day + 1)
    )
    return (col(column) >= start) & (col(column) < end)


def micros_since_midnight(timestamp: Column | str, day: Column | str) -> Column:
    """Return microseconds from 00:00 UTC on `day` to `timestamp`, negative if it is earlier."""
    return unix_micros(timestamp) - unix_date(day).cast("long") * MICROS_PER_DAY
