"""Timestamp arithmetic, time zone conversion and time bucketing.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    from_utc_timestamp,
    lit,
    pmod,
    sequence,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    to_utc_timestamp,
    try_to_date,
    unix_micros,
    when,
)

from gridtide.functions.numbers import floor_div

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_DATETIME_PATTERN = rf"{_DATE_PATTERN}[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_millis(duration: timedelta) -> int:
    """Convert a duration to milliseconds."""
    return duration // timedelta(milliseconds=1)


def shift_timestamp(
    ts: Column | str, interval: timedelta, periods: Column | int = 1
) -> Column:
    """Shift a timestamp by `periods` intervals of elapsed time."""
    return timestamp_micros(
        unix_micros(ts) + lit(to_micros(interval)).cast("long") * periods
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time between two timestamps in microseconds."""
    return unix_micros(end) - unix_micros(start)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time between two timestamps in hours, as a double."""
    return elapsed_micros(start, end) / to_micros(HOUR)


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    return floor_div(unix_micros(ts), to_micros(width))


def explode_time_buckets(
    start: Column | str, end: Column | str, width: timedelta
) -> Column:
    """Generate one row per bucket that overlaps the range from `start` to `end` (inclusive).

    Joining on these buckets turns an overlap condition into an equi-join.
    """
    return explode(sequence(time_bucket(start, width), time_bucket(end, width)))


def local_timestamp(ts: Column | str, tz: Column | str) -> Column:
    """Return the local time in `tz` as a timestamp without time zone."""
    return timestamp_add("MICROSECOND", _wall_clock_micros(ts, tz), _wall_clock_epoch())


def local_date(ts: Column | str, tz: Column | str) -> Column:
    """Return the local date in `tz`."""
    return date_from_unix_date(floor_div(_wall_clock_micros(ts, tz), to_micros(DAY)))


def local_hour(ts: Column | str, tz: Column | str) -> Column:
    """Return the local hour of day in `tz`."""
    epoch_hours = floor_div(_wall_clock_micros(ts, tz), to_micros(HOUR))
    return pmod(epoch_hours, lit(24)).cast("int")


def wall_clock_to_instant(local_ts: Column, tz: Column | str) -> Column:
    """Convert a timestamp without time zone from local time in `tz` to UTC.

    Nonexistent or ambiguous times, as at DST transitions, use the offset before the transition.
    """
    as_if_utc = timestamp_micros(
        timestamp_diff("MICROSECOND", _wall_clock_epoch(), local_ts)
    )
    return to_utc_timestamp(as_if_utc, tz)


def parse_instant(text: Column, tz: Column | str) -> Column:
    """Parse `YYYY-MM-DD[T ]HH:MM:SS` with an optional `Z` or `+HH:MM`, returning null if invalid.

    Values without an offset are interpreted as local time in `tz`.
    """
    return when(
        text.rlike(rf"\A{_LOCAL_DATETIME_PATTERN}{_OFFSET_PATTERN}\z"),
        text.try_cast("timestamp"),
    ).when(
        text.rlike(rf"\A{_LOCAL_DATETIME_PATTERN}\z"),
        wall_clock_to_instant(text.try_cast("timestamp_ntz"), tz),
    )


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a date as strict `YYYY-MM-DD` or with a Spark pattern, returning null if invalid."""
    if pattern is not None:
        return try_to_date(text, pattern)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def _wall_clock_micros(ts: Column | str, tz: Column | str) -> Column:
    return unix_micros(from_utc_timestamp(ts, tz))


def _wall_clock_epoch() -> Column:
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")
