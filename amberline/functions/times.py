"""Date and duration helpers that are independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def is_on_utc_date(instant: Column, day: date) -> Column:
    """Express `utc_date(instant) == day` as a range filter to allow Parquet predicate pushdown."""
    midnight = datetime.combine(day, time(), timezone.utc)
    return (instant >= midnight) & (instant < midnight + timedelta(days=1))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def whole_seconds(micros: Column) -> Column:
    """Convert microseconds to seconds by exact floor division, including negative durations."""
    return unix_seconds(timestamp_micros(micros))
