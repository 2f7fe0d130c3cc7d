"""Date and time expressions. Days are in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtrail.functions.frames import union_by_name

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
SECONDS_PER_DAY = 86_400


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``ts``, counted from the epoch."""
    return F.floor(F.unix_seconds(ts) / bucket_seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, SECONDS_PER_DAY).cast("int"))


def day_start(day: date) -> Column:
    """Return UTC midnight at the start of ``day`` as a literal, allowing predicate pushdown."""
    return F.lit(datetime.combine(day, time.min, timezone.utc))


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def week_number(day: Column | str) -> Column:
    """Return the non-ISO week of the year (0 to 53), where week 1 starts on the first Sunday."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7)


def micros_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the exact time from ``start_ts`` to ``end_ts`` in microseconds."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts)


def days_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the number of UTC calendar days from ``start_ts`` to ``end_ts``."""
    return F.datediff(utc_date(end_ts), utc_date(start_ts))


def last_event_date(*event_tables: DataFrame) -> Column:
    """Return the date of the latest event in any of the tables, as a scalar subquery."""
    timestamps = union_by_name(events.select("event_ts") for events in event_tables)
    return timestamps.select(utc_date(F.max("event_ts"))).scalar()
