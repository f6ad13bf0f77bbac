"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_add,
    expr,
    lit,
    month,
    trunc,
    year,
)

from cohortmill.functions.numbers import as_column

SOURCE_ZONE = "UTC"
REPORT_ZONE = "America/Los_Angeles"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_ntz_literal(ts: dt.datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; a plain ``lit`` would apply the system time zone."""
    return lit(ts.isoformat()).cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    """Return the date of a timestamp without time zone conversion."""
    return as_column(ts).cast("date")


def midnight(date: Column | str) -> Column:
    """Return the timestamp at 00:00 on the given date."""
    return as_column(date).cast("timestamp_ntz")


def ceil_to_date(ts: Column | str) -> Column:
    """Round ``ts`` up to the first date that starts at or after it."""
    return date_add(day_of(as_column(ts) - expr("INTERVAL 1 MICROSECOND")), 1)


def month_start(ts: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(ts), "month")


def month_index(ts: Column | str) -> Column:
    """Return the months since January of year 0, so consecutive months differ by one."""
    return year(day_of(ts)) * 12 + month(day_of(ts)) - 1


def ceil_to_month_index(ts: Column | str) -> Column:
    """Return the index of the first month that starts at or after ``ts``."""
    return month_index(as_column(ts) - expr("INTERVAL 1 MICROSECOND")) + 1


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(ts: Column | str) -> Column:
    """Return the microseconds since 1970-01-01 00:00 without time zone conversion."""
    return micros_between(timestamp_ntz_literal(dt.datetime(1970, 1, 1)), ts)


def report_time(
    ts: Column | str,
    source_tz: Column | str = SOURCE_ZONE,
    report_tz: str = REPORT_ZONE,
) -> Column:
    """Convert a timestamp from ``source_tz`` to ``report_tz``."""
    return convert_timezone(lit(source_tz), lit(report_tz), ts)


def report_date(ts: Column | str) -> Column:
    """Return the date of a UTC timestamp in the reporting time zone."""
    return day_of(report_time(ts))


def partition_values(date: Column | str) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``date`` partition columns for a date."""
    return {
        "year": year(date).cast("bigint"),
        "month": month(date).cast("bigint"),
        "date": as_column(date),
    }
