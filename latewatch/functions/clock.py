"""Date and ``TIMESTAMP_NTZ`` arithmetic. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret the value in the local time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def micros_between(start: str, end: str) -> Column:
    """Return the elapsed microseconds as an integer."""
    return F.expr(f"bigint({_elapsed_seconds_sql(start, end)} * {MICROS_PER_SECOND})")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed fractional seconds: negative if ``end`` precedes ``start``, null if either is null."""
    return F.expr(f"double({_elapsed_seconds_sql(start, end)})")


def days_between(start: str, end: str) -> Column:
    """Return the elapsed fractional days, counting 86,400 seconds per day."""
    return F.expr(f"double({_elapsed_seconds_sql(start, end)}) / {SECONDS_PER_DAY}")


def _elapsed_seconds_sql(start: str, end: str) -> str:
    """Build SQL for exact elapsed seconds. ``timestampdiff`` would be affected by DST in the session time zone."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def calendar_date(timestamp: str) -> Column:
    """Return the date part of a timestamp."""
    return F.expr(f"date({timestamp})")


def week_start(timestamp: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.expr(f"trunc(date({timestamp}), 'week')")


def month_label(timestamp: str) -> Column:
    """Format a date or timestamp as year and month, e.g. ``2023-01``."""
    day = f"date({timestamp})"
    return F.expr(f"concat(lpad(year({day}), 4, '0'), '-', lpad(month({day}), 2, '0'))")


def week_label(timestamp: str) -> Column:
    """Format a date or timestamp as ISO week-year and week, e.g. ``2022-W52`` for 2023-01-01."""
    day = f"date({timestamp})"
    return F.expr(
        f"concat(lpad(extract(YEAROFWEEK FROM {day}), 4, '0'), '-W', lpad(weekofyear({day}), 2, '0'))"
    )
