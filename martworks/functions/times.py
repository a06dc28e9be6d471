"""Expressions for dates and timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_date,
    date_sub,
    lit,
    month,
    rpad,
    trunc,
    when,
    year,
)

from martworks.functions.columns import ColumnOrName, as_column

# Sentinel end timestamp for the current row of an SCD Type 2 dimension.
END_OF_TIME = datetime(9999, 12, 31, 23, 59, 59)
SECONDS_PER_DAY = 86_400


def to_naive_timestamp(column: ColumnOrName) -> Column:
    """Cast a string, date or timestamp to ``timestamp_ntz``."""
    return as_column(column).cast("timestamp_ntz")


def literal(value: object) -> Column:
    """Like ``F.lit``, except that a datetime becomes a ``timestamp_ntz`` instead of a timezone-aware timestamp."""
    if isinstance(value, datetime):
        return to_naive_timestamp(lit(value.isoformat()))
    return lit(value)


def days_ago(days: int, today: date | None = None) -> Column:
    """Return midnight ``days`` days before ``today``, which defaults to the session's current date."""
    return to_naive_timestamp(date_sub(lit(today) if today else current_date(), days))


def day_of(column: ColumnOrName) -> Column:
    return as_column(column).cast("date")


def month_of(column: ColumnOrName) -> Column:
    """Truncate to the first day of the month."""
    return trunc(day_of(column), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def format_timestamp(column: ColumnOrName) -> Column:
    """Format as ``2025-01-31 08:00:00.000000``, for clients whose timestamp type cannot represent the year 9999."""
    text = as_column(column).cast("string")
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
    )
