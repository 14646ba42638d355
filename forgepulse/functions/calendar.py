"""Calendar fields in UTC, strict ISO-8601 parsing and date ranges.

UTC fields are computed with epoch arithmetic, so they do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    lit,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
SUNDAY, THURSDAY, SATURDAY = 1, 5, 7

# Reject year 0000, which Spark accepts but the Gregorian calendar does not have.
_ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_TIMESTAMP = _ISO_DATE + r"T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00 UTC."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def epoch_day(timestamp: Column) -> Column:
    """Return the number of whole days since 1970-01-01 00:00 UTC (a Thursday)."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_day(timestamp).cast("int"))


def is_weekend(day_of_week: Column) -> Column:
    """Return whether ``day_of_week`` (1 = Sunday) is a Saturday or Sunday."""
    return day_of_week.isin(SATURDAY, SUNDAY)


def week_start(day: Column) -> Column:
    """Return the Sunday on or before a date. Spark's built-in ``trunc`` starts weeks on Monday."""
    return date_sub(day, dayofweek(day) - 1)


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.fraction]`` followed by ``Z`` or an offset; return null if invalid."""
    return when(text.rlike(rf"\A{_ISO_TIMESTAMP}\z"), text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date; return null if the format or the date is invalid."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def date_range(first: date, last: date) -> list[date]:
    """Return all dates from ``first`` to ``last``, inclusive."""
    if first > last:
        raise ValueError(f"The first date {first} is after the last date {last}.")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def date_spine(spark: SparkSession, first: date, last: date, name: str) -> DataFrame:
    """Build a date spine from ``first`` to ``last``, so reports can include dates with no data."""
    offsets = spark.range(len(date_range(first, last)), numPartitions=1)
    return offsets.select(date_add(lit(first), col("id").cast("int")).alias(name))
