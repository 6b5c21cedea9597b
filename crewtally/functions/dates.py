"""Arithmetic on dates and wall-clock timestamps (``timestamp_ntz``).

Unlike ``timestamp_diff`` and ``date_trunc``, these helpers do not depend on the session time zone,
so a daylight-saving transition on the cluster cannot change a ticket's duration.
"""

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewtally.functions.columns import ColumnOrName, column
from crewtally.periods import LAST_DAY_OF_FIRST_HALF


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_of(timestamp: ColumnOrName) -> Column:
    return column(timestamp).cast("date")


def start_of_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to midnight."""
    return date_of(timestamp).cast("timestamp_ntz")


def coalesce_to_midnight(timestamp: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Fill a null timestamp with the scheme's default: 00:00 on the date of ``fallback``."""
    return F.coalesce(timestamp, start_of_day(fallback))


def combine_date_time(day: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Combine a date with a time of day given in seconds since midnight."""
    return start_of_day(day) + column(seconds) * F.expr("INTERVAL 1 SECOND")


def start_of_hour(timestamp: ColumnOrName) -> Column:
    return combine_date_time(timestamp, F.hour(timestamp) * 3600)


def add_minutes(timestamp: ColumnOrName, minutes: int) -> Column:
    return column(timestamp) + F.expr(f"INTERVAL {minutes:d} MINUTE")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed elapsed minutes, truncated toward zero."""
    return (column(end) - column(start)).cast("interval minute").cast("bigint")


def time_bucket(timestamp: ColumnOrName, minutes: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``."""
    return F.floor(minutes_between(timestamp_ntz_lit(date.min), timestamp) / minutes)


def date_in(day: ColumnOrName, days: Collection[date]) -> Column:
    """Check whether a date is in ``days``. SQL literals avoid Java's legacy hybrid calendar."""
    return column(day).isin([F.expr(f"DATE '{value}'") for value in sorted(days)])


def timestamp_in_dates(timestamp: ColumnOrName, days: Collection[date]) -> Column:
    """Check whether a timestamp is on one of ``days``, with a range predicate for data skipping."""
    if not days:
        return F.lit(False)
    min_date, max_date = min(days), max(days)
    range_end = datetime.combine(max_date, time.max)
    in_range = column(timestamp).between(
        timestamp_ntz_lit(min_date), timestamp_ntz_lit(range_end)
    )
    if len(set(days)) == (max_date - min_date).days + 1:
        return in_range
    return in_range & date_in(date_of(timestamp), days)


def fortnight_id(day: ColumnOrName) -> Column:
    """Return ``yyyy-MM-Q1`` for days 1 to 15, otherwise ``yyyy-MM-Q2``."""
    suffix = F.when(_in_first_half(day), "-Q1").otherwise("-Q2")
    return F.concat(F.date_format(day, "yyyy-MM"), suffix)


def fortnight_end(day: ColumnOrName) -> Column:
    """Return the last date of the fortnight containing ``day``."""
    first_half_end = F.date_add(F.trunc(day, "month"), LAST_DAY_OF_FIRST_HALF - 1)
    return F.when(_in_first_half(day), first_half_end).otherwise(F.last_day(day))


def _in_first_half(day: ColumnOrName) -> Column:
    return F.dayofmonth(day) <= LAST_DAY_OF_FIRST_HALF
