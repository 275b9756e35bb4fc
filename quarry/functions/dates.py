"""Date and time expressions on zoneless timestamps.

All functions take and return Columns and give NULL for NULL input.  They
avoid ``date_trunc``, which turns a zoneless timestamp into a zoned one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days from 0000-01-01 (proleptic, as day-number functions count) to 1970-01-01.
DAYS_TO_EPOCH = 719528


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def week_from_sunday(d: Column) -> Column:
    """Week number 0-53 with weeks starting on Sunday (week 1 holds the first Sunday)."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def year_week_monday(d: Column) -> Column:
    """``year * 100 + week`` of the Monday on or before ``d``."""
    monday = F.date_sub(F.to_date(d), F.weekday(d))
    return (F.year(monday) * 100 + F.floor((F.dayofyear(monday) + 6) / 7)).cast("int")


def add_calendar_months(ts: Column, n: int) -> Column:
    """``ts`` plus ``n`` calendar months, time of day kept, day clamped to month end."""
    return ts + F.make_ym_interval(F.lit(0), F.lit(n))


def signed_hms(start: Column, end: Column) -> Column:
    """``end - start`` as ``[-]HH:MM:SS``; hours may exceed 24."""
    return seconds_hms(F.timestamp_diff("SECOND", start, end))


def seconds_hms(secs: Column) -> Column:
    """A number of seconds as ``[-]HH:MM:SS``."""
    a = F.abs(secs)
    body = F.format_string(
        "%02d:%02d:%02d", F.floor(a / 3600), F.floor((a % 3600) / 60), a % 60
    )
    return F.when(secs.isNull(), None).otherwise(
        F.concat(F.when(secs < 0, F.lit("-")).otherwise(F.lit("")), body)
    )


def period(d: Column) -> Column:
    """``YYYYMM`` period number."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def day_serial(d: Column) -> Column:
    """Days since 0000-01-01 of the calendar date of ``d``."""
    return (F.unix_date(F.to_date(d)) + F.lit(DAYS_TO_EPOCH)).cast("int")


def period_add(p: Column, n: Column) -> Column:
    """Add ``n`` months to a ``YYYYMM`` period."""
    idx = F.floor(p / 100) * 12 + (p % 100) - 1 + n
    return (F.floor(idx / 12) * 100 + (idx % 12) + 1).cast("int")


def period_diff(p: Column, q: Column) -> Column:
    """Months from period ``q`` to period ``p``."""
    def idx(x: Column) -> Column:
        return F.floor(x / 100) * 12 + (x % 100)
    return (idx(p) - idx(q)).cast("int")
