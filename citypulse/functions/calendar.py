"""Calendar expressions. The session time zone must be UTC (see
``citypulse.session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.date_trunc("hour", _col(ts))


def utc_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def hour_of(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def time_key(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 UTC: the calendar's natural key."""
    return F.floor(F.unix_timestamp(_col(ts)) / F.lit(3600)).cast("bigint")


def day_of_week_sun0(d: Column | str) -> Column:
    """Weekday numbered Sunday = 0 to Saturday = 6."""
    return F.dayofweek(_col(d)) - 1


def is_weekend_day(d: Column | str) -> Column:
    return F.dayofweek(_col(d)).isin(1, 7)


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number (2024-12-30 is week 1)."""
    return F.weekofyear(_col(d))
