"""Week arithmetic on DATE columns.

A week is keyed by its Monday (``week_start``); the ISO week number and ISO
year are derived from it. Bare week numbers repeat every year, so grouping and
ordering always use ``week_start``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_MONDAY = "1970-01-05"


def monday_of(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "week")


def iso_week(week_start: Column | str) -> Column:
    return F.weekofyear(F.col(week_start) if isinstance(week_start, str) else week_start)


def iso_year(week_start: Column | str) -> Column:
    c = F.col(week_start) if isinstance(week_start, str) else week_start
    return F.extract(F.lit("YEAROFWEEK"), c).cast("int")


def week_index(week_start: Column | str) -> Column:
    """Consecutive integer per calendar week, for range frames and run detection."""
    c = F.col(week_start) if isinstance(week_start, str) else week_start
    return F.floor(F.datediff(c, F.lit(_EPOCH_MONDAY).cast("date")) / 7).cast("long")


def day_start(day: Column | str, plus_days: int = 0) -> Column:
    """Midnight at the start of a date (plus some days), as a timestamp."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_add(c, plus_days).cast("timestamp")
