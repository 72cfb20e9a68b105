"""Reporting-time helpers: every 'now' of the shop is an explicit as_of parameter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-01-01 00:00:00"


def as_of_lit(as_of: str | dt.datetime) -> Column:
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(as_of).cast("timestamp_ntz")


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours from start to end, fractions dropped."""
    return F.timestamp_diff("HOUR", start, end)


def calendar_days(start: Column, end: Column) -> Column:
    """Calendar days between the dates of two timestamps."""
    return F.datediff(F.to_date(end), F.to_date(start))


def month_name(col: Column) -> Column:
    """English three-letter month name."""
    return F.date_format(col, "MMM")
