"""Truncate epoch milliseconds to UTC hours, days and weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def utc_hour(millis: Column) -> Column:
    """Return the start of the UTC hour as a timestamp."""
    return F.timestamp_millis(_round_down(millis, HOUR_MS))


def utc_day(millis: Column) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date((_round_down(millis, DAY_MS) / DAY_MS).cast("int"))


def utc_week(millis: Column) -> Column:
    """Return the Monday on or before the UTC date."""
    return F.trunc(utc_day(millis), "week")


def _round_down(millis: Column, interval_ms: int) -> Column:
    return millis - F.pmod(millis, interval_ms)
