"""UTC calendar buckets computed from epoch microseconds.

Working on ``unix_micros`` keeps day, hour and week boundaries in UTC whatever
the session time zone is, and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the whole UTC hour that holds the timestamp."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_week_monday(ts: Column) -> Column:
    """The Monday (UTC) of the week that holds the timestamp."""
    d = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    # Day 0 (1970-01-01) is a Thursday, three days after a Monday.
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, keeping microseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
