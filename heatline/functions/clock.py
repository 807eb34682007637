"""Arithmetic on epoch milliseconds, independent of the session time zone.

Some devices send the minimum or maximum 64-bit integer as a sentinel for a missing timestamp. These
readings must not fail a job, so window, gap and date calculations guard against overflow.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
MIN_EPOCH_MS = -(2**63)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_NAIVE_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def start_of_day(day: date) -> int:
    """Return midnight UTC on ``day`` in epoch milliseconds."""
    return (day - EPOCH).days * DAY_MS


def floor_to_interval(ms: Column, interval_ms: int) -> Column:
    """Round ``ms`` down to a multiple of ``interval_ms``, or to `MIN_EPOCH_MS` on underflow."""
    min_multiple = MIN_EPOCH_MS + -MIN_EPOCH_MS % interval_ms
    return F.when(ms < min_multiple, MIN_EPOCH_MS).otherwise(
        ms - F.pmod(ms, F.lit(interval_ms))
    )


def exceeds_gap_sql(earlier: str, later: str, gap_ms: int) -> str:
    """Build a SQL predicate for a time gap greater than ``gap_ms``; false if either is null."""
    return f"coalesce({later} > try_add({earlier}, {gap_ms}), false)"


def utc_day(ms: Column) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.floor(ms / DAY_MS)


def utc_date(ms: Column) -> Column:
    """Convert ``ms`` to a UTC date, or null if it is outside the supported date range."""
    return F.date_from_unix_date(utc_day(ms).try_cast("int"))


def utc_text(ms: Column) -> Column:
    """Format ``ms`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    timestamp = F.timestamp_add("MILLISECOND", ms, F.expr(_NAIVE_EPOCH))
    return F.date_format(timestamp, "yyyy-MM-dd HH:mm:ss")


def arrival_ms() -> Column:
    """Return the row's arrival time as integer epoch milliseconds."""
    return F.unix_millis("arrived_at")


def arrived_on(epoch_day: int) -> Column:
    """Check whether a row arrived on a UTC epoch day. Supports Parquet predicate pushdown."""
    start, end = (
        F.timestamp_millis(F.lit(day * DAY_MS)) for day in (epoch_day, epoch_day + 1)
    )
    return (F.col("arrived_at") >= start) & (F.col("arrived_at") < end)


def is_calendar_time(ms: Column) -> Column:
    """Check whether ``ms`` is in years 1 to 9999. Other values are sentinels or in another unit."""
    return (ms >= start_of_day(date.min)) & (ms < start_of_day(date.max) + DAY_MS)


def epoch_ms(time: Column, data_type: str) -> Column:
    """Convert a timestamp or number to integer epoch milliseconds. Naive timestamps are UTC."""
    if data_type == "timestamp_ntz":
        time = F.timestamp_micros(
            F.timestamp_diff("MICROSECOND", F.expr(_NAIVE_EPOCH), time)
        )
    return (
        F.unix_millis(time)
        if data_type.startswith("timestamp")
        else time.cast("bigint")
    )
