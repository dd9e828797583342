"""Timestamp arithmetic. Days and hours are in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def timestamp_from_micros(epoch_micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def millis_between(earlier: Column | str, later: Column | str) -> Column:
    """Return the signed difference, after rounding both timestamps down to milliseconds."""
    return F.unix_millis(later) - F.unix_millis(earlier)


def elapsed(earlier: Column | str, later: Column | str, unit: timedelta) -> Column:
    """Return the signed difference as a fractional multiple of ``unit``."""
    return micros_between(earlier, later) / float(to_micros(unit))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and the timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(period))


def period_end(timestamp: Column | str, period: timedelta) -> Column:
    """Return the end of the epoch-aligned period (second, hour, etc.) containing the timestamp."""
    return F.timestamp_micros((period_index(timestamp, period) + 1) * to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, without fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + F.unix_seconds(timestamp) * F.lit(SECOND)).cast("string")


def arrived_within(event_time: Column | str, allowed_lateness: timedelta) -> Column:
    """Check if the row's ``arrival_time`` is at most ``allowed_lateness`` after ``event_time``."""
    return micros_between(event_time, "arrival_time") <= to_micros(allowed_lateness)
