"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second a Spark timestamp can hold (9999-12-31 23:59:59 UTC).
MAX_EPOCH_SECONDS = 253402300799
MIN_EPOCH_SECONDS = -62135596800


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero; negative when end is earlier."""
    return F.timestamp_diff("SECOND", start, end)


def utc_floor(ts: Column, unit_seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``unit_seconds`` since 1970-01-01 UTC."""
    unit = unit_seconds * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / F.lit(unit)) * F.lit(unit)).cast("long"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour a timestamp falls in."""
    return utc_floor(ts, 3600)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def epoch_seconds_to_timestamp(epoch: Column) -> Column:
    """Epoch seconds as a timestamp; null outside the range a timestamp can hold."""
    return F.when(epoch.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(epoch))


def epoch_millis_to_timestamp(epoch_ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; null outside the range a timestamp can hold."""
    return F.when(epoch_ms.between(MIN_EPOCH_SECONDS * 1000, MAX_EPOCH_SECONDS * 1000 + 999),
                  F.timestamp_millis(epoch_ms))


def any_epoch_to_timestamp(epoch: Column) -> Column:
    """Epoch seconds, or milliseconds from 10^11 on, as a timestamp."""
    return F.when(epoch >= F.lit(10 ** 11), epoch_millis_to_timestamp(epoch)).otherwise(epoch_seconds_to_timestamp(epoch))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp (floor)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")
