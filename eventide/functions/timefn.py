"""Epoch-millisecond time helpers.

Every window, hour and day boundary in the library is computed on epoch
milliseconds, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("bigint")


def ntz_epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP_NTZ read as UTC, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts)
    return F.floor(micros / F.lit(1000)).cast("bigint")


def floor_to(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ms``."""
    return (ms - F.pmod(ms, F.lit(size_ms))).cast("bigint")


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP."""
    return F.timestamp_millis(ms)


def utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))
