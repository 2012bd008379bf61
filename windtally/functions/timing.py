"""Epoch-aligned time buckets on millisecond and timestamp columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def floor_ms(epoch_ms: Column, width_ms: int | Column) -> Column:
    """``epoch_ms`` floored to a multiple of ``width_ms`` (also for negatives)."""
    width = F.lit(width_ms) if isinstance(width_ms, int) else width_ms
    return epoch_ms - F.pmod(epoch_ms, width.cast("bigint"))


def window_start_ms(epoch_ms: Column, width_ms: int | Column) -> Column:
    """Start of the tumbling window holding ``epoch_ms``, as a UTC timestamp."""
    return F.timestamp_millis(floor_ms(epoch_ms, width_ms))


def ts_floor(ts: Column, width_ms: int) -> Column:
    """A timestamp floored to an epoch-aligned bucket of ``width_ms``."""
    return F.timestamp_millis(floor_ms(F.unix_millis(ts), width_ms))


def hour_start(ts: Column) -> Column:
    """A timestamp floored to its UTC hour."""
    return ts_floor(ts, HOUR_MS)


def plus_ms(ts: Column, ms: int | Column) -> Column:
    """A timestamp moved forward by ``ms`` milliseconds."""
    delta = F.lit(ms) if isinstance(ms, int) else ms
    return F.timestamp_millis(F.unix_millis(ts) + delta)
