"""The window grid: fixed-width windows counted from 2025-12-15 00:00 UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of the result window grid (UTC) that both profiles count from.
GRID_ORIGIN = datetime(2025, 12, 15, 0, 0, tzinfo=timezone.utc)
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def origin_micros(origin: datetime = GRID_ORIGIN) -> int:
    return int(origin.timestamp()) * 1_000_000


def ts_literal(value: datetime) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))


def grid_start(ts: Column, width_minutes: Column | int, origin: datetime = GRID_ORIGIN) -> Column:
    """Start of the half-open grid window holding ``ts``; exact integer arithmetic on microseconds."""
    width = F.lit(width_minutes) if isinstance(width_minutes, int) else width_minutes
    w = width.cast("long") * F.lit(MICROS_PER_MINUTE)
    rel = F.unix_micros(ts) - F.lit(origin_micros(origin))
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(rel, w))


def add_minutes(ts: Column, minutes: Column | int) -> Column:
    m = F.lit(minutes) if isinstance(minutes, int) else minutes
    return F.timestamp_micros(F.unix_micros(ts) + m.cast("long") * F.lit(MICROS_PER_MINUTE))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, microseconds included."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1_000_000.0)
