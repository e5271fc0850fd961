"""Epoch-aligned time buckets computed in integer microseconds.

These never depend on the session time zone: a UTC hour or date is derived
from the instant itself, so results are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts: Column | str, micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``micros`` length holding ``ts``."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def minute_start(ts: Column | str) -> Column:
    return floor_to(ts, _MICROS["minute"])


def hour_start(ts: Column | str) -> Column:
    return floor_to(ts, _MICROS["hour"])


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    m = F.unix_micros(_col(ts))
    days = ((m - F.pmod(m, F.lit(_MICROS["day"]))) / F.lit(_MICROS["day"])).cast("int")
    return F.date_from_unix_date(days)


def whole_seconds(ts: Column | str) -> Column:
    """Epoch seconds of an instant, floored (10:00:00.9 gives 10:00:00)."""
    return F.unix_seconds(_col(ts))
