"""Timestamp arithmetic in exact microseconds."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as a double; null when either is null."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(1_000_000.0)


def plus_seconds(ts: str | Column, seconds: str | Column) -> Column:
    """``ts`` moved forward by a whole number of seconds."""
    t = F.col(ts) if isinstance(ts, str) else ts
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_micros(F.unix_micros(t) + s * F.lit(1_000_000))


def utc_literal(moment: datetime) -> Column:
    """A timestamp literal for a moment given as a UTC datetime."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))
