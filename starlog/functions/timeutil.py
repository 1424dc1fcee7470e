"""Time arithmetic on epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def to_timestamp(ts: Column) -> Column:
    """Epoch seconds to a timestamp (UTC session time zone)."""
    return F.timestamp_seconds(ts)


def elapsed_days(ts: Column, origin: Column) -> Column:
    """Whole days between two epoch-second values, halves rounded to even.

    0.5 -> 0, 1.5 -> 2, 1000.5 -> 1000.  Differences are exact integers, so
    dividing by 86400 in double precision represents every half exactly.
    """
    return F.bround((ts - origin).cast("double") / SECONDS_PER_DAY, 0).cast("long")
