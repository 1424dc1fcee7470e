"""Rules that decide whether a logged rating is usable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star scale: half stars from 0.5 to 5.0.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Epoch seconds of 2100-01-01 00:00 UTC; valid timestamps lie strictly between 0 and this.
TS_UPPER = 4102444800


def on_scale(rating: Column) -> Column:
    """True when the rating is one of the half-star values (NaN and NULL are not)."""
    return F.coalesce(rating.isin(RATING_SCALE), F.lit(False))


def ts_in_range(ts: Column) -> Column:
    """True when 0 < ts < 2100-01-01 (NULL is not in range)."""
    return F.coalesce((ts > 0) & (ts < TS_UPPER), F.lit(False))


def usable_row(movie_id: Column, rating: Column, ts: Column) -> Column:
    """The row rule of the cleaned rating table."""
    return movie_id.isNotNull() & ts.isNotNull() & ts_in_range(ts) & on_scale(rating)


def pack_latest(ts: Column, rating: Column) -> Column:
    """Pack (ts, rating) into one long that orders like the pair.

    For usable rows ts < 2^33 and 2 * rating is an integer in 1..10, so
    ``ts * 16 + 2 * rating`` is exact and a plain ``max`` over it finds the
    latest rating (greatest ts, then greatest rating).  A long max is a
    fixed-width hash-aggregate buffer, so the de-duplication combines
    map-side before the shuffle.
    """
    return ts.cast("long") * 16 + (rating * 2).cast("long")


def unpack_ts(packed: Column) -> Column:
    return F.shiftright(packed, 4)


def unpack_rating(packed: Column) -> Column:
    return (packed % 16).cast("double") / 2.0
