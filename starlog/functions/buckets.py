"""Right-closed labelled buckets and the three bucketings the models use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Movie age in days: inclusive upper bounds, then the labels (the last is the overflow).
MOVIE_AGE_BOUNDS = [1000, 2000, 3000, 4000, 5000]
MOVIE_AGE_LABELS = ["1000", "2000", "3000", "4000", "5000", "6000"]

# User age in days since the user's first rating.
USER_AGE_BOUNDS = [1000, 2000, 3000, 4000]
USER_AGE_LABELS = ["1000", "2000", "3000", "4000", "5000"]

# Release year to release period.
PHASE_BOUNDS = [1950, 1960, 1970, 1980, 1990, 2000, 2004]
PHASE_LABELS = ["40er or less", "50er", "60er", "70er", "80er", "90er", "early 2000", "late 2000"]


def bucket(value: Column, bounds: list, labels: list[str]) -> Column:
    """Label of the first inclusive upper bound the value does not exceed.

    Values above the last bound take the last label; NULL stays NULL (the
    chain ends with an explicit test instead of ``otherwise``).
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one label per bound plus an overflow label")
    expr = F.when(value <= bounds[0], F.lit(labels[0]))
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(value <= bound, F.lit(label))
    return expr.when(value > bounds[-1], F.lit(labels[-1]))


def movie_age_bucket(days: Column) -> Column:
    return bucket(days, MOVIE_AGE_BOUNDS, MOVIE_AGE_LABELS)


def user_age_bucket(days: Column) -> Column:
    return bucket(days, USER_AGE_BOUNDS, USER_AGE_LABELS)


def release_phase(years: Column) -> Column:
    return bucket(years, PHASE_BOUNDS, PHASE_LABELS)
