"""Seeded hashes that order rows the same way on every engine and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: str, *keys: Column) -> Column:
    """Lower-case hex md5 of ``seed:key1:key2...`` with keys in decimal text."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys]))


def hash_fold(seed: str, n_folds: int, *keys: Column) -> Column:
    """Fold number: first 8 hex digits of the seeded md5, unsigned, modulo ``n_folds``."""
    head = F.conv(F.substring(seeded_md5(seed, *keys), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(n_folds)).cast("int")
