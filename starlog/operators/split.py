"""Repeatable stratified holdout splits that stay exact and parallel.

The target is cut at its distinct 0/25/50/75/100 % quantiles into
right-closed strata (the lowest also takes the minimum).  In a stratum of n
rows the ceil(n * p) rows first in order of a seeded md5 of the keys (then
the keys themselves) are held out.

Finding "the first k rows of a stratum" without a global sort: rows are
counted per (stratum, first ``prefix_len`` hex digits of the hash), a table
whose size is bounded by 4 * 16^prefix_len whatever the data size.  Cumulative
counts over that table give, per stratum, the one bucket the cut falls into
(at most four (stratum, bucket, rows needed) entries, inlined as literals).
Buckets before it are held out, buckets after it are not, and only rows of
the edge buckets are ranked, in a window partitioned by (stratum, bucket).
The result does not depend on row order or partitioning.

Held-out rows whose key values (users, movies, ...) occur in no training
row are labelled 'returned'; they belong to the training side.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlog.functions.hashing import seeded_md5

QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def quantile_cuts(df: DataFrame, target: str) -> list[float]:
    """Distinct 0/25/50/75/100 % quantiles (linear interpolation), ascending.

    Spark's ``percentile`` aggregate keeps a value-to-count map, so for a
    rating scale its state is at most ten entries per task.  The five cut
    points come back to the driver as plain numbers.
    """
    row = df.agg(F.percentile(F.col(target), F.array(*[F.lit(q) for q in QUANTILES])).alias("q")).first()
    values = row["q"] if row is not None and row["q"] is not None else []
    return sorted(set(float(v) for v in values))


def stratum_column(df: DataFrame, target: str, cuts: list[float] | None = None) -> DataFrame:
    """Add ``_stratum``: 1-based index of the target's right-closed quantile interval."""
    if cuts is None:
        cuts = quantile_cuts(df, target)
    stratum = F.lit(1)
    for c in cuts[1:]:
        stratum = stratum + F.when(F.col(target) > F.lit(c), 1).otherwise(0)
    return df.withColumn("_stratum", stratum.cast("int"))


def edge_buckets(staged: DataFrame, fraction: float) -> dict[int, tuple[str, int]]:
    """Per stratum, the hash bucket the holdout cut falls into and how many of
    its rows are held out.

    Works on the (stratum, bucket) count table, whose size is bounded by the
    number of buckets, never by the data.  Strata with nothing to hold out
    are absent.  The result has at most one entry per stratum.
    """
    frac = Decimal(str(fraction))
    counts = staged.groupBy("_stratum", "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    by_stratum = Window.partitionBy("_stratum")
    before = Window.partitionBy("_stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        counts
        .withColumn("_n", F.sum("_bn").over(by_stratum))
        .withColumn("_k", F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(frac)).cast("long"))
        .withColumn("_before", F.coalesce(F.sum("_bn").over(before), F.lit(0)).cast("long"))
        .filter((F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_bn") >= F.col("_k")))
        .select("_stratum", "_bucket", (F.col("_k") - F.col("_before")).alias("_need"))
    )
    return {r["_stratum"]: (r["_bucket"], r["_need"]) for r in edges.collect()}


def stratified_holdout(
    df: DataFrame,
    target: str,
    keys: list[str],
    fraction: float,
    seed: str | int,
    prefix_len: int = 4,
) -> DataFrame:
    """Add boolean ``_holdout``: the seeded first ceil(n * fraction) rows of each stratum.

    Rows in buckets before their stratum's edge bucket are held out, rows
    after it are not; only rows of the edge buckets (about n / 16^prefix_len
    per stratum) are ranked by (hash, keys) in a window.
    """
    staged = stratum_column(df, target).withColumn(
        "_h", seeded_md5(str(seed), *[F.col(k) for k in keys])
    ).withColumn("_bucket", F.substring(F.col("_h"), 1, prefix_len))
    edges = edge_buckets(staged, fraction)
    edge_bucket = F.lit(None).cast("string")
    need = F.lit(None).cast("long")
    for stratum, (bucket, n_need) in sorted(edges.items()):
        edge_bucket = F.when(F.col("_stratum") == stratum, F.lit(bucket)).otherwise(edge_bucket)
        need = F.when(F.col("_stratum") == stratum, F.lit(n_need)).otherwise(need)
    labelled = staged.withColumn("_edge", edge_bucket).withColumn("_need", need)
    is_edge = F.coalesce(F.col("_bucket") == F.col("_edge"), F.lit(False))
    settled = labelled.filter(~is_edge).withColumn(
        "_holdout", F.coalesce(F.col("_bucket") < F.col("_edge"), F.lit(False)))
    rank = Window.partitionBy("_stratum", "_bucket").orderBy("_h", *keys)
    edge = labelled.filter(is_edge).withColumn("_holdout", F.row_number().over(rank) <= F.col("_need"))
    cols = df.columns + ["_holdout"]
    return settled.select(*cols).unionByName(edge.select(*cols))


def covered_holdout(
    df: DataFrame,
    target: str,
    keys: list[str],
    cover: list[str],
    fraction: float,
    seed: str | int,
    prefix_len: int = 4,
    saver=None,
    name: str = "split",
) -> DataFrame:
    """Stratified split with a ``split`` column: 'train', 'holdout' or 'returned'.

    A held-out row is 'returned' when any of its ``cover`` values occurs in
    no 'train' row (NULL matches NULL).  The check joins the held-out rows
    to the distinct training values of each cover column; those are
    aggregated map-side first, and AQE broadcasts them when they are small.
    """
    flagged = stratified_holdout(df, target, keys, fraction, seed, prefix_len)
    if saver is not None:
        # written once: the train side and the coverage checks all read it
        flagged = saver.save(flagged, f"{name}_flagged")
    train = flagged.filter(~F.col("_holdout"))
    held = flagged.filter(F.col("_holdout"))
    for i, col in enumerate(cover):
        seen = train.select(F.col(col).alias(f"_seen{i}")).distinct().withColumn(f"_ok{i}", F.lit(True))
        held = held.join(seen, held[col].eqNullSafe(seen[f"_seen{i}"]), "left").drop(f"_seen{i}")
    covered = F.lit(True)
    for i in range(len(cover)):
        covered = covered & F.col(f"_ok{i}").isNotNull()
    held = held.withColumn("split", F.when(covered, F.lit("holdout")).otherwise(F.lit("returned")))
    train = train.withColumn("split", F.lit("train"))
    out_cols = df.columns + ["split"]
    return train.select(*out_cols).unionByName(held.select(*out_cols))
