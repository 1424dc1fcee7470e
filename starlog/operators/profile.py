"""Profiling statistics returned as tables: histograms, box-plot statistics,
top groups and missing-value audits.

Box statistics are exact and need no sort of the rating rows: rows are first
reduced to (group, value, count) with a map-side-combined aggregate.  On a
rating scale that table has at most ten rows per group, and quartiles,
whiskers and outliers all follow from cumulative counts over it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def mean_histogram(values: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Histogram of one numeric column with right-closed bins.

    Width w = (max - min) / (bins - 1) (0.1 when all values are equal),
    origin = w/2 + floor((min - w/2) / w) * w; x falls in bin
    greatest(1, ceil((x - origin) / w - 1e-8)).  Returns bin, lower, upper, n
    for bins 1..``bins``, empty bins included.  The range is one aggregate
    row; bin counts are a grouped count; the bin list is ``spark.range``.
    """
    spark = values.sparkSession
    rng = values.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    if lo is None:
        w, origin = 0.1, 0.0
    else:
        w = (hi - lo) / (bins - 1) if hi > lo else 0.1
        origin = w / 2 + math.floor((lo - w / 2) / w) * w
    binned = values.filter(F.col(value).isNotNull()).select(
        F.greatest(F.lit(1), F.ceil((F.col(value) - F.lit(origin)) / F.lit(w) - F.lit(1e-8))).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(counts, "bin", "left").select(
        "bin",
        (F.lit(origin) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(origin) + F.col("bin") * F.lit(w)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    return out


def value_counts(rows: DataFrame, group: str, value: str, times: str | None = None) -> DataFrame:
    """(group, value, c): how often each value occurs in each group; a row counts ``times`` times if that is given."""
    count = F.count(F.lit(1)) if times is None else F.sum(times)
    return rows.filter(F.col(value).isNotNull()).groupBy(group, value).agg(count.alias("_c"))


def box_stats(rows: DataFrame, group: str, value: str = "rating", times: str | None = None) -> DataFrame:
    """Per group: n, whisker_low, q1, median, q3, whisker_high, n_outliers, mean.

    Quartiles interpolate linearly at position (n - 1) * p of the sorted
    values; whiskers are the most extreme values within 1.5 IQR of the
    quartiles; outliers lie outside the whiskers.  NULL groups form a group.
    ``times`` names a column that tells how many ratings a row stands for.
    """
    vc = value_counts(rows, group, value, times)
    w_group = Window.partitionBy(group)
    w_cum = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = (
        vc.withColumn("_n", F.sum("_c").over(w_group))
        .withColumn("_hi_pos", F.sum("_c").over(w_cum) - 1)      # last 0-based position holding the value
        .withColumn("_lo_pos", F.col("_hi_pos") - F.col("_c") + 1)
    )

    def at_position(pos: Column) -> Column:
        # the value whose position range covers ``pos``
        return F.min(F.when((F.col("_lo_pos") <= pos) & (F.col("_hi_pos") >= pos), F.col(value)))

    aggs = [F.first("_n").alias("n"), (F.sum(F.col(value) * F.col("_c")) / F.first("_n")).alias("mean")]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        h = (F.col("_n") - 1) * F.lit(p)
        aggs.append(at_position(F.floor(h)).alias(f"_{name}_a"))
        aggs.append(at_position(F.least(F.floor(h) + 1, F.col("_n") - 1)).alias(f"_{name}_b"))
        aggs.append(F.first(h - F.floor(h)).alias(f"_{name}_f"))
    quart = cum.groupBy(group).agg(*aggs)
    for name in ("q1", "median", "q3"):
        a, b, f = F.col(f"_{name}_a"), F.col(f"_{name}_b"), F.col(f"_{name}_f")
        quart = quart.withColumn(name, a + (b - a) * f)
    quart = quart.select(group, "n", "mean", "q1", "median", "q3")
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumn("_lf", F.col("q1") - 1.5 * iqr).withColumn("_hf", F.col("q3") + 1.5 * iqr)
    joined = vc.join(fences, vc[group].eqNullSafe(fences[group]), "inner").drop(fences[group])
    inside = (F.col(value) >= F.col("_lf")) & (F.col(value) <= F.col("_hf"))
    whiskers = joined.groupBy(group).agg(
        F.min(F.when(inside, F.col(value))).alias("whisker_low"),
        F.max(F.when(inside, F.col(value))).alias("whisker_high"),
        F.sum(F.when(~inside, F.col("_c")).otherwise(0)).cast("long").alias("n_outliers"),
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.first("mean").alias("mean"),
    )
    return whiskers.select(
        group, F.col("n").cast("long"), "whisker_low", "q1", "median", "q3", "whisker_high", "n_outliers", "mean",
    )


def group_means(counts: DataFrame, group: str, value: str = "rating", times: str = "n", mean: str = "avg_rating") -> DataFrame:
    """group, n and the mean value per group of rows that stand for ``times`` ratings each."""
    n = F.sum(times)
    return counts.groupBy(group).agg(n.alias("n"), (F.sum(F.col(value) * F.col(times)) / n).alias(mean))


def top_groups(counts: DataFrame, group: str, value: str = "rating", k: int = 10) -> DataFrame:
    """The k groups with most ratings (ties by group ascending) of a table of counts n: group, n, avRating, rank."""
    stats = group_means(counts, group, value, mean="avRating")
    order = [F.col("n").desc(), F.col(group).asc_nulls_last()]
    top = stats.orderBy(*order).limit(k)
    # at most k rows: numbering them in one partition is cheap
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def missing_audit(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, column_name, n_rows, n_missing, any_missing for every column.

    One scan; NULLs count as missing, plus NaN in floating-point columns.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        miss = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f"_m{len(aggs)}"))
    totals = df.agg(*aggs)
    entries = [
        F.struct(F.lit(field.name).alias("column_name"), F.col(f"_m{i + 1}").alias("n_missing"))
        for i, field in enumerate(df.schema.fields)
    ]
    out = totals.select(F.col("_rows"), F.explode(F.array(*entries)).alias("e"))
    return out.select(
        F.lit(table_name).alias("table_name"), F.col("e.column_name"),
        F.col("_rows").cast("long").alias("n_rows"), F.col("e.n_missing").cast("long").alias("n_missing"),
        (F.col("e.n_missing") > 0).alias("any_missing"),
    )
