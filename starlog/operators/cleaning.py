"""Cleaning of the rating log: usable rows, one latest rating per pair.

A row is usable when movie_id and ts are present, 0 < ts < 2100-01-01 and the
rating is on the half-star scale.  Among usable rows of one (user, movie)
the greatest ts wins, then the greatest rating; exact repeats collapse.

The de-duplication is a single hash aggregate over a packed long (see
``pack_latest``); it holds one row per pair and never sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.functions.ratings import (
    on_scale, pack_latest, ts_in_range, unpack_rating, unpack_ts, usable_row,
)

KEY = ["user_id", "movie_id"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def usable_rows(ratings: DataFrame) -> DataFrame:
    """The rows that pass the usability rule (duplicates still present)."""
    return ratings.filter(usable_row(F.col("movie_id"), F.col("rating"), F.col("ts")))


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): greatest ts, then greatest rating.

    ``rows`` must already be usable (ratings on the scale, ts in range).
    """
    packed = rows.groupBy(*KEY).agg(F.max(pack_latest(F.col("ts"), F.col("rating"))).alias("_p"))
    return packed.select(
        *KEY,
        unpack_rating(F.col("_p")).alias("rating"),
        unpack_ts(F.col("_p")).alias("ts"),
    )


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """The cleaned rating table: usable rows, one latest rating per pair.

    Rows are dealt by user, which serves the pairs as well.  Written like this,
    a user's rows lie in one file, and later sums by user combine before they
    are shuffled.
    """
    return latest_per_pair(usable_rows(ratings.select(*RATING_COLUMNS)).repartition("user_id"))


def invalid_reason():
    """First usability rule a raw rating row breaks, NULL when usable."""
    return (
        F.when(F.col("movie_id").isNull(), F.lit("null movie_id"))
        .when(F.col("ts").isNull(), F.lit("null ts"))
        .when(~ts_in_range(F.col("ts")), F.lit("ts out of range"))
        .when(F.col("rating").isNull(), F.lit("null rating"))
        .when(~on_scale(F.col("rating")), F.lit("rating off scale"))
    )


def rejected_ratings(ratings: DataFrame, kept: DataFrame) -> DataFrame:
    """Every raw row that the cleaned table does not keep, with its status.

    status is 'invalid' (breaks a usability rule, with the rule in
    ``reason``) or 'superseded' (usable, but another row of the pair wins;
    all but one copy of the winning row count here too).  Rows are first
    counted per distinct value, so repeated rows are handled by arithmetic
    rather than by ranking rows of a pair in one task.
    """
    raw = ratings.select(*RATING_COLUMNS)
    invalid = (
        raw.withColumn("reason", invalid_reason())
        .filter(F.col("reason").isNotNull())
        .withColumn("status", F.lit("invalid"))
        .withColumn("copies", F.lit(1).cast("long"))
    )
    usable = usable_rows(raw).groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    winners = kept.select(*KEY, F.col("rating").alias("_kr"), F.col("ts").alias("_kt"))
    joined = usable.join(winners, KEY, "left")
    is_winner = (F.col("rating") == F.col("_kr")) & (F.col("ts") == F.col("_kt"))
    superseded = (
        joined.withColumn("copies", F.when(is_winner, F.col("_c") - 1).otherwise(F.col("_c")))
        .filter(F.col("copies") > 0)
        .withColumn("status", F.lit("superseded"))
        .withColumn("reason", F.lit("a later or higher rating of the pair is kept"))
        .select(*RATING_COLUMNS, "status", "reason", "copies")
    )
    out = invalid.select(*RATING_COLUMNS, "status", "reason", "copies").unionByName(superseded)
    # one output row per rejected input row
    return out.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).drop("_i", "copies")


AUDIT_ISSUES = [
    "null_movie_id", "null_rating", "null_ts", "rating_off_scale", "ts_out_of_range",
    "exact_repeat", "superseded", "orphan_movie",
]


def rating_row_audit(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Row counts per data-quality issue of the raw rating log.

    Three aggregates: per-row flags in one scan (orphans through a join to
    the distinct catalogue ids); exact repeats from counts per distinct row;
    superseded rows from counts of usable rows per pair.  Each pre-aggregates
    map-side, and the one-row results are stacked into (issue, n) rows.
    """
    raw = ratings.select(*RATING_COLUMNS)
    cat_ids = catalog.select("movie_id").distinct().withColumn("_in_cat", F.lit(True))
    flagged = raw.join(cat_ids, "movie_id", "left")
    simple = flagged.agg(
        F.count_if(F.col("movie_id").isNull()).alias("null_movie_id"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(F.col("rating").isNotNull() & ~on_scale(F.col("rating"))).alias("rating_off_scale"),
        F.count_if(F.col("ts").isNotNull() & ~ts_in_range(F.col("ts"))).alias("ts_out_of_range"),
        F.count_if(F.col("movie_id").isNotNull() & F.col("_in_cat").isNull()).alias("orphan_movie"),
    )
    names = ["null_movie_id", "null_rating", "null_ts", "rating_off_scale", "ts_out_of_range", "orphan_movie"]
    stack = ", ".join(f"'{name}', {name}" for name in names)
    per_row = simple.selectExpr(f"stack({len(names)}, {stack}) as (issue, n)")
    repeats = (
        raw.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("n"))
        .select(F.lit("exact_repeat").alias("issue"), "n")
    )
    superseded = (
        usable_rows(raw).groupBy(*KEY).agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("n"))
        .select(F.lit("superseded").alias("issue"), "n")
    )
    return per_row.unionByName(repeats).unionByName(superseded)
