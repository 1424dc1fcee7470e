"""Backtests of the additive model over growing time windows, all windows in one pass.

A rating belongs to the training rows of every later year, but never carries a
value for each of them.  A movie's effects in all yearly models follow from its
sums by year.  They meet the ratings in crowds of users, where one model after
the other is worked out, and only sums for each group of equal further keys
leave a crowd.  The effects of these keys and all errors follow from the sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.operators.effects import grouped, numbered

SCHEMA = ("year int, n_fit bigint, n_scored bigint, n_new_user bigint, n_new_movie bigint, "
          "rmse double, rmse_average double")

# Ratings of the users that are looked at together, on average.
CROWD_ROWS = 500_000
# Of a group of rows and one yearly model: fitted rows and what movie and user leave over of them; the year's own rows
# whose movie is known, and those whose movie is new, each with sum and squares of what is left over; own rows of new
# users; squared errors of the mean.
SUMS = {"n_fit": "long", "n_known": "long", "n_new": "long", "n_new_user": "long", "s_fit": "double", "s_known": "double",
        "e_known": "double", "s_new": "double", "e_new": "double", "e_mean": "double"}


def crowd_years(fits: list[tuple[int, int, float]], movie: str, user: str, rest: list[str], lam: float):
    """The sums named in SUMS of one crowd, from its ratings and the yearly effects ``_b`` of its movies."""
    def run(rows: pa.Table, movies: pa.Table) -> pa.Table:
        value, year = rows["rating"].to_numpy().astype(float), rows["year"].to_numpy()
        who, users = numbered(rows[user])
        group, groups = grouped(rows, rest)
        place = pc.index_in(rows[movie], value_set=movies["_movie"].combine_chunks()).to_numpy()
        effects = movies["_b"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(fits))
        count = lambda mask: np.bincount(group[mask], minlength=len(groups))
        total = lambda mask, x: np.bincount(group[mask], x[mask], len(groups)).astype(float)  # of no rows, whole numbers
        parts = []
        for i, (first, _, mean) in enumerate(fits):
            fit, own, b = year < first, year == first, effects[place, i]
            new = np.isnan(b)
            left = value - mean - np.where(new, 0, b)
            rated = np.bincount(who[fit], minlength=users)
            left -= (np.bincount(who[fit], left[fit], users) / np.where(rated > 0, rated + lam, 1))[who]
            known, new = own & ~new, own & new
            sums = [count(fit), count(known), count(new), count(own & (rated[who] == 0)), total(fit, left), total(known, left),
                    total(known, left ** 2), total(new, left), total(new, left ** 2), total(own, (value - mean) ** 2)]
            some = np.flatnonzero(sums[0] + sums[1] + sums[2])
            named = groups.take(pa.array(some))
            parts.append(pa.table([*(named[key] for key in rest), pa.array(np.full(len(some), i, np.int32)), *(x[some] for x in sums)],
                                  names=[*rest, "_i", *SUMS]))
        return pa.concat_tables(parts)

    return run


def yearly_errors(rows: DataFrame, keys: list[str], lam: float, saver) -> DataFrame:
    """One row per year but the first: the errors of a model fitted on all earlier years.

    ``rows`` have rating, year and the effect keys, movie_id and user_id first.
    Key values that the earlier years lack add nothing, and neither does any
    effect that depends on the age of such a movie.
    """
    spark = rows.sparkSession
    movie, user, *rest = keys
    # at most one row per calendar year
    years = sorted(rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")).collect())
    fits, n, total = [], 0, 0.0
    for year in years:
        if n:
            fits.append((year["year"], n, total / n))
        n, total = n + year["n"], total + year["total"]
    if not fits:
        return spark.createDataFrame([], SCHEMA)
    by_year = rows.groupBy(F.col(movie).alias("_movie"), "year").agg(F.sum("rating").alias("_s"), F.count(F.lit(1)).alias("_n"))
    before = lambda column, year: F.sum(F.when(F.col("year") < year, F.col(column)))
    movies = saver.save(by_year.groupBy("_movie").agg(F.array(*[
        (before("_s", year) - before("_n", year) * mean) / (before("_n", year) + F.lit(lam)) for year, _, mean in fits]).alias("_b")), f"yearly_{movie}")

    crowd = F.pmod(F.xxhash64(user), F.lit(n // CROWD_ROWS + 1))
    crowded = rows.select("rating", "year", *keys, crowd.alias("_crowd"))
    needed = rows.select(crowd.alias("_meets"), F.col(movie).alias("_key")).distinct().join(
        movies, F.col("_key").eqNullSafe(F.col("_movie"))).select("_meets", "_movie", "_b")
    kinds = "".join(f"`{key}` {rows.schema[key].dataType.simpleString()}, " for key in rest)
    sums = crowded.groupBy("_crowd").cogroup(needed.groupBy("_meets")).applyInArrow(
        crowd_years(fits, movie, user, rest, lam), f"{kinds}_i int, {', '.join(f'{c} {t}' for c, t in SUMS.items())}")
    cells = saver.save(sums.groupBy(*rest, "_i").agg(*[F.sum(c).alias(c) for c in SUMS]), "yearly_sums")

    # the sum of the further effects, for rows whose movie is known and for those whose movie is new
    cells = cells.withColumns({"_known": F.lit(0.0), "_new": F.lit(0.0)})
    for key in rest:
        effect = cells.where("n_fit > 0").groupBy(F.col(key).alias("_key"), F.col("_i").alias("_ei")).agg(
            (F.sum(F.col("s_fit") - F.col("n_fit") * F.col("_known")) / (F.sum("n_fit") + F.lit(lam))).alias("_b"))
        effect = saver.save(effect, f"yearly_{key}")
        b = F.coalesce("_b", F.lit(0.0))
        cells = cells.join(effect, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_i") == F.col("_ei")), "left").withColumns({
            "_known": F.col("_known") + b, "_new": F.col("_new") + (F.lit(0.0) if key == "days_i" else b)}).drop("_key", "_ei", "_b")
    squares = lambda kind: F.col(f"e_{kind}") - 2 * F.col(f"_{kind}") * F.col(f"s_{kind}") + F.col(f"n_{kind}") * F.col(f"_{kind}") ** 2
    scored = cells.groupBy("_i").agg(
        F.sum(F.col("n_known") + F.col("n_new")).alias("n_scored"), F.sum("n_new_user").alias("n_new_user"), F.sum("n_new").alias("n_new_movie"),
        F.greatest(F.sum(squares("known") + squares("new")), F.lit(0.0)).alias("_sse"), F.sum("e_mean").alias("_mean"))
    sizes = spark.createDataFrame([(i, year, size) for i, (year, size, _) in enumerate(fits)], "_i int, year int, n_fit bigint")
    error = lambda squared: F.sqrt(F.col(squared) / F.col("n_scored"))
    return saver.save(scored.join(sizes, "_i").select(
        "year", "n_fit", "n_scored", "n_new_user", "n_new_movie", error("_sse").alias("rmse"), error("_mean").alias("rmse_average")), "yearly_errors")
