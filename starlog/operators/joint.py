"""Movie and user effects fitted jointly by penalized least squares.

Minimizes   sum over rows (rating - mu - b_movie - b_user)^2
          + lam * (sum b_movie^2 + sum b_user^2)
with mu held fixed.  The objective is strictly convex, so the minimizer is
unique.  With the user effects fixed, each movie effect has the closed form
    b_movie = sum(rating - mu - b_user) / (n_movie + lam)
and symmetrically for users.  Going from movies to users and back moves the
movies' effects towards the minimizer, but slowly when movies share many
users.  So these moves are combined as conjugate gradients, which need far
fewer passes over the rows.  Rows lie with their user: a pass sums them by user
where they are, and only sums by movie are shuffled.

Iteration stops on a bound of the error itself.  Without the users, the normal
equations of the movies have a matrix with no positive entry off its diagonal
and the row sums  lam + sum over the movie's users of lam / (n_user + lam).
So no effect is further from the minimizer than the greatest residual divided
by its row sum; a step by d leaves the residual (n_movie + lam) * d.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _half_step(rows: DataFrame, other: DataFrame, other_key: str, key: str, mu: float, lam: float) -> DataFrame:
    joined = rows.join(other.select(F.col("id").alias(other_key), F.col("b").alias("_ob")), other_key, "left")
    return joined.groupBy(F.col(key).alias("id")).agg(
        (F.sum(F.col("rating") - F.lit(mu) - F.coalesce(F.col("_ob"), F.lit(0.0)))
         / (F.count(F.lit(1)) + F.lit(lam))).alias("b"))


def _passed_on(data: DataFrame, movies: DataFrame, column: str) -> DataFrame:
    """id, _sum: for each movie, what ``column`` of all movies adds to the effects of its users, summed over them."""
    added = data.join(movies.select(F.col("id").alias("movie_id"), F.col(column).alias("_x")), "movie_id", "left")
    of_user = F.sum("_x").over(Window.partitionBy("user_id")) * F.col("_share")
    return added.select("movie_id", of_user.alias("_x")).groupBy(F.col("movie_id").alias("id")).agg(F.sum("_x").alias("_sum"))


def _descend(data: DataFrame, movies: DataFrame, saver, tol: float, first: int, max_iter: int) -> tuple[DataFrame, int]:
    """Conjugate gradients from ``movies`` (id, b, weight, reach, and ``step``, how far a movie's effect would move).

    Returns the movies with better effects and the number of the last pass.
    """
    state = movies.withColumn("along", F.col("step"))
    size = state.agg(F.sum(F.col("weight") * F.col("step") ** 2)).first()[0]
    for it in range(first, max_iter + 1):
        turned = state.join(_passed_on(data, state, "along"), "id").withColumn("_turn", F.col("along") - F.col("_sum") / F.col("weight"))
        turned = saver.save(turned.drop("_sum"), f"joint_pass_{it}")
        length = size / turned.agg(F.sum(F.col("weight") * F.col("along") * F.col("_turn"))).first()[0]
        state = turned.withColumns({"b": F.col("b") + F.lit(length) * F.col("along"),
                                    "step": F.col("step") - F.lit(length) * F.col("_turn")}).drop("_turn")
        left, error = state.agg(F.sum(F.col("weight") * F.col("step") ** 2), F.max(F.col("reach") * F.abs("step"))).first()
        if error <= tol:
            break
        state = state.withColumn("along", F.col("step") + F.lit(left / size) * F.col("along"))
        size = left
    return state, it


def fit_joint_biases(rows: DataFrame, lam: float, saver, tol: float = 5e-6,
                     max_iter: int = 500) -> tuple[float | None, DataFrame, DataFrame, int]:
    """Returns (mu, movie effects (id, b), user effects (id, b), passes over the rows).

    Every effect is within ``tol`` of the minimizer; an error is raised if
    ``max_iter`` passes do not get there.  Without rows there are no effects.
    """
    share = F.when(F.col("user_id").isNotNull(), 1 / (F.count(F.lit(1)).over(Window.partitionBy("user_id")) + F.lit(lam)))
    data = rows.select("user_id", "movie_id", "rating").repartition("user_id").withColumn(
        "_share", F.coalesce(share, F.lit(0.0))).persist(StorageLevel.MEMORY_AND_DISK)
    mu = data.agg(F.avg("rating")).first()[0]
    users = rows.sparkSession.createDataFrame([], "id bigint, b double")
    if mu is None:
        return None, users, users, 0
    # reach: how far from the minimizer effects can be for each unit that a movie's effect still moves
    weight = F.count(F.lit(1)) + F.lit(lam)
    scale = saver.save(data.groupBy(F.col("movie_id").alias("id")).agg(
        weight.alias("weight"), (weight / (F.lit(lam) + F.lit(lam) * F.sum("_share"))).alias("reach")), "joint_reach")
    movies = saver.save(_half_step(data, users, "user_id", "movie_id", mu, lam), "joint_movies_0")
    it = 0
    while True:
        it += 1
        users = saver.save(_half_step(data, movies, "movie_id", "user_id", mu, lam), f"joint_users_{it}")
        moved = saver.save(_half_step(data, users, "user_id", "movie_id", mu, lam), f"joint_movies_{it}")
        steps = movies.join(moved.withColumnRenamed("b", "_new"), "id").join(scale, "id").withColumn("step", F.col("_new") - F.col("b")).drop("_new")
        error = steps.agg(F.max(F.col("reach") * F.abs("step"))).first()[0]
        if error <= tol:
            break
        if it >= max_iter:
            raise RuntimeError(f"the effects may still be off by {error:g} after {max_iter} passes")
        better, it = _descend(data, steps, saver, tol / 2, it + 1, max_iter)
        movies = saver.save(better.select("id", "b"), f"joint_better_{it}")
    data.unpersist()
    return mu, moved, users, it
