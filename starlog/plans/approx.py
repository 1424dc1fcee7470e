"""Bounded-memory estimates for dashboards over very large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.operators.cleaning import usable_rows
from starlog.plans.common import Job


def approx_distinct_raters(spark: SparkSession, folder: str, rsd: float = 0.03) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++, relative error ``rsd``).

    The sketch is merged map-side, so memory per movie stays bounded however
    many raters a movie has.  Repeated and superseded ratings do not change
    who rated a movie, so the log is read once and never de-duplicated.
    """
    job = Job(spark, folder, "approx_distinct_raters")
    return usable_rows(job.table("ratings")).groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("est_users"))


def approx_rating_quartiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate rating quartiles per release period (Greenwald-Khanna sketches).

    Rank error is at most n / ``accuracy`` per group.
    """
    job = Job(spark, folder, "approx_rating_quartiles")
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return job.catalogued().groupBy("time_phase").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "time_phase", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_top_movies(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most-rated movies with their rating counts.

    Counting per movie is combined map-side, so each task holds one counter
    per movie it sees (bounded by the catalogue, not the log), and the top k
    is taken without a global sort.  The counts are exact, which is within
    any error allowance.
    """
    job = Job(spark, folder, "approx_top_movies")
    counts = job.usable().groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_n"))
    return counts.orderBy(F.col("est_n").desc(), F.col("movie_id").asc()).limit(k)
