"""Jobs over the cleaned rating table: the table itself, its summaries,
catalogue joins, orphans and data-quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.operators.cleaning import rating_row_audit as audit_rows, rejected_ratings
from starlog.operators.profile import missing_audit
from starlog.plans.common import Job
from starlog.sources.tables import SCHEMAS


def usable_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned rating table and the rejected rows; return the cleaned table.

    Rejected rows keep their values with status 'invalid' (and the rule
    broken) or 'superseded'.
    """
    job = Job(spark, folder, "usable_ratings")
    kept = job.usable()
    job.ws.save(rejected_ratings(job.table("ratings"), kept), "rejected_ratings")
    return kept


def global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """mu and n of the cleaned ratings."""
    job = Job(spark, folder, "global_mean")
    return job.usable().agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n"))


def user_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and mean rating per user."""
    job = Job(spark, folder, "user_rating_summary")
    return job.usable().groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and mean rating per rated movie, catalogued or not."""
    job = Job(spark, folder, "movie_rating_summary")
    return job.usable().groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The six cleaned ratings with the least (user_id, movie_id)."""
    job = Job(spark, folder, "preview_rows")
    return job.usable().orderBy("user_id", "movie_id").limit(6)


def ratings_with_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned rating with its movie's title and genres (NULL when uncatalogued)."""
    job = Job(spark, folder, "ratings_with_catalog")
    cat = job.catalog().select("movie_id", "title", "genres")
    return job.usable().join(cat, "movie_id", "left").select(
        "user_id", "movie_id", "rating", "ts", "title", "genres")


def orphan_movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movies missing from the catalogue, with counts and first and last ts.

    The anti join runs after the per-movie aggregate, so only one row per
    movie meets the catalogue.
    """
    job = Job(spark, folder, "orphan_movie_ratings")
    per_movie = job.usable().groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),   # one usable row per (user, movie)
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    return per_movie.join(job.catalog().select("movie_id"), "movie_id", "left_anti")


def rating_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rating rows per data-quality issue (issues with no rows show 0)."""
    job = Job(spark, folder, "rating_row_audit")
    return audit_rows(job.table("ratings"), job.catalog())


def missing_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the five source tables."""
    job = Job(spark, folder, "missing_value_audit")
    out = None
    for name in SCHEMAS:
        part = missing_audit(job.table(name), name)
        out = part if out is None else out.unionByName(part)
    return out
