"""Feature jobs: catalogue attributes, first-rating origins, ages and the
modelling feature table, plus the summaries the bucket bounds come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.functions.timeutil import elapsed_days
from starlog.operators import features as feat
from starlog.operators.profile import group_means
from starlog.plans.common import Job


def release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogued movie's release year from the '(YYYY)' ending its title."""
    return feat.release_years(Job(spark, folder, "release_year").catalog())


def release_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogued movie's release period (eight labels)."""
    return feat.release_phases(Job(spark, folder, "release_phase").catalog())


def genre_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen 0/1 genre flags per catalogued movie, by literal pattern match."""
    return feat.genre_flags(Job(spark, folder, "genre_flags").catalog())


def movie_first_rating(spark: SparkSession, folder: str) -> DataFrame:
    """First rating time and count per rated movie."""
    return feat.first_rating(Job(spark, folder, "movie_first_rating").usable(), "movie_id")


def user_first_rating(spark: SparkSession, folder: str) -> DataFrame:
    """First rating time and count per user."""
    return feat.first_rating(Job(spark, folder, "user_first_rating").usable(), "user_id")


def movie_age_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Movie age in days at each rating and its six-way bucket."""
    job = Job(spark, folder, "movie_age_buckets")
    return feat.movie_ages(job.usable(), job.ws).drop("rating")


def user_age_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """User age in days at each rating and its five-way bucket."""
    job = Job(spark, folder, "user_age_buckets")
    return feat.user_ages(job.usable(), job.ws).drop("rating")


def rating_features(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling feature table; also writes the per-movie and per-user side tables."""
    job = Job(spark, folder, "rating_features")
    job.ws.save(feat.first_rating(job.usable(), "movie_id"), "movie_first_rating")
    job.ws.save(feat.first_rating(job.usable(), "user_id"), "user_first_rating")
    job.ws.save(feat.release_phases(job.catalog()), "release_phase")
    job.ws.save(feat.genre_flags(job.catalog()), "genre_flags")
    return job.features()


def count_by_age_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per movie-age and per user-age bucket, with their share of all ratings."""
    job = Job(spark, folder, "count_by_age_bucket")
    counts = job.age_counts()
    total = counts.agg(F.sum("n")).first()[0]
    parts = []
    for dim in ("days_i", "days_u"):
        parts.append(counts.groupBy(F.col(dim).alias("bucket")).agg(F.sum("n").alias("n"))
                     .select(F.lit(dim).alias("dimension"), "bucket", "n"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("share", F.col("n") / F.lit(float(total)) if total else F.lit(None).cast("double"))


def mean_by_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and mean rating per release year (NULL year is its own row)."""
    job = Job(spark, folder, "mean_by_release_year")
    return group_means(job.rating_counts(), "years")


def group_stats_per_row(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating with the count and mean rating of its genre combination; NULL genres are one group."""
    job = Job(spark, folder, "group_stats_per_row")
    job.usable()
    rows = job.catalogued().select("user_id", "movie_id", "rating", "genres")
    groups = job.ws.save(group_means(job.rating_counts(), "genres", mean="avRating").withColumnRenamed("genres", "_g"), "genre_stats")
    return rows.join(groups, rows["genres"].eqNullSafe(groups["_g"])).drop("_g")


def column_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Least and greatest release year, movie age and user age over the feature rows."""
    job = Job(spark, folder, "column_ranges")
    one = feature_ranges(job)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_min").alias("min_value"),
                        F.col(f"{c}_max").alias("max_value")) for c in RANGED]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


RANGED = ["years", "movie_age_days", "user_age_days"]


def feature_ranges(job: Job) -> DataFrame:
    """One row with the least and greatest release year, movie age and user age, as years_min and so on.

    Ages grow with time, so a movie's or user's first and last rating tell
    their range; no rating row is joined.
    """
    usable = job.usable()
    ranges = []
    for key, age in (("movie_id", "movie_age_days"), ("user_id", "user_age_days")):
        spans = usable.groupBy(key).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        span = elapsed_days(F.col("last"), F.col("first"))
        aggs = [F.min(F.when(span.isNotNull(), F.lit(0).cast("long"))).alias(f"{age}_min"), F.max(span).alias(f"{age}_max")]
        if key == "movie_id":
            spans = spans.join(feat.catalog_attributes(job.catalog()), "movie_id", "left")
            aggs = [F.min("years").cast("long").alias("years_min"), F.max("years").cast("long").alias("years_max"), *aggs]
        ranges.append(spans.agg(*aggs))
    return ranges[0].join(ranges[1])  # one row each


def count_genre_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct genre strings among the rated movies (NULL counts once)."""
    job = Job(spark, folder, "count_genre_combinations")
    return job.rating_counts().select("genres").distinct().agg(F.count(F.lit(1)).alias("n_genres"))
