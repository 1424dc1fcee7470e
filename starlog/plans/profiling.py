"""Exploration jobs: distributions, box statistics and the most-rated genre
combinations, each returned as a table instead of a chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlog.operators.features import movie_ages, user_ages
from starlog.operators.profile import box_stats, group_means, mean_histogram, top_groups
from starlog.plans.common import Job
from starlog.plans.features import feature_ranges


def _entity_histogram(job: Job, key: str) -> DataFrame:
    means = job.usable().groupBy(key).agg(F.avg("rating").alias("m"))
    means = job.ws.save(means, f"{key}_means")
    return mean_histogram(means, "m", 30)


def movie_mean_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histogram of per-movie mean ratings."""
    return _entity_histogram(Job(spark, folder, "movie_mean_histogram"), "movie_id")


def user_mean_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histogram of per-user mean ratings."""
    return _entity_histogram(Job(spark, folder, "user_mean_histogram"), "user_id")


def box_stats_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of ratings per release period."""
    return box_stats(Job(spark, folder, "box_stats_by_phase").rating_counts(), "time_phase", times="n")


def box_stats_by_movie_age(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of ratings per movie-age bucket."""
    job = Job(spark, folder, "box_stats_by_movie_age")
    return box_stats(movie_ages(job.usable(), job.ws), "days_i")


def box_stats_by_user_age(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of ratings per user-age bucket."""
    job = Job(spark, folder, "box_stats_by_user_age")
    return box_stats(user_ages(job.usable(), job.ws), "days_u")


def top_genres_of(job: Job) -> DataFrame:
    return job._memo("top_genres", lambda: top_groups(job.rating_counts(), "genres", "rating", 10))


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-rated genre strings with count, mean rating and rank."""
    return top_genres_of(Job(spark, folder, "top_genres")).select("genres", "n", "avRating", "rank")


def _mean_rank(top: DataFrame) -> DataFrame:
    order = Window.orderBy(F.col("avRating").asc(), F.col("genres").asc_nulls_last())
    # at most ten rows
    return top.withColumn("mean_rank", F.row_number().over(order).cast("int"))


def top_genres_by_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The top genre strings ordered by ascending mean rating (display order)."""
    top = top_genres_of(Job(spark, folder, "top_genres_by_mean"))
    return _mean_rank(top).select("genres", "avRating", "mean_rank")


def _of_top_genres(job: Job, rows: DataFrame) -> DataFrame:
    top = top_genres_of(job).select(F.col("genres").alias("_g"))
    # ten rows: a bounded broadcast
    return rows.join(F.broadcast(top), rows["genres"].eqNullSafe(top["_g"]), "left_semi")


def top_genre_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The feature rows whose genre string is one of the ten most rated."""
    job = Job(spark, folder, "top_genre_ratings")
    job.usable()  # read twice: for the ranking and for the rows
    return _of_top_genres(job, job.catalogued()).select("user_id", "movie_id", "rating", "genres")


def box_stats_top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of ratings for each top genre string, with its mean-rating rank."""
    return box_stats_of_top_genres(Job(spark, folder, "box_stats_top_genres"))


def box_stats_of_top_genres(job: Job) -> DataFrame:
    counts = job.ws.save(job.rating_counts().select("genres", "rating", "n"), "rating_counts")
    stats = box_stats(_of_top_genres(job, counts), "genres", times="n")
    ranks = _mean_rank(top_genres_of(job)).select(F.col("genres").alias("_g"), "mean_rank")
    out = stats.join(F.broadcast(ranks), stats["genres"].eqNullSafe(ranks["_g"]), "inner")
    return out.select("genres", "mean_rank", "n", "whisker_low", "q1", "median", "q3",
                      "whisker_high", "n_outliers", "mean")


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole exploration and write every summary table.

    Returns one row per written table: name, path and row count.
    """
    job = Job(spark, folder, "profile_report")
    usable = job.usable()
    ages = job.age_counts()
    movies = job.ws.save(job.rating_counts(), "movie_rating_counts")
    tables = {
        "column_ranges": feature_ranges(job),
        "count_by_movie_age": ages.groupBy("days_i").agg(F.sum("n").alias("n")),
        "count_by_user_age": ages.groupBy("days_u").agg(F.sum("n").alias("n")),
        "mean_by_release_year": group_means(movies, "years"),
        "user_rating_summary": usable.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")),
        "movie_rating_summary": usable.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")),
        "movie_mean_histogram": _entity_histogram(job, "movie_id"),
        "user_mean_histogram": _entity_histogram(job, "user_id"),
        "box_stats_by_phase": box_stats(movies, "time_phase", times="n"),
        "box_stats_by_movie_age": box_stats(ages, "days_i", times="n"),
        "box_stats_by_user_age": box_stats(ages, "days_u", times="n"),
        "top_genres": top_genres_of(job),
        "box_stats_top_genres": box_stats_of_top_genres(job),
        "count_genre_combinations": movies.select("genres").distinct().agg(F.count(F.lit(1)).alias("n_genres")),
    }
    rows = []
    for name, df in tables.items():
        saved = job.ws.save(df, f"report/{name}")
        rows.append((name, job.ws.path(f"report/{name}"), saved.count()))
    return spark.createDataFrame(rows, "table_name string, path string, n_rows bigint")
