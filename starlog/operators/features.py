"""Feature tables: release year and period, genre flags, first-rating
origins, and movie and user ages with their buckets.

Ages are built as an aggregate (least ts per movie or user, combined
map-side) joined back to the rating rows, never as a window over rating rows:
a window would put every row of a very popular movie into one task, while
the aggregate-and-join lets AQE broadcast the origin table or split the
skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.functions.buckets import movie_age_bucket, release_phase, user_age_bucket
from starlog.functions.genres import genre_flag_columns
from starlog.functions.text import release_year
from starlog.functions.timeutil import elapsed_days, to_timestamp


def release_years(catalog: DataFrame) -> DataFrame:
    """movie_id, title, years (from the '(YYYY)' that ends the title)."""
    return catalog.select("movie_id", "title", release_year(F.col("title")).alias("years"))


def release_phases(catalog: DataFrame) -> DataFrame:
    """movie_id, years, time_phase (one of eight release periods)."""
    years = release_year(F.col("title"))
    return catalog.select("movie_id", years.alias("years"), release_phase(years).alias("time_phase"))


def genre_flags(catalog: DataFrame, patterns: dict[str, str] | None = None) -> DataFrame:
    """movie_id and one 0/1 column per genre pattern (NULL when genres is NULL)."""
    return catalog.select("movie_id", *genre_flag_columns(F.col("genres"), patterns))


def first_rating(ratings: DataFrame, key: str) -> DataFrame:
    """key, first_ts (least ts), first_rated_at, n_ratings per key value."""
    agg = ratings.groupBy(key).agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n_ratings"))
    return agg.select(key, "first_ts", to_timestamp(F.col("first_ts")).alias("first_rated_at"), "n_ratings")


def with_age(rows: DataFrame, origins: DataFrame, key: str, age_col: str,
             ts_col: str = "ts") -> DataFrame:
    """Add ``age_col``: whole days from the key's first ts to the row's ts.

    ``origins`` has columns (key, first_ts).  Rows whose key has no origin
    get a NULL age.
    """
    o = origins.select(F.col(key).alias("_ok"), F.col("first_ts").alias("_first_ts"))
    joined = rows.join(o, rows[key] == o["_ok"], "left")
    return joined.withColumn(age_col, elapsed_days(F.col(ts_col), F.col("_first_ts"))).drop("_ok", "_first_ts")


def movie_ages(ratings: DataFrame, saver) -> DataFrame:
    """user_id, movie_id, rating, age_days, days_i for each rating.

    The first times are written before the join: a very popular movie is then
    a hot key between two plain tables, which AQE splits.
    """
    aged = with_age(ratings, saver.save(first_rating(ratings, "movie_id"), "movie_origins"), "movie_id", "age_days")
    return aged.select("user_id", "movie_id", "rating", "age_days", movie_age_bucket(F.col("age_days")).alias("days_i"))


def user_ages(ratings: DataFrame, saver) -> DataFrame:
    """user_id, movie_id, rating, age_days, days_u for each rating."""
    aged = with_age(ratings, saver.save(first_rating(ratings, "user_id"), "user_origins"), "user_id", "age_days")
    return aged.select("user_id", "movie_id", "rating", "age_days", user_age_bucket(F.col("age_days")).alias("days_u"))


def catalog_attributes(catalog: DataFrame) -> DataFrame:
    """movie_id, genres, years, time_phase: the per-movie model attributes."""
    years = release_year(F.col("title"))
    return catalog.select("movie_id", "genres", years.alias("years"), release_phase(years).alias("time_phase"))


FEATURE_COLUMNS = [
    "user_id", "movie_id", "rating", "rated_at", "genres", "years", "time_phase",
    "movie_age_days", "days_i", "user_age_days", "days_u",
]


def rating_features(ratings: DataFrame, catalog: DataFrame,
                    saver=None) -> DataFrame:
    """Each rating with its time, catalogue attributes, ages and age buckets.

    Catalogue attributes come through a left join, so ratings of movies
    missing from the catalogue keep NULL genres, years and phase.  Ages count
    from the least ts of each movie and user in ``ratings``.

    All facts about a movie come in one table, so the log is joined once for
    movies and once for users.  With a ``saver`` both tables are written
    first; joins between plain tables are the ones whose hot keys AQE splits.
    """
    movies = first_rating(ratings, "movie_id").join(catalog_attributes(catalog), "movie_id", "left")
    movies = movies.select("movie_id", "genres", "years", "time_phase", F.col("first_ts").alias("_movie_ts"))
    users = first_rating(ratings, "user_id").select("user_id", F.col("first_ts").alias("_user_ts"))
    if saver is not None:
        movies, users = saver.save(movies, "movie_facts"), saver.save(users, "user_origins")
    # users first: that join moves the rows, which do not carry the texts of their movies yet
    rows = ratings.join(users, "user_id", "left").join(movies, "movie_id", "left").select(
        "*", elapsed_days(F.col("ts"), F.col("_movie_ts")).alias("movie_age_days"),
        elapsed_days(F.col("ts"), F.col("_user_ts")).alias("user_age_days"))
    return rows.select(
        "user_id", "movie_id", "rating",
        to_timestamp(F.col("ts")).alias("rated_at"),
        "genres", "years", "time_phase",
        "movie_age_days", movie_age_bucket(F.col("movie_age_days")).alias("days_i"),
        "user_age_days", user_age_bucket(F.col("user_age_days")).alias("days_u"),
    )


def model_features(rows: DataFrame, catalog: DataFrame, movie_origins: DataFrame, saver=None,
                   name: str = "movie_model_facts") -> DataFrame:
    """Rows (user_id, movie_id, rating, ts, ...) plus genres, time_phase and days_i.

    Movie ages are measured from ``movie_origins`` (fitted on the training
    rows), so scoring rows reuse the origin learned in fitting; a negative
    age falls in the first bucket, and a movie without an origin gets NULL.
    A ``saver`` writes the facts about movies first, under ``name``, so that
    AQE can split the join of a very popular movie.
    """
    movies = movie_facts(catalog, movie_origins)
    if saver is not None:
        movies = saver.save(movies, name)
    return with_movie_facts(rows, movies)


def movie_facts(catalog: DataFrame, movie_origins: DataFrame) -> DataFrame:
    """movie_id, genres, time_phase and the first ts of each catalogued or rated movie."""
    attrs = catalog_attributes(catalog).select("movie_id", "genres", "time_phase")
    return attrs.join(movie_origins.select("movie_id", F.col("first_ts").alias("_first_ts")), "movie_id", "full")


def with_movie_facts(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows (movie_id, ts, ...) plus genres, time_phase and days_i from a table of movies with their first ts."""
    out = rows.join(movies, "movie_id", "left")
    return out.withColumn("days_i", movie_age_bucket(elapsed_days(F.col("ts"), F.col("_first_ts")))).drop("_first_ts")
