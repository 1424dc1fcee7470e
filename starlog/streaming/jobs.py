"""Streaming jobs over the rating log, delivered rating lines and requests.

Each job takes the folder of source tables and a state folder (the query
checkpoints and sink tables).  Run again on the same state folder, a job
picks up only input that arrived since; after a stop at any point the
checkpoint and the per-batch sinks make the final tables equal to a single
uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.functions.ratings import pack_latest, unpack_rating, unpack_ts, usable_row
from starlog.sources import lines as L
from starlog.streaming.core import BatchFolders, ChangeLog, run_until_caught_up, table_stream

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
LINES_SCHEMA = "file_name string, line_no bigint, line string"
REQUESTS_SCHEMA = "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp"


def _usable_stream(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    s = table_stream(spark, folder, "ratings", RATINGS_SCHEMA, max_files)
    return s.filter(usable_row(F.col("movie_id"), F.col("rating"), F.col("ts")))


def ingest_rating_lines_stream(spark: SparkSession, folder: str, state: str,
                               max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse rating lines as delivery files arrive; return (typed rows, quarantine)."""
    rows = BatchFolders(spark, f"{state}/rows", "file_name string, line_no bigint, user_id bigint, "
                        "movie_id bigint, rating double, ts bigint")
    bad = BatchFolders(spark, f"{state}/quarantine", "file_name string, line_no bigint, line string, reason string")

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = L.parse_rating_lines(batch).persist()
        rows.write(L.valid_rating_rows(parsed), batch_id)
        bad.write(L.quarantined_rows(parsed), batch_id)
        parsed.unpersist()

    stream = table_stream(spark, folder, "rating_lines", LINES_SCHEMA, max_files)
    run_until_caught_up(stream.writeStream.foreachBatch(sink), f"{state}/checkpoint")
    return rows.read().drop("batch_id"), bad.read().drop("batch_id")


def latest_ratings_stream(spark: SparkSession, folder: str, state: str,
                          max_files: int | None = None) -> DataFrame:
    """Latest usable rating per (user, movie), upserted as rating rows arrive.

    A stateful aggregate keeps each pair's greatest packed (ts, rating) in
    the checkpointed state store; each batch's changed pairs go to a change
    log, whose newest row per pair is the table.
    """
    log = ChangeLog(spark, f"{state}/latest", "user_id bigint, movie_id bigint, _p bigint")
    agg = (_usable_stream(spark, folder, max_files)
           .groupBy("user_id", "movie_id").agg(F.max(pack_latest(F.col("ts"), F.col("rating"))).alias("_p")))
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(log.write), f"{state}/checkpoint")
    table = log.latest(["user_id", "movie_id"])
    return table.select("user_id", "movie_id", unpack_rating(F.col("_p")).alias("rating"),
                        unpack_ts(F.col("_p")).alias("ts"))


def _distinct_counts(spark: SparkSession, stream: DataFrame, key: str, other: str,
                     state: str, name: str) -> DataFrame:
    """Running count of distinct ``other`` values per ``key``.

    ``dropDuplicates`` keeps the seen (key, other) pairs in the state store,
    partitioned by the pair, so a popular key is not gathered in one task.
    """
    log = ChangeLog(spark, f"{state}/{name}", f"{key} {_type(stream, key)}, n bigint")
    counts = stream.dropDuplicates([key, other]).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(log.write),
                        f"{state}/checkpoint_{name}")
    return log.latest([key])


def _type(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()


def movie_stats_stream(spark: SparkSession, folder: str, state: str,
                       max_files: int | None = None) -> DataFrame:
    """Running per-movie rating count, distinct raters, mean rating and last ts."""
    valid = _usable_stream(spark, folder, max_files)
    log = ChangeLog(spark, f"{state}/movie_totals",
                    "movie_id bigint, n_rows bigint, _sum double, last_ts bigint")
    totals = valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("rating").alias("_sum"), F.max("ts").alias("last_ts"))
    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(log.write),
                        f"{state}/checkpoint_totals")
    users = _distinct_counts(spark, _usable_stream(spark, folder, max_files), "movie_id", "user_id",
                             state, "movie_users")
    out = log.latest(["movie_id"]).join(users.withColumnRenamed("n", "n_users"), "movie_id", "left")
    return out.select("movie_id", "n_rows", F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
                      (F.col("_sum") / F.col("n_rows")).alias("avg_rating"), "last_ts")


def daily_counts_stream(spark: SparkSession, folder: str, state: str,
                        max_files: int | None = None) -> DataFrame:
    """Ratings, distinct users and movies, and mean rating per UTC day; late rows update their day."""
    def with_day(df: DataFrame) -> DataFrame:
        return df.withColumn("day", F.to_date(F.timestamp_seconds(F.col("ts"))))

    log = ChangeLog(spark, f"{state}/day_totals", "day date, n_rows bigint, _sum double")
    totals = with_day(_usable_stream(spark, folder, max_files)).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("rating").alias("_sum"))
    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(log.write),
                        f"{state}/checkpoint_totals")
    users = _distinct_counts(spark, with_day(_usable_stream(spark, folder, max_files)), "day", "user_id",
                             state, "day_users")
    movies = _distinct_counts(spark, with_day(_usable_stream(spark, folder, max_files)), "day", "movie_id",
                              state, "day_movies")
    out = (log.latest(["day"])
           .join(users.withColumnRenamed("n", "n_users"), "day", "left")
           .join(movies.withColumnRenamed("n", "n_movies"), "day", "left"))
    return out.select("day", "n_rows", F.col("n_users").cast("long"), F.col("n_movies").cast("long"),
                      (F.col("_sum") / F.col("n_rows")).alias("avg_rating"))


def user_first_seen_stream(spark: SparkSession, folder: str, state: str,
                           max_files: int | None = None) -> DataFrame:
    """Each user's first rating time and distinct movies rated; late rows move first_ts back."""
    log = ChangeLog(spark, f"{state}/user_first", "user_id bigint, first_ts bigint")
    first = _usable_stream(spark, folder, max_files).groupBy("user_id").agg(F.min("ts").alias("first_ts"))
    run_until_caught_up(first.writeStream.outputMode("update").foreachBatch(log.write),
                        f"{state}/checkpoint_first")
    movies = _distinct_counts(spark, _usable_stream(spark, folder, max_files), "user_id", "movie_id",
                              state, "user_movies")
    out = log.latest(["user_id"]).join(movies.withColumnRenamed("n", "n_movies"), "user_id", "left")
    return out.select("user_id", "first_ts", F.coalesce("n_movies", F.lit(0)).cast("long").alias("n_movies"))


def score_requests_stream(spark: SparkSession, folder: str, state: str, mu: float,
                          movie_effects: DataFrame, user_effects: DataFrame,
                          max_files: int | None = None) -> DataFrame:
    """Score requests as they arrive with fitted movie and user effects.

    A stream-static join attaches the effects (unseen ids contribute 0; a
    NULL movie_id gives a NULL prediction); the file sink's commit log makes
    the appended predictions exactly-once.
    """
    req = table_stream(spark, folder, "score_requests", REQUESTS_SCHEMA, max_files)
    bm = movie_effects.select(F.col("key").alias("movie_id"), F.col("b")[0].alias("_bm"))
    bu = user_effects.select(F.col("key").alias("user_id"), F.col("b")[0].alias("_bu"))
    scored = req.join(bm, "movie_id", "left").join(bu, "user_id", "left").select(
        "request_id", "user_id", "movie_id",
        F.when(F.col("movie_id").isNotNull(),
               F.lit(mu) + F.coalesce("_bm", F.lit(0.0)) + F.coalesce("_bu", F.lit(0.0))).alias("pred"),
    )
    out = f"{state}/predictions"
    run_until_caught_up(scored.writeStream.format("parquet").option("path", out), f"{state}/checkpoint")
    return spark.read.schema("request_id bigint, user_id bigint, movie_id bigint, pred double").parquet(out)
