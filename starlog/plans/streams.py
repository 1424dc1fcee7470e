"""Streaming jobs run to completion over the source tables (available-now
trigger), returning the maintained tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlog.operators.effects import AdditiveModel
from starlog.plans.common import Job
from starlog.session import Workspace
from starlog.streaming import jobs


def stream_ingest_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rating rows ingested from delivered lines by a checkpointed stream."""
    ws = Workspace(spark, name="stream_ingest_rating_lines")
    rows, _ = jobs.ingest_rating_lines_stream(spark, folder, ws.path("state"))
    return rows


def stream_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Latest usable rating per user and movie, maintained from the rating stream."""
    ws = Workspace(spark, name="stream_latest_ratings")
    return jobs.latest_ratings_stream(spark, folder, ws.path("state"))


def stream_movie_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-movie counts, distinct raters, mean rating and last ts."""
    ws = Workspace(spark, name="stream_movie_stats")
    return jobs.movie_stats_stream(spark, folder, ws.path("state"))


def stream_daily_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, raters, movies and mean rating per UTC day, late rows included."""
    ws = Workspace(spark, name="stream_daily_rating_counts")
    return jobs.daily_counts_stream(spark, folder, ws.path("state"))


def stream_user_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first rating time and number of distinct movies, from the stream."""
    ws = Workspace(spark, name="stream_user_first_seen")
    return jobs.user_first_seen_stream(spark, folder, ws.path("state"))


def stream_request_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Requests scored on arrival by movie and user effects (lambda 4.75) fitted on all cleaned ratings."""
    job = Job(spark, folder, "stream_request_scoring")
    model = AdditiveModel(["movie_id", "user_id"], 4.75).fit(job.usable(), saver=job.ws, name="m2")
    return jobs.score_requests_stream(spark, folder, job.ws.path("state"), model.mu,
                                      model.effects[0], model.effects[1])
