"""Request jobs: cold-start coverage of rating requests and their scoring
with the additive model fitted on all cleaned ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.operators.effects import EFFECT_ORDER, AdditiveModel, FittedAdditive
from starlog.operators.features import first_rating, movie_facts, with_movie_facts
from starlog.plans.common import Job


def _flag(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    return df.select(*cols).distinct().withColumn(name, F.lit(True))


def request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: are its user, movie and pair known, and has the pair been requested before?

    Known sets are distinct keys (aggregated map-side) joined to the
    requests; the repeat flag compares each request with the first request
    of its pair, found by a grouped min rather than a window over the pair.
    """
    job = Job(spark, folder, "request_coverage")
    req = job.table("score_requests")
    usable = job.usable()
    users = _flag(usable, ["user_id"], "_ku")
    rated = _flag(usable, ["movie_id"], "_rm")
    catalogued = _flag(job.catalog(), ["movie_id"], "_km")
    pairs = usable.select("user_id", "movie_id").withColumn("_pr", F.lit(True))
    first = (
        req.filter(F.col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
    )
    out = (
        req.join(users, "user_id", "left")
        .join(rated, "movie_id", "left")
        .join(catalogued, "movie_id", "left")
        .join(pairs, ["user_id", "movie_id"], "left")
        .join(first, ["user_id", "movie_id"], "left")
    )
    return out.select(
        "request_id",
        F.coalesce(F.col("_ku"), F.lit(False)).alias("known_user"),
        F.coalesce(F.col("_km"), F.lit(False)).alias("known_movie"),
        F.coalesce(F.col("_rm"), F.lit(False)).alias("rated_movie"),
        F.coalesce(F.col("_pr"), F.lit(False)).alias("pair_rated"),
        F.coalesce(F.col("_first.request_id") != F.col("request_id"), F.lit(False)).alias("repeat_request"),
    )


def score_requests(job: Job, ratings: DataFrame, catalog: DataFrame) -> tuple[FittedAdditive, DataFrame]:
    """The five-effect model (lambda 5) fitted on ``ratings``, and every request with its prediction.

    A request's features are those of a rating given at the time it was made.
    """
    movies = job.ws.save(movie_facts(catalog, first_rating(ratings, "movie_id")), "movie_facts")
    model = AdditiveModel(EFFECT_ORDER, 5.0).fit(ratings, saver=job.ws, name="full", describe=lambda rows: with_movie_facts(rows, movies))
    requests = job.table("score_requests").withColumn("ts", F.unix_seconds("requested_at"))
    preds = model.transform(with_movie_facts(requests, movies))
    return model, preds.select("request_id", "user_id", "movie_id", "pred")


def score_requests_additive(spark: SparkSession, folder: str) -> DataFrame:
    """Score every request with the five-effect model (lambda 5) fitted on all cleaned ratings.

    Writes the fitted effects and the predictions keyed by request.
    """
    job = Job(spark, folder, "score_requests_additive")
    _, preds = score_requests(job, job.usable(), job.catalog())
    return job.ws.save(preds, "request_predictions")
