"""How the additive model does on ratings yet to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.functions.timeutil import to_timestamp
from starlog.operators.backtest import yearly_errors
from starlog.operators.effects import EFFECT_ORDER
from starlog.operators.features import first_rating, model_features
from starlog.plans.common import Job


def yearly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """For each year, the error of the full model (lambda 5) fitted on all earlier ratings.

    A movie's first rating lies in its first year, so its age is the same for
    every later year's model, and one feature table serves them all.
    """
    job = Job(spark, folder, "yearly_backtest")
    ratings = job.usable()
    rows = model_features(ratings, job.catalog(), first_rating(ratings, "movie_id"), job.ws)
    rows = job.ws.save(rows.select("rating", *EFFECT_ORDER, F.year(to_timestamp(F.col("ts"))).alias("year")), "rows")
    return yearly_errors(rows, ["movie_id", "user_id", *EFFECT_ORDER[2:]], 5.0, job.ws)
