"""Text exports: rating triplets for factorization and prediction round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.plans.common import Job
from starlog.plans.modelling import DEFAULT_LAMBDAS, holdout_predictions
from starlog.sources.text_io import read_predictions, read_triplets, write_predictions, write_triplets


def export_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Write dev rows to a 'train' and holdout rows to a 'valid' text folder; return them read back."""
    job = Job(spark, folder, "export_triplets")
    write_triplets(job.dev(), job.ws.path("trainset"))
    write_triplets(job.holdout(), job.ws.path("validset"))
    train = read_triplets(spark, job.ws.path("trainset")).withColumn("part", F.lit("train"))
    valid = read_triplets(spark, job.ws.path("validset")).withColumn("part", F.lit("valid"))
    return train.unionByName(valid).select("part", "user_id", "movie_id", "rating")


def predictions_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five-effect model's holdout predictions as text and read them back."""
    job = Job(spark, folder, "predictions_roundtrip")
    preds = holdout_predictions(job, 5, DEFAULT_LAMBDAS[4])
    write_predictions(preds, job.ws.path("predictions"))
    return read_predictions(spark, job.ws.path("predictions"))
