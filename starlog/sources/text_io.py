"""Space-separated text files: rating triplets for factorization tools and
prediction files keyed by user and movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPLET_SCHEMA = "user_id bigint, movie_id bigint, rating double"
PREDICTION_SCHEMA = "user_id bigint, movie_id bigint, pred double"
MISSING = "NA"


def write_triplets(df: DataFrame, path: str) -> None:
    """Write user_id, movie_id, rating as headerless lines 'u m r'."""
    (df.select("user_id", "movie_id", "rating").write.mode("overwrite")
     .option("sep", " ").option("header", "false").csv(path))


def read_triplets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRIPLET_SCHEMA).option("sep", " ").option("header", "false").csv(path)


def write_predictions(df: DataFrame, path: str) -> None:
    """Write user_id, movie_id, pred as 'u m p' lines; a NULL pred is written as NA.

    Doubles are written in Java's shortest round-trip form, so reading them
    back restores the same value.
    """
    (df.select("user_id", "movie_id", "pred").write.mode("overwrite")
     .option("sep", " ").option("header", "false").option("nullValue", MISSING).csv(path))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(PREDICTION_SCHEMA).option("sep", " ").option("header", "false")
            .option("nullValue", MISSING).csv(path))
