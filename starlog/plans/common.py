"""Shared steps of the jobs: cleaned ratings, the validation and tuning
splits, and model features, each written once to the run's workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.operators.cleaning import usable_ratings
from starlog.operators.features import (
    catalog_attributes, first_rating, model_features, movie_facts, rating_features, with_movie_facts,
)
from starlog.operators.split import covered_holdout
from starlog.session import Workspace
from starlog.sources import tables

SPLIT_COLUMNS = ["user_id", "movie_id", "rating", "ts", "split"]

VALIDATION_FRACTION = 0.1
VALIDATION_SEED = 1
TUNING_FRACTION = 0.2
TUNING_SEED = 1234


class Job:
    """One run over a folder of source tables, with its own workspace.

    Intermediate tables are computed on first use and written to the
    workspace, so a job that needs them several times reads files instead
    of recomputing, and executor loss never replays the whole lineage.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str = "job", workspace: Workspace | None = None):
        self.spark = spark
        self.folder = folder
        self.ws = workspace or Workspace(spark, name=name)
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, name)

    def _memo(self, name: str, build, steps: tuple[str, ...] = ()) -> DataFrame:
        """The table ``name``, built on first use; ``steps`` are tables that only its building reads."""
        if name not in self._cache:
            self._cache[name] = self.ws.save(build(), name)
            for step in steps:
                self.ws.drop(step)
        return self._cache[name]

    def usable(self) -> DataFrame:
        """The cleaned rating table (user_id, movie_id, rating, ts)."""
        return self._memo("usable_ratings", lambda: usable_ratings(self.table("ratings")))

    def catalog(self) -> DataFrame:
        return self.table("movie_catalog")

    def features(self) -> DataFrame:
        """The modelling feature table of every usable rating."""
        return self._memo("rating_features", lambda: rating_features(self.usable(), self.catalog(), saver=self.ws))

    def age_counts(self) -> DataFrame:
        """days_i, days_u, rating, n: how often each rating was given at each age of movie and user.

        The rows with their ages are counted as they are joined, and not written.
        """
        def build():
            rows = rating_features(self.usable(), self.catalog(), saver=self.ws)
            return rows.groupBy("days_i", "days_u", "rating").agg(F.count(F.lit(1)).alias("n"))
        return self._memo("age_counts", build)

    def catalogued(self) -> DataFrame:
        """Usable ratings with genres, years and time_phase; not written, for jobs that read them once."""
        ratings = self._cache.get("usable_ratings", usable_ratings(self.table("ratings")))
        return ratings.join(catalog_attributes(self.catalog()), "movie_id", "left")

    def rating_counts(self) -> DataFrame:
        """movie_id, rating, n, genres, years, time_phase: how often each movie got each rating.

        A movie has ten rows at most, so what depends on the movie and the
        rating alone is counted here, before the catalogue is joined.
        """
        ratings = self._cache.get("usable_ratings", usable_ratings(self.table("ratings")))
        counts = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
        return counts.join(catalog_attributes(self.catalog()), "movie_id", "left")

    def validation_split(self) -> DataFrame:
        """Usable ratings labelled 'train', 'holdout' or 'returned' (90/10, seed 1)."""
        return self._memo("validation_split", lambda: covered_holdout(
            self.usable(), "rating", ["user_id", "movie_id"], ["user_id", "movie_id"],
            VALIDATION_FRACTION, VALIDATION_SEED, saver=self.ws, name="validation",
        ), ("validation_flagged",))

    def dev(self) -> DataFrame:
        return self.validation_split().filter(F.col("split") != "holdout").drop("split")

    def holdout(self) -> DataFrame:
        return self.validation_split().filter(F.col("split") == "holdout").drop("split")

    def tuning_split(self) -> DataFrame:
        """Dev rows with genres, labelled by an 80/20 split (seed 1234) covering users, movies and genres."""
        def build():
            genres = self.catalog().select("movie_id", "genres")
            # the split reads its rows several times
            dev = self.ws.save(self.dev().join(genres, "movie_id", "left").select("user_id", "movie_id", "rating", "ts", "genres"), "dev_genres")
            return covered_holdout(dev, "rating", ["user_id", "movie_id"], ["user_id", "movie_id", "genres"],
                                   TUNING_FRACTION, TUNING_SEED, saver=self.ws, name="tuning")
        return self._memo("tuning_split", build, ("dev_genres", "tuning_flagged"))

    def described(self, rows: DataFrame) -> DataFrame:
        """Rows (movie_id, ts, ...) plus genres, time_phase and days_i, as in ``validation_model_rows``; not written."""
        return with_movie_facts(rows, self._memo("dev_movies", lambda: movie_facts(self.catalog(), first_rating(self.dev(), "movie_id"))))

    def validation_model_rows(self) -> tuple[DataFrame, DataFrame]:
        """(fit rows, score rows) with genres, time_phase and days_i.

        Movie ages of both sides are measured from each movie's least ts in
        the fit rows.
        """
        def build_fit():
            dev = self.dev()
            return model_features(dev, self.catalog(), first_rating(dev, "movie_id"), self.ws, "fit_movies")

        fit = self._memo("validation_fit_rows", build_fit)

        def build_score():
            origins = first_rating(self.dev(), "movie_id")
            return model_features(self.holdout(), self.catalog(), origins, self.ws, "score_movies")

        score = self._memo("validation_score_rows", build_score)
        return fit, score

    def tuning_model_rows(self) -> tuple[DataFrame, DataFrame]:
        """(fit rows, score rows) of the tuning split with model features.

        Movie ages are measured from each movie's least ts over all rows of
        the tuning split (train, holdout and returned rows alike).
        """
        def build():
            rows = self.tuning_split()
            origins = first_rating(rows, "movie_id")
            return model_features(rows.drop("genres"), self.catalog(), origins, self.ws, "tuning_movies")

        rows = self._memo("tuning_model_rows", build)
        return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "holdout")
