"""The regular refresh: deliveries in, merged tables, model and scores out, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlog.operators.merge import merge_latest_ratings, upsert_catalog
from starlog.plans.common import Job
from starlog.plans.scoring import score_requests
from starlog.session import Workspace
from starlog.sources import lines as L

PUBLISHED = ["ratings", "movie_catalog", "effects", "predictions", "rating_quarantine", "movie_quarantine"]


class Publication:
    """Versions of a set of tables under one root.

    A version is a folder of its own and counts from the moment that its name
    is in ``versions``, which is written last.  So readers never see tables of
    two versions mixed, and a run that stops early leaves the last version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def publish(self, version: Workspace) -> None:
        missing = [name for name in PUBLISHED if not self._exists(f"{version.root}/{name}/_SUCCESS")]
        if missing:
            raise ValueError(f"the version lacks {', '.join(missing)}")
        row = self.spark.createDataFrame([(version.root,)], "path string").selectExpr("path", "current_timestamp() AS published_at")
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        at = jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(at)

    def latest(self, name: str) -> DataFrame | None:
        """A table of the newest version, None before the first one."""
        if not self._exists(f"{self.root}/versions"):
            return None
        newest = self.spark.read.parquet(f"{self.root}/versions").orderBy("published_at", ascending=False).first()
        return self.spark.read.parquet(f"{newest['path']}/{name}")


def refresh(job: Job, publication: Publication) -> DataFrame:
    """Merge all deliveries into the last published tables, refit, score every request, and publish it all.

    The first refresh starts from the source tables.  Merging keeps the latest
    rating of each pair and the newest line of each movie, so deliveries that
    were merged before change nothing.
    """
    ratings = publication.latest("ratings")
    catalog = publication.latest("movie_catalog")
    parsed = job.ws.save(L.parse_rating_lines(job.table("rating_lines")), "parsed_rating_lines")
    movies, bad_movies = L.ingest_movie_lines(job.table("movie_lines"))
    job.ws.save(L.quarantined_rows(parsed), "rating_quarantine")
    job.ws.save(bad_movies, "movie_quarantine")
    ratings = job.ws.save(merge_latest_ratings(job.usable() if ratings is None else ratings, L.valid_rating_rows(parsed)), "ratings")
    catalog = job.ws.save(upsert_catalog(job.catalog() if catalog is None else catalog, movies), "movie_catalog")
    model, predictions = score_requests(job, ratings, catalog)
    job.ws.save(model.effect_table(), "effects")
    predictions = job.ws.save(predictions, "predictions")
    publication.publish(job.ws)
    return predictions


def refresh_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh everything from the source tables and all deliveries; the new prediction of every request."""
    job = Job(spark, folder, "refresh_predictions")
    return refresh(job, Publication(spark, job.ws.path("published")))
