"""Delivery jobs: parse and quarantine rating and catalogue lines, ingest
deliveries file by file with resumable progress, and merge them into the
rating table and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.operators.merge import merge_latest_ratings, upsert_catalog
from starlog.plans.common import Job
from starlog.session import Workspace
from starlog.sources import lines as L


def ingest_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every delivered rating line; write typed rows and the quarantine."""
    job = Job(spark, folder, "ingest_rating_lines")
    parsed = job.ws.save(L.parse_rating_lines(job.table("rating_lines")), "parsed_rating_lines")
    job.ws.save(L.quarantined_rows(parsed), "rating_quarantine")
    return job.ws.save(L.valid_rating_rows(parsed), "rating_rows")


def quarantine_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered rating lines that fail parsing or validation, with the first rule broken."""
    job = Job(spark, folder, "quarantine_rating_lines")
    return L.quarantined_rows(L.parse_rating_lines(job.table("rating_lines")))


def ingest_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered catalogue lines into id, title, genres; quarantine lines without an id."""
    job = Job(spark, folder, "ingest_movie_lines")
    valid, bad = L.ingest_movie_lines(job.table("movie_lines"))
    job.ws.save(bad, "movie_quarantine")
    return job.ws.save(valid, "movie_rows")


def upsert_movie_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Merge parsed catalogue deliveries into the catalogue and write the new version.

    Applying the deliveries to the merged catalogue again gives the same table.
    """
    job = Job(spark, folder, "upsert_movie_catalog")
    valid, _ = L.ingest_movie_lines(job.table("movie_lines"))
    merged = job.ws.save(upsert_catalog(job.catalog(), valid), "movie_catalog_v1")
    return merged


def merge_rating_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert valid delivered rating lines into the cleaned rating table; write the result."""
    job = Job(spark, folder, "merge_rating_updates")
    delivered = L.valid_rating_rows(L.parse_rating_lines(job.table("rating_lines")))
    return job.ws.save(merge_latest_ratings(job.usable(), delivered), "ratings_merged")


ROWS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, line_no bigint, file_name string"


class IncrementalIngest:
    """File-by-file ingestion of rating deliveries that resumes after a stop.

    State lives in ``root``: ``rows`` holds the typed rows partitioned by
    file_name, ``quarantine`` the rejected lines, and ``done`` one marker
    row per finished file.  A run takes the pending files in ascending name
    order, writes their partitions with dynamic partition overwrite (a
    re-run of a file replaces, never duplicates, its rows), and records the
    files as done only after the data is committed.  A run stopped at any
    point therefore loses nothing and repeats nothing on restart.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def done_files(self) -> DataFrame:
        try:
            return self.spark.read.schema("file_name string").parquet(self._path("done"))
        except Exception as exc:  # no run has finished a file yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], "file_name string")
            raise

    def pending_files(self, lines: DataFrame, max_files: int | None = None) -> DataFrame:
        """file_name of each delivered file not yet done; the first ``max_files``
        names in ascending order when a bound is given."""
        pending = lines.select("file_name").distinct().join(self.done_files(), "file_name", "left_anti")
        if max_files is not None:
            pending = pending.orderBy("file_name").limit(max_files)
        return pending

    def run(self, lines: DataFrame, max_files: int | None = None) -> int:
        """Process the pending files (at most ``max_files``, lowest names first);
        return how many files were processed.

        Nothing passes through the driver: the pending set is an anti join
        against the done markers, and a bounded selection (``max_files``
        names) is broadcast to pick its lines.
        """
        selected = self.pending_files(lines, max_files)
        selected = Workspace(self.spark, root=self._path("runs"), name="run").save(selected, "files")
        n_files = selected.count()
        if n_files == 0:
            return 0
        # a bounded selection is broadcast; an unbounded one is left to AQE
        batch = lines.join(F.broadcast(selected) if max_files is not None else selected, "file_name", "left_semi")
        parsed = L.parse_rating_lines(batch)
        conf = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(conf, "static")
        self.spark.conf.set(conf, "dynamic")
        try:
            (L.valid_rating_rows(parsed).write.mode("overwrite").partitionBy("file_name")
             .parquet(self._path("rows")))
            (L.quarantined_rows(parsed).write.mode("overwrite").partitionBy("file_name")
             .parquet(self._path("quarantine")))
        finally:
            self.spark.conf.set(conf, previous)
        # marked done only after the rows are committed
        selected.write.mode("append").parquet(self._path("done"))
        return n_files

    def table(self) -> DataFrame:
        """The typed rows ingested so far (file_name read back as declared, not inferred)."""
        if self.done_files().isEmpty():
            return self.spark.createDataFrame([], ROWS_SCHEMA).select(*L.RATING_COLUMNS)
        rows = self.spark.read.schema(ROWS_SCHEMA).parquet(self._path("rows"))
        return rows.select(*L.RATING_COLUMNS)


def incremental_rating_ingest(spark: SparkSession, folder: str, first_run_files: int = 16) -> DataFrame:
    """Ingest the rating deliveries in two runs: a first run bounded to the
    ``first_run_files`` lowest file names (as if the job were stopped after
    it), then a run that takes every file still pending; return the typed table."""
    ws = Workspace(spark, name="incremental_rating_ingest")
    ingest = IncrementalIngest(spark, ws.path("state"))
    lines = Job(spark, folder, "incremental_rating_ingest", ws).table("rating_lines")
    ingest.run(lines, first_run_files)
    ingest.run(lines)
    return ingest.table()
