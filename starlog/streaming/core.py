"""Building blocks of the streaming jobs.

Sinks are idempotent per micro-batch: ``foreachBatch`` writes the output of
batch N to its own folder ``batch_id=N`` with overwrite, so a batch that is
re-run after a failure (Spark replays the same input for the same batch id)
replaces its earlier partial output instead of duplicating it.  Together with
the query checkpoint this gives exactly-once tables without a transactional
table format.

``ChangeLog`` is such a sink for keyed running aggregates in update mode:
each batch writes the new values of the keys it touched, and reading takes
each key's row from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _exists(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def table_stream(spark: SparkSession, folder: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table: ``folder/name`` as a directory of
    delivered files, or ``folder/name.parquet``.

    Spark's own file system of the path is asked which of them is there, so
    folders in HDFS or an object store work like local ones.  A table that is
    in neither place is an error, not an empty stream.
    """
    base = f"{folder.rstrip('/')}/{name}"
    if _exists(spark, base):
        path = base
    elif _exists(spark, base + ".parquet"):
        path = base + ".parquet{,}"  # a glob, because a stream's path may not name one file
    else:
        raise FileNotFoundError(f"no table at {base} or {base}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class BatchFolders:
    """One overwritten folder per micro-batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema + ", batch_id bigint").parquet(self.root)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], self.schema + ", batch_id bigint")
            raise


class ChangeLog(BatchFolders):
    """Keyed rows written per batch; ``latest`` keeps each key's newest row."""

    def latest(self, keys: list[str]) -> DataFrame:
        rows = self.read()
        values = [c for c in rows.columns if c not in keys and c != "batch_id"]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_until_caught_up(stream_writer, checkpoint: str) -> StreamingQuery:
    """Start with an available-now trigger (process what has arrived, then stop) and wait."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
