"""Session settings and the shared working folder of a job.

Jobs that write tables (cleaned ratings, splits, fitted effects, streaming
sinks and checkpoints) place them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be visible to every executor
(HDFS, S3, a shared mount); each run takes its own sub-folder so concurrent
runs never collide and nothing outside it is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on.  Time zone UTC makes timestamps and days agree
# with epoch seconds; AQE re-plans joins and partition counts at runtime and
# splits skewed join partitions (one movie can hold a large share of rows).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # jobs write many tables one after the other; the shuffle files of each go once it is written
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # running state of streams on local disk with checkpoints, not on the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reads the setting from the session; raises when it is unset, because a
    machine-local fallback would break on a cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


class Workspace:
    """A per-run folder under the checkpoint root where a job writes its tables.

    ``save`` writes a DataFrame as Parquet and returns it read back, which cuts
    the lineage (a lost executor re-reads files instead of recomputing the
    whole plan) and gives the optimizer real file sizes for join planning.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, name: str | None = None):
        self.spark = spark
        base = root if root is not None else checkpoint_root(spark)
        self.root = f"{base.rstrip('/')}/{name or 'run'}-{uuid.uuid4().hex[:12]}"
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        # these tables live for one run; texts take about a third less than with the default codec
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._written.add(name)
        return self.spark.read.parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Delete a table that this workspace wrote and no later step reads; others are left alone."""
        if name in self._written:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(name)

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
