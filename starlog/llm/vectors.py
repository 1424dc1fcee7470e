"""Blocks of vectors and queries, scored together inside one task.

Every search of a query set deals vectors and queries out to a grid of tiles.
A tile holds a bounded number of both, whatever the size of the tables, and
returns only each query's best rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE_VECTORS = 8192
TILE_QUERIES = 2048


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector as doubles) of the rows that can be compared.

    Rows with a null id, a null or empty vector, or a null or non-finite
    component are left out.  Of rows that share an id the smallest vector, in
    array order, counts.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    return (df.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def dealt(df: DataFrame, own: str, tiles: int, other: str, others: int) -> DataFrame:
    """Rows with their own tile number, repeated for each tile number of the other side."""
    return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))


def tile_count(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix; all its lists have one length."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def best_of(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best entries: highest score, then smallest id."""
    order = np.lexsort((vec, -score, query))
    ranked = query[order]
    start = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.array([], int)
    place = np.arange(len(ranked)) - np.repeat(start, np.diff(np.r_[start, len(ranked)]))
    return order[place < k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query over all tiles, with their rank from 1."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
