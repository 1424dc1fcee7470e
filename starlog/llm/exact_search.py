"""Exact top-k search by inner product, in three phases with one uniform threshold.

A vector's score is the sum of its partial scores over segments of the
dimensions, so each segment has its own list of scores.

1. Every tile names the first k entries of each segment's list, with their
   totals.  The k-th best total of a query is its cutoff: k vectors reach it.
2. The cutoff goes back to all tiles.  A vector whose total reaches it must
   reach cutoff / segments in at least one list, so those entries suffice.
3. Only these entries' totals are resolved, and the k best are kept.

The result equals a comparison of every query with every vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlog.llm.common import read_table
from starlog.llm.vectors import (
    TILE_QUERIES, TILE_VECTORS, best_of, dealt, matrix, ranked, tile_count, usable_vectors,
)
from starlog.session import Workspace

SEGMENTS = 2
CHUNK = 256
FOUND = "query_id long, vec_id long, score long"


def _lists(vectors: pa.Table, queries: pa.Table, segments: int):
    """For each chunk of vectors: their ids, own-query mask and one score matrix per segment."""
    x, q = matrix(vectors["vector"]), matrix(queries["vector"])
    ids, query_ids = vectors["id"].to_numpy(), queries["id"].to_numpy()
    largest = x.shape[1] * np.abs(x).max(initial=0.0) * np.abs(q).max(initial=0.0)
    kind = np.float64 if largest < 2.0 ** 53 else np.int64  # both exact; floats multiply faster
    x, q = x.astype(kind), q.astype(kind)
    parts = np.array_split(np.arange(x.shape[1]), min(segments, x.shape[1]))
    for at in range(0, len(x), CHUNK):
        rows = slice(at, at + CHUNK)
        own = ids[rows, None] == query_ids[None, :]
        yield ids[rows], own, [(x[rows][:, p] @ q[:, p].T).astype(np.int64) for p in parts]


def _found(query_ids: np.ndarray, parts: list[tuple], k: int) -> pa.Table:
    query, vec, score = (np.concatenate(x) if parts else np.array([], np.int64) for x in (zip(*parts) if parts else [[]] * 3))
    best = best_of(query, vec, score, k)
    return pa.table({"query_id": query_ids[query[best].astype(np.int64)], "vec_id": vec[best], "score": score[best]})


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, workspace: Workspace,
                segments: int = SEGMENTS) -> DataFrame:
    """Each query's k highest integer inner products: query_id, rank, vec_id, score.

    Both tables hold ``id`` (unique) and ``vector`` (whole numbers; products
    must fit a 64-bit integer).  A query is not compared with the vector of
    its own id, nor with vectors of another length.  Ties go to the smaller
    id; a query with fewer than k candidates gets them all.
    """
    vectors, queries = workspace.save(vectors, "vectors"), workspace.save(queries, "queries")
    rows = tile_count(vectors.count(), TILE_VECTORS)
    columns = tile_count(queries.count(), TILE_QUERIES)
    keys = [F.size("vector").alias("length"), "row_tile", "query_tile"]
    table = dealt(vectors, "row_tile", rows, "query_tile", columns).groupBy(*keys)

    def first_entries(v: pa.Table, q: pa.Table) -> pa.Table:
        if not len(v) or not len(q):
            return _found(np.array([], np.int64), [], k)
        parts = []
        for ids, own, lists in _lists(v, q, segments):
            total = sum(lists)
            named = np.zeros(total.shape, bool)
            for scores in lists:
                scores = np.where(own, np.iinfo(np.int64).min, scores)
                top = np.argpartition(-scores, min(k, len(ids)) - 1, axis=0)[:k]
                np.put_along_axis(named, top, True, axis=0)
            row, query = np.nonzero(named & ~own)
            parts.append((query, ids[row], total[row, query]))
        return _found(q["id"].to_numpy(), parts, k)

    def sufficient_entries(v: pa.Table, q: pa.Table) -> pa.Table:
        if not len(v) or not len(q):
            return _found(np.array([], np.int64), [], k)
        cutoff = q["cutoff"].to_numpy()
        parts = []
        for ids, own, lists in _lists(v, q, segments):
            share = -(-cutoff // len(lists))
            row, query = np.nonzero(np.logical_or.reduce([scores >= share for scores in lists]) & ~own)
            total = sum(scores[row, query] for scores in lists)
            enough = total >= cutoff[query]
            parts.append((query[enough], ids[row[enough]], total[enough]))
        return _found(q["id"].to_numpy(), parts, k)

    dealt_queries = dealt(queries, "query_tile", columns, "row_tile", rows)
    first = table.cogroup(dealt_queries.groupBy(*keys)).applyInArrow(first_entries, FOUND)
    window = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = workspace.save(
        first.withColumn("place", F.row_number().over(window)).where(F.col("place") == k)
        .select(F.col("query_id").alias("id"), F.col("score").alias("cutoff")), "cutoffs")
    least = F.lit(-(2 ** 62))  # fewer than k candidates: every entry suffices
    with_cutoff = queries.join(cutoffs, "id", "left").withColumn("cutoff", F.coalesce("cutoff", least))
    second = table.cogroup(
        dealt(with_cutoff, "query_tile", columns, "row_tile", rows).groupBy(*keys)
    ).applyInArrow(sufficient_entries, FOUND)
    return ranked(second, k)


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors with each component x as floor(scale * x)."""
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 embeddings most similar to every fiftieth one, exactly, on 1/256 steps."""
    workspace = Workspace(spark, name="exact-search")
    vectors = whole_numbers(usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding"))
    return exact_top_k(vectors, vectors.where(F.col("id") % 50 == 0), 5, workspace)
