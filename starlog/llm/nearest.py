"""Approximate nearest neighbours by multiprobe hashing.

A hash function projects a vector on a random normal direction, which keeps
distances (a 2-stable projection), and cuts the line into slots of one width.
A table joins the slots of a few functions into a bucket.  A query visits, in
each table, its own bucket and then those next to it, in the order in which
they are most likely to hold near vectors: by the squared distances from the
query's projections to the slots' borders.  The vectors found in any table are
compared exactly.

The index is dealt out by vector id.  Each tile hashes its own vectors, so a
bucket that holds a third of all vectors is still spread over all tiles.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.common import read_table
from starlog.llm.vectors import (
    TILE_QUERIES, TILE_VECTORS, best_of, dealt, matrix, ranked, tile_count, usable_vectors,
)
from starlog.session import Workspace

TABLES, FUNCTIONS, WIDTH, PROBES = 4, 4, 1.0, 170
SEED = 20
FOUND = "query_id long, vec_id long, score double"


class HashTables:
    """Random projections for vectors of one length, with an extra component for their norm."""

    def __init__(self, length: int, tables: int, functions: int, width: float, probes: int):
        draw = np.random.default_rng((SEED, length))
        self.direction = draw.standard_normal((length + 1, tables * functions))
        self.offset = draw.random(tables * functions) * width
        self.shape, self.width, self.probes = (tables, functions), width, probes
        self.steps = np.array(list(product(range(-2, 3), repeat=functions)))

    def _place(self, points: np.ndarray) -> np.ndarray:
        return ((points @ self.direction + self.offset) / self.width).reshape(len(points), *self.shape)

    @staticmethod
    def _code(slots: np.ndarray) -> np.ndarray:
        code = np.zeros(slots.shape[:-1], np.int64)
        for i in range(slots.shape[-1]):
            code = code * 4096 + slots[..., i].astype(np.int64) + 2048
        return code

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """(point, table): the bucket that holds the point."""
        return self._code(np.floor(self._place(points)))

    def visits(self, points: np.ndarray) -> np.ndarray:
        """(point, table, probe): buckets to visit, the most promising first."""
        place = self._place(points)
        slot = np.floor(place)
        inside, out = place - slot, np.empty((len(points), self.shape[0], min(self.probes, len(self.steps))), np.int64)
        for table in range(self.shape[0]):
            risk = np.zeros((len(points), len(self.steps)))
            for i, step in enumerate(self.steps.T):
                x = inside[:, table, i, None]
                risk += np.where(step > 0, step - x, np.where(step < 0, x - step - 1, 0)) ** 2
            best = np.argsort(risk, axis=1, kind="stable")[:, :out.shape[2]]
            out[:, table] = self._code(slot[:, table, None] + self.steps[best])
        return out


def near_vectors(vectors: DataFrame, queries: DataFrame, k: int, workspace: Workspace, tables: int = TABLES,
                 functions: int = FUNCTIONS, width: float = WIDTH, probes: int = PROBES) -> DataFrame:
    """Up to k vectors of large inner product for each query: query_id, rank, vec_id, score.

    Both tables hold ``id`` (unique) and ``vector`` (not all zeros).  A query is not
    compared with the vector of its own id, nor with vectors of another length.
    Scores are exact and ties go to the smaller id.  Where a tile's buckets
    give a query fewer than k vectors, the query is compared with the whole
    tile, so every query finds k if there are as many.
    """
    vectors, queries = workspace.save(vectors, "vectors"), workspace.save(queries, "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = vectors.agg(F.count("*"), F.sqrt(F.max(square))).first()
    rows, columns = tile_count(count, TILE_VECTORS), tile_count(queries.count(), TILE_QUERIES)
    keys = [F.size("vector").alias("length"), "row_tile", "query_tile"]

    def search(v: pa.Table, q: pa.Table) -> pa.Table:
        x, y = (matrix(side["vector"]) if len(side) else np.empty((0, 1)) for side in (v, q))
        ids, query_ids = v["id"].to_numpy(), q["id"].to_numpy()
        parts = [(np.array([], np.int64), np.array([], np.int64), np.array([]))]
        if len(x) and len(y):
            hashes = HashTables(x.shape[1], tables, functions, width, probes)
            # with this extra component the nearest points are those of the largest inner product
            scaled = x / longest
            rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
            buckets = hashes.buckets(np.c_[scaled, rest])
            visits = hashes.visits(np.c_[y / np.linalg.norm(y, axis=1, keepdims=True), np.zeros(len(y))])
            held = [np.unique(buckets[:, t], return_inverse=True) for t in range(tables)]
            for i in range(len(y)):
                near = np.zeros(len(x), bool)
                for t, (bucket, member) in enumerate(held):
                    near |= np.isin(bucket, visits[i, t])[member]
                near &= ids != query_ids[i]
                if near.sum() < k:
                    near = ids != query_ids[i]
                found = np.flatnonzero(near)
                score = x[found] @ y[i]
                best = best_of(np.zeros(len(found), int), ids[found], score, k) if len(found) <= 4 * k else None
                if best is None:
                    least = np.partition(score, len(score) - k)[len(score) - k]
                    top = np.flatnonzero(score >= least)
                    best = top[best_of(np.zeros(len(top), int), ids[found[top]], score[top], k)]
                parts.append((np.full(len(best), query_ids[i]), ids[found[best]], score[best]))
        query, vec, score = map(np.concatenate, zip(*parts))
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    found = (dealt(vectors, "row_tile", rows, "query_tile", columns).groupBy(*keys)
             .cogroup(dealt(queries, "query_tile", columns, "row_tile", rows).groupBy(*keys))
             .applyInArrow(search, FOUND))
    return ranked(found, k)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest embeddings of every twentieth one."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    return near_vectors(vectors, vectors.where(F.col("id") % 20 == 0), 20, Workspace(spark, name="nearest"))
