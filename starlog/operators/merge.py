"""Upserts of delivered rows into keyed tables, without a table format that
supports MERGE: the new table version is the old one unioned with the
delivery and reduced per key, written as a new folder.  Reduction rules are
order-free (greatest ts then rating; greatest delivery position), so a
re-applied or re-ordered delivery yields the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.operators.cleaning import latest_per_pair


def merge_latest_ratings(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Keep, per (user_id, movie_id), the greatest ts, then the greatest rating."""
    cols = ["user_id", "movie_id", "rating", "ts"]
    return latest_per_pair(current.select(*cols).unionByName(delivered.select(*cols)))


def upsert_catalog(catalog: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Apply parsed catalogue lines to a catalogue.

    For each delivered movie_id the line with the greatest (file_name,
    line_no) wins; undelivered catalogue rows stay unchanged (NULLs kept).
    The winner is found by an aggregate over a struct ordered by delivery
    position, so no key's lines are gathered in one task.
    """
    newest = parsed_lines.groupBy("movie_id").agg(
        F.max(F.struct("file_name", "line_no", "title", "genres")).alias("_w")
    ).select("movie_id", F.col("_w.title").alias("title"), F.col("_w.genres").alias("genres"))
    kept = catalog.select("movie_id", "title", "genres").join(newest.select("movie_id"), "movie_id", "left_anti")
    return kept.unionByName(newest)
