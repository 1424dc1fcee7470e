"""Connected components of a link table, by alternating stars.

Each round hangs every point's larger neighbours on its smallest one, then
does the same with the smaller ones, until all points of a component hang on
its smallest point.  The number of rounds grows with the logarithm of the
longest chain; no component is gathered in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.session import Workspace


TASK_LINKS = 500_000


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """(node, component) for every point of ``links`` (a, b); component is its smallest reachable point.

    Repeated links count once.  Links from a point to itself or with a null
    end are left out, as are points that have no other links.
    """
    edges = workspace.save(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links-0")
    tasks = edges.count() // TASK_LINKS + 1  # a few links need no more tasks than that
    save = lambda df, name: workspace.save(df.coalesce(tasks), name)
    hangs_on = lambda: edges.groupBy("a").agg(F.count("*").alias("count"), F.lit(0).alias("up")).select("a", "count", "up").union(
        edges.select("b", F.lit(0), F.lit(1)).distinct()).groupBy("a").agg(F.sum("count").alias("count"), F.sum("up").alias("up"))
    turn = 0
    # done when each point hangs on one other or holds others, but not both
    while not hangs_on().where("count > 1 or count > 0 and up > 0").isEmpty():
        turn += 1
        both = edges.union(edges.select("b", "a"))
        low = save(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), f"large-{turn}")
        edges = save(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")), f"far-{turn}")
        low = save(edges.groupBy("a").agg(F.min("b").alias("low")), f"small-{turn}")
        hung = edges.join(low, "a").select("b", "low").where("b != low")
        edges = save(hung.union(low).distinct().toDF("a", "b"), f"links-{turn}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
