"""Mixing sources to target weights by a proportionate fair schedule.

A source's documents form blocks of equal size.  With a share w of all slots,
its block j (from 0) is released at slot floor(j / w) and due by slot
ceil((j + 1) / w).  Each slot goes to the released block that is due first.
All blocks then keep to their times, so after any number of slots every source
is less than one block away from its target.

The schedule has a fixed number of slots whatever the size of the corpus; the
blocks grow with it instead.  So the schedule is made in one place and sent to
all tasks, while documents are numbered and placed where they are.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlog.llm.common import free_name, read_table
from starlog.session import Workspace

BLOCK_DOCS = 128  # at least
ROUNDS = 128  # of as many slots each
SLOTS = ROUNDS * ROUNDS
AFTER_ALL = 2 ** 40  # slots from here on are for sources without a weight
EVENNESS = 0.5  # default weights: a source's share of the documents to this power
BUCKETS = 4096  # parts of a source that are numbered apart


def earliest_due(shares: Column) -> Column:
    """The place in ``shares`` (which add up to 1) of the source that gets each slot, as arrays of slots."""
    state = "struct<taken:array<bigint>,slots:array<int>>"
    start = F.transform(shares, lambda _: F.lit(0).cast("bigint"))

    def due_first(taken: Column, slot: Column) -> Column:
        due = F.transform(taken, lambda j, i: F.when(
            F.floor(j / F.get(shares, i)) <= slot, F.struct(F.ceil((j + 1) / F.get(shares, i)).alias("due"), i.alias("source"))))
        return F.array_min(due)["source"]

    def one(state_: Column, slot: Column) -> Column:
        # a one-element transform names the source, so that it is found once
        return F.transform(F.array(due_first(state_["taken"], slot)), lambda source: F.struct(
            F.transform(state_["taken"], lambda j, i: F.when(i == source, j + 1).otherwise(j)).alias("taken"),
            F.concat(state_["slots"], F.array(source)).alias("slots")).cast(state))[0]

    def many(state_: Column, number: Column) -> Column:
        first = number * ROUNDS
        fresh = F.struct(state_["taken"].alias("taken"), F.array().cast("array<int>").alias("slots")).cast(state)
        ran = F.aggregate(F.sequence(first, first + (ROUNDS - 1)), fresh, one)
        return F.transform(F.array(ran), lambda r: F.struct(
            r["taken"].alias("taken"), F.concat(state_["rounds"], F.array(r["slots"])).alias("rounds")))[0]

    none = F.struct(start.alias("taken"), F.array().cast("array<array<int>>").alias("rounds"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), none, many)["rounds"]


def source_schedule(sizes: DataFrame, workspace: Workspace, weights: dict[str, float] | None = None,
                    block_docs: int = BLOCK_DOCS) -> tuple[DataFrame, DataFrame]:
    """The plan of each source of ``sizes`` (key, documents), and the slots of the blocks.

    The first table has key, weight (adding up to 1) and block_docs, the length
    of all blocks; the second key, block and slot, for ``SLOTS`` blocks.
    ``weights`` maps keys to positive target weights of any sum.  Sources that
    it does not name have no weight.
    """
    if weights is None:
        target = F.pow("documents", F.lit(EVENNESS))
    else:
        target = F.from_json(F.lit(_json(weights)), "map<string,double>")[F.col("key")]
    everyone = Window.partitionBy()  # one row for each source
    shares = sizes.withColumn("target", target).withColumn("weight", F.col("target") / F.sum("target").over(everyone))
    # long enough for the source that lasts longest; only a last block can then be due after all slots
    length = F.ceil(F.max(F.col("documents") / F.col("weight")).over(everyone) / SLOTS)
    plan = workspace.save(shares.select("key", "weight", F.greatest(length, F.lit(block_docs)).alias("block_docs")), "plan")
    sources = plan.where("weight IS NOT NULL").groupBy().agg(F.sort_array(F.collect_list(F.struct("key", "weight"))).alias("sources"))
    turns = sources.where(F.size("sources") > 0).select("sources", F.posexplode(F.flatten(earliest_due(F.col("sources.weight")))).alias("slot", "source"))
    numbered = F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1
    return plan, workspace.save(turns.select(F.get("sources", "source")["key"].alias("key"), numbered.alias("block"), "slot"), "slots")


def _json(weights: dict[str, float]) -> str:
    if any(not w > 0 for w in weights.values()):
        raise ValueError("target weights must be positive")
    return json.dumps(weights)


def mixed(docs: DataFrame, workspace: Workspace, weights: dict[str, float] | None = None,
          source_col: str = "source", key_col: str = "doc_id", block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` with a struct column ``mix`` (``mix_`` if taken): weight, block, slot and place.

    Sorted by slot and place, the documents come in the mixed order.  Every row
    is kept.  When a source runs out its slots stay empty, and the others go on
    at the same ratio; sources without a weight come after all others.  Null
    sources form a source of their own, named ''; any other source s is named
    '=s' in ``weights``.  Without weights, sources count by the square root of
    their size.  Documents are drawn into blocks by a hash of ``key_col``;
    repeated rows and null keys are numbered like all others.
    """
    key, draw, bucket, plan = (free_name(docs, name) for name in ("source_key", "draw", "bucket", "plan"))
    keyed = docs.withColumn(key, F.coalesce(F.concat(F.lit("="), F.col(f"`{source_col}`").cast("string")), F.lit("")))
    keyed = keyed.withColumn(draw, F.xxhash64(F.col(f"`{key_col}`"), F.col(key)))
    keyed = keyed.withColumn(bucket, F.floor(F.col(draw) / (2 ** 64 // BUCKETS)))
    # documents are numbered within a bucket of their source, after all buckets before it
    counts = workspace.save(keyed.groupBy(F.col(key).alias("key"), F.col(bucket).alias("bucket")).agg(F.count("*").alias("documents")), "buckets")
    source_plan, slots = source_schedule(counts.groupBy("key").agg(F.sum("documents").alias("documents")), workspace, weights, block_docs)
    before = F.sum("documents").over(Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("before", F.coalesce(before, F.lit(0))).join(source_plan, "key")
    offsets = workspace.save(offsets.select(F.col("key").alias(key), F.col("bucket").alias(bucket), F.struct("before", "weight", "block_docs").alias(plan)), "offsets")
    number = free_name(docs, "number")
    inside = F.row_number().over(Window.partitionBy(key, bucket).orderBy(draw)) - 1
    rows = keyed.withColumn(number, inside).join(offsets, [key, bucket])
    p = F.col(plan)
    at = p["before"] + F.col(number)
    rows = rows.withColumn(number, F.struct(F.floor(at / p["block_docs"]).alias("block"), (at % p["block_docs"]).alias("place")))
    block, slot = F.col(number)["block"], free_name(docs, "slot")
    # a row for each slot: a bounded broadcast
    named = F.broadcast(slots.select(F.col("key").alias(free_name(docs, "of")), F.col("block").alias(free_name(docs, "taken")), F.col("slot").alias(slot)))
    due = F.when(p["weight"].isNull(), F.lit(AFTER_ALL) + block).otherwise(F.lit(SLOTS) + F.ceil((block + 1) / p["weight"]))
    return rows.join(named, (F.col(key) == named[free_name(docs, "of")]) & (block == named[free_name(docs, "taken")]), "left").select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.struct(p["weight"].alias("weight"), block.alias("block"), F.coalesce(F.col(slot).cast("long"), due).alias("slot"),
                 F.col(number)["place"].alias("place")).alias(free_name(docs, "mix")))


def in_mixed_order(docs: DataFrame, workspace: Workspace, partitions: int, position: str | None = None, **options) -> DataFrame:
    """The same rows, dealt over partitions and sorted so that reading them in order gives the mix.

    Readers may take files in another order; sorting by the column that
    ``position`` names, if given, restores the mix.  A column of that name is replaced.
    """
    mix = free_name(docs, "mix")
    rows = mixed(docs, workspace, **options)
    order = [F.col(mix)["slot"], F.col(mix)["place"]]
    rows = rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    return (rows.withColumn(position, F.struct(*order)) if position else rows).drop(mix)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in a mix that evens out the sizes of the sources."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mixed(docs, Workspace(spark, name="mixing")).select("doc_id", "source", "mix.*")
