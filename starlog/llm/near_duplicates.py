"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints within three bits of each other agree in at least five of their
eight bytes.  An inverted index lists fingerprints under the bytes they hold
at fixed positions.  A single byte would list 1/256 of all rows together, so
an entry is made of three byte positions; with the eight triples below, any
five equal bytes include at least one whole entry.  Fingerprints listed
together have their equal positional bytes tallied; pairs below five are
dropped, and the rest are verified bit by bit.

Lists of any length are cut into blocks that are compared pair by pair in
separate tasks, and each task returns the links of a spanning forest, not all
pairs.  So a large group of near copies neither gathers in one task nor
squares the number of rows, and no connection is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.common import free_name, read_table
from starlog.llm.components import connected_components
from starlog.session import Workspace

SHINGLE_WORDS = 3
MAX_BITS = 3
BYTES = 8
# All triples within either half: five positions put at least three in one half.
ENTRIES = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]
BLOCK = 256
MOST_LINKS = 1_000_000  # held by a task before they are reduced to a forest
SEED = 42
SLICE = 1 << 15  # shingles hashed at once


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a whole text.

    A-Z count as lower case and words are parted by ASCII white space.  A bit
    is set if more than half of the shingles' hashes set it.  Texts of fewer
    words have one shingle; texts without words have fingerprint zero.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    digest, shingles = xxhash.xxh64_intdigest, max(1, len(parts) - words + 1)
    bits = np.zeros(64, np.int64)
    for at in range(0, shingles, SLICE):
        some = parts[at:at + SLICE + words - 1]
        hashes = [digest(b" ".join(some[i:i + words]), SEED) for i in range(min(SLICE, shingles - at))]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > shingles, bitorder="little").view("<i8")[0])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same connected parts as the given ones, one for each point but the parts' smallest."""
    points, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(points))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, label[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    child = np.flatnonzero(label != np.arange(len(points)))
    return points[child], points[label[child]]


def _links(key: np.ndarray, side: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among rows that are sorted by key.

    Rows are compared if their sides differ, or both are on side 2: a block
    that meets itself.
    """
    found, held = [(np.array([], np.int64), np.array([], np.int64))], 0
    at, step = np.arange(len(key)), 1
    while len(at):
        at = at[at + step < len(key)]
        at = at[key[at + step] == key[at]]
        pair = at[(side[at] == 2) | (side[at] != side[at + step])]
        differing = (prints[pair] ^ prints[pair + step]).view(np.uint64)
        equal = np.sum((differing.view(np.uint8).reshape(-1, BYTES) == 0), axis=1)
        likely = equal >= BYTES - max_bits
        pair = pair[likely][np.bitwise_count(differing[likely]) <= max_bits]
        found.append((prints[pair], prints[pair + step]))
        held += len(pair)
        if held > MOST_LINKS:
            found = [_forest(*map(np.concatenate, zip(*found)))]
            held = len(found[0][0])
        step += 1
    return _forest(*map(np.concatenate, zip(*found)))


def _verified(max_bits: int):
    """Compares the rows (list, blocks, side, fingerprint) of each list; lists arrive in one piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not rows.shape[1]:
                continue
            last = int((rows[:2] == rows[:2, -1:]).all(axis=0).argmax())  # may go on in the next batch
            held = rows[:, last:]
            yield linked(rows[:, :last])
        yield linked(held)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        new = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        a, b = _links(np.cumsum(np.r_[False, new][:rows.shape[1]]), rows[2], np.ascontiguousarray(rows[3]), max_bits)
        return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def fingerprint_links(prints: DataFrame, workspace: Workspace, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` (3 at most) of each other."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the index finds differences of 0 to {MAX_BITS} bits, not {max_bits}")
    octet = lambda i: F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255))
    keys = [sum((octet(p) * 256 ** i for i, p in enumerate(entry)), F.lit(n << 24)) for n, entry in enumerate(ENTRIES)]
    lists = prints.select("fingerprint", F.explode(F.array(*keys)).alias("list"))
    long_lists = workspace.save(
        lists.groupBy("list").count().where(F.col("count") > BLOCK)
        .select("list", F.ceil(F.col("count") / BLOCK).alias("blocks")), "long-lists")
    own, other = F.col("own"), F.col("other")
    blocks = (lists.join(long_lists, "list", "left").fillna(1, ["blocks"])
              .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("list", (F.least(own, other) * F.col("blocks") + F.greatest(own, other)).alias("pair"),
                      F.when(own == other, 2).otherwise((own > other).cast("int")).cast("long").alias("side"),
                      "fingerprint"))
    return (blocks.repartition("list", "pair").sortWithinPartitions("list", "pair")
            .mapInArrow(_verified(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, workspace: Workspace, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each row of ``docs``: its id, fingerprint and component_id.

    ``component_id`` is the smallest id that is reachable over links between
    fingerprints, the row's own included.  Null texts count as empty, and all
    texts without words are linked.  Rows that share an id stay separate rows.
    Rows with a null id take part, and have a null component_id only if no row
    of their component has an id.  Other columns are not read.
    """
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([simhash(t.as_py(), words) for t in batch.column(1)], pa.int64())
            yield pa.record_batch([batch.column(0), prints], names=["id", "fingerprint"])

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    rows = workspace.save(texts.mapInArrow(fingerprints, "id long, fingerprint long"), "fingerprints")
    prints = workspace.save(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct")
    links = fingerprint_links(prints.select("fingerprint"), workspace, max_bits)
    parts = workspace.save(connected_components(links, workspace), "parts")
    named = prints.join(parts, prints.fingerprint == parts.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("part"))
    least = named.groupBy("part").agg(F.min("least").alias("component_id"))
    components = workspace.save(named.join(least, "part").select("fingerprint", "component_id"), "components")
    return rows.join(components, "fingerprint", "left").select("id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, workspace: Workspace, **options) -> DataFrame:
    """The documents without near duplicates: the first row of each component stays, with all its columns."""
    row = free_name(docs, "row_number")
    numbered = workspace.save(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    found = near_duplicates(numbered, workspace, id_col=row, **options)
    first = found.where("id = component_id").select(F.col("id").alias(row))
    return numbered.join(first, row, "left_semi").drop(row)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint as 16 hex digits and the smallest doc_id of its near copies."""
    found = near_duplicates(read_table(spark, folder, "documents"), Workspace(spark, name="near-duplicates"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
