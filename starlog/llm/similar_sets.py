"""Near-duplicate documents by a similarity join of their shingle sets along chosen paths.

Each tree sends a document down a path of minwise tokens: of all tokens in its
set, the one that a random order puts first.  Two sets agree on a token with a
chance equal to their similarity, so near copies tend to stay together while
others part.  Branches with few documents are compared pair by pair by short
sketches; larger ones branch again, at times twice, so that a pair at the
threshold is expected to share at least one path at any depth.  Independent
trees make it as good as certain that such a pair meets.

What the sketches find likely makes clusters, and only there are the full sets
compared.  A large cluster is cut into blocks.  First a few of its members are
compared with all; whoever is then linked to most others needs no more
comparisons with them, so that only the rest are compared with all again.
Every pair of a cluster is thus either compared or known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.common import read_table
from starlog.llm.components import connected_components
from starlog.session import Workspace

SHINGLE_WORDS = 3
PERCENT = 85
TREES = 8  # a pair at the threshold misses all first branches with a chance of 0.15 ** 8
SKETCH = 128  # minwise tokens in a sketch, a byte of each
LIKELY = 90  # equal bytes; a pair at the threshold has 109, with a deviation of 4
BRANCH_DOCS = 1000  # a branch with more documents branches again
DEPTH = 8  # what is still together after so many tokens counts as one cluster
BLOCK = 256  # documents whose full sets are compared at once
MOST_LINKS = 1_000_000  # held by a task before they are reduced to a forest
TOKEN_BYTES = 6
CELLS = 4_000_000  # of a table of documents by tokens, held at once
ORDERS = np.random.default_rng(20).integers(0, 2 ** 63, TREES + SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)
WEIGHTS = np.random.default_rng(21).integers(0, 2 ** 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a whole text as sorted 64-bit hashes.

    A-Z count as lower case and words are parted by ASCII white space.  A text
    of fewer words has them all as its one shingle, and a text without words none.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    known: dict[bytes, int] = {}
    for part in parts:
        if part not in known:
            known[part] = xxhash.xxh64_intdigest(part)
    hashes = np.array([known[part] for part in parts], np.uint64)
    width = min(words, len(parts))
    if not width:
        return hashes
    shingles = np.full(len(parts) - width + 1, width, np.uint64)
    for i in range(width):
        shingles += hashes[i:len(hashes) - width + 1 + i] * WEIGHTS[i]
    shingles ^= shingles >> np.uint64(32)
    return np.unique(shingles * WEIGHTS[-1])


def packed(tokens: np.ndarray) -> bytes:
    """The lower six bytes of each token, enough to tell those of a cluster apart."""
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def unpacked(octets: bytes) -> np.ndarray:
    tokens = np.zeros((len(octets) // TOKEN_BYTES, 8), np.uint8)
    tokens[:, :TOKEN_BYTES] = np.frombuffer(octets, np.uint8).reshape(-1, TOKEN_BYTES)
    return tokens.view("<u8")[:, 0]


def minwise(tokens: np.ndarray) -> np.ndarray:
    """The first token of a set in each of the random orders."""
    least = np.full(len(ORDERS), 2 ** 64 - 1, np.uint64)
    for at in range(0, len(tokens), 2048):
        np.minimum(least, (tokens[at:at + 2048, None] * ORDERS).min(axis=0), out=least)
    return least


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few of the links (a, b) as connect the same points, each made to lead to a smallest point."""
    points, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = np.arange(len(points))
    a, b = ends[:len(a)], ends[len(a):]
    while len(a):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    child = np.flatnonzero(root != np.arange(len(points)))
    return points[child], points[root[child]]


class Links:
    """Links found in a task, cut down to a forest when they grow many."""

    def __init__(self) -> None:
        self.a, self.b, self.size = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.a.append(a)
        self.b.append(b)
        self.size += len(a)
        if self.size > MOST_LINKS:
            self.batch()

    def batch(self) -> pa.RecordBatch:
        a, b = spanning_forest(np.concatenate(self.a), np.concatenate(self.b))
        self.a, self.b, self.size = [a], [b], 0
        return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Whole groups of rows with equal first ``keys`` columns, several at a time; rows arrive sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(i).to_numpy() for i in range(keys)])
        last = int((key == key[:, -1:]).all(axis=0).argmax())
        if last or held and any(held[-1].column(i)[-1].as_py() != key[i, 0] for i in range(keys)):
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows (branch, doc, sketch) of one branch whose sketches are much alike."""
    links = Links()
    for rows in _groups(batches, 1):
        branch, doc = (rows.column(i).to_numpy() for i in range(2))
        sketch = np.frombuffer(b"".join(rows.column(2).to_pylist()), np.uint8).reshape(-1, SKETCH)
        at, step = np.arange(len(doc)), 1
        while len(at):
            at = at[at + step < len(doc)]
            at = at[branch[at + step] == branch[at]]
            for part in np.array_split(at, len(at) * SKETCH // CELLS + 1):
                alike = part[(sketch[part] == sketch[part + step]).sum(axis=1) >= LIKELY]
                links.add(doc[alike], doc[alike + step])
            step += 1
    yield links.batch()


def _similar(sets: list[np.ndarray], asks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking, other) of places in ``sets`` whose intersection is at least ``percent`` % of the union."""
    size = np.array([len(s) for s in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    shared = count[token] > 1
    token, owner = (np.cumsum(count > 1) - 1)[token[shared]], owner[shared]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    asking = np.flatnonzero(asks)
    common = np.zeros((len(asking), len(sets)), np.int64)
    width = max(1, CELLS // len(sets))
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, [low, low + width])
        table = np.zeros((len(sets), int(token[b - 1]) - low + 1), np.float32)
        table[owner[a:b], token[a:b] - low] = 1
        common += (table[asking] @ table.T).astype(np.int64)
    alike = 100 * common >= percent * (size[asking, None] + size - common)
    alike[np.arange(len(asking)), asking] = False
    x, y = np.nonzero(alike)
    return asking[x], y


def _true_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = Links()
        for rows in _groups(batches, 3):
            keys = np.stack([rows.column(i).to_numpy() for i in range(3)])
            doc, asks = rows.column(3).to_numpy(), rows.column(4).to_numpy()
            tokens = [unpacked(s) for s in rows.column(5).to_pylist()]
            cuts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b > a + 1:
                    x, y = _similar(tokens[a:b], asks[a:b], percent)
                    links.add(doc[a:b][x], doc[a:b][y])
        yield links.batch()

    return run


def likely_links(sketched: DataFrame, workspace: Workspace) -> DataFrame:
    """Links (a, b) that connect rows (doc, roots, sketch) which may be similar; each tree has one root a row."""
    rows, found = sketched.select(F.explode("roots").alias("branch"), "doc", "sketch"), []
    for depth in range(DEPTH + 1):
        # few branches are large, so sketches are shuffled once, to where they are compared
        sizes = workspace.save(rows.groupBy("branch").count().where(F.col("count") > BRANCH_DOCS).select("branch"), f"large-{depth}")
        small = rows.join(sizes, "branch", "left_anti")
        found.append(small.repartition("branch").sortWithinPartitions("branch").mapInArrow(_likely_links, "a long, b long"))
        if sizes.isEmpty():
            break
        large = rows.join(sizes, "branch", "left_semi")
        if depth < DEPTH:
            rows = workspace.save(large.select(F.explode(_children()).alias("branch"), "doc", "sketch"), f"rows-{depth}")
        else:
            first = large.groupBy("branch").agg(F.min("doc").alias("first"))
            found.append(large.join(first, "branch").select("first", "doc"))
    return reduce(DataFrame.union, found)


def _children() -> Column:
    """The branches below a row's: one by a minwise token that its branch draws, and now and then a second one."""
    draw = lambda n: F.pmod(F.xxhash64("branch", F.lit(n)), F.lit(10_000))
    child = lambda n: F.xxhash64("branch", F.lit(n), F.substring("sketch", (draw(n) % SKETCH + 1).cast("int"), F.lit(1)))
    # so many that one of them, on average, keeps a pair at the threshold together
    return F.when(draw(3) < 10_000 * (100 / PERCENT - 1), F.array(child(1), child(2))).otherwise(F.array(child(1)))


def _compared(members: DataFrame, percent: int, workspace: Workspace, name: str) -> DataFrame:
    """True links between the asking rows of each cluster and all its rows (cluster, doc, tokens, asks)."""
    blocks = lambda n: F.ceil(n / BLOCK)
    sizes = workspace.save(members.groupBy("cluster").agg(
        blocks(F.count_if("asks")).alias("asking"), blocks(F.count("*")).alias("all")).where("asking > 0"), name)
    own = lambda n: F.pmod(F.xxhash64("doc", F.lit(7)), n)
    cell = lambda i, j, asks: F.struct(i.cast("long").alias("i"), j.cast("long").alias("j"), F.lit(asks).alias("asks"))
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    ask = F.transform(upto("all"), lambda j: cell(own(F.col("asking")), j, True))
    answer = F.transform(upto("asking"), lambda i: cell(i, own(F.col("all")), False))
    # asking rows of one block meet each other anyway
    copies = F.when(~F.col("asks"), answer).when(F.col("asking") > 1, F.concat(ask, answer)).otherwise(ask)
    cells = members.join(sizes, "cluster").select("cluster", "doc", "tokens", F.explode(copies).alias("cell"))
    return (cells.select("cluster", "cell.i", "cell.j", "doc", "cell.asks", "tokens").repartition("cluster", "i", "j")
            .sortWithinPartitions("cluster", "i", "j").mapInArrow(_true_links(percent), "a long, b long"))


def true_links(clusters: DataFrame, sets: DataFrame, workspace: Workspace, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) that connect the same rows as all pairs of a cluster whose sets are similar.

    ``clusters`` holds (node, component) and ``sets`` (doc, tokens).
    """
    sizes = clusters.groupBy(F.col("component").alias("cluster")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = workspace.save(clusters.select(F.col("node").alias("doc"), F.col("component").alias("cluster")).join(sizes, "cluster").withColumn(
        "asks", F.pmod(F.xxhash64("doc"), "blocks") == 0), "placed")
    members = lambda rows: rows.select("doc", "cluster", "asks").join(sets, "doc")
    links = workspace.save(_compared(members(placed), percent, workspace, "sizes-first"), "links-first")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    parts = connected_components(links, workspace)
    held = workspace.save(large.join(parts, large.doc == parts.node, "left").select(
        "doc", "cluster", "asks", F.coalesce("component", "doc").alias("part")), "held")
    main = (held.groupBy("cluster", "part").count().groupBy("cluster").agg(F.max_by("part", F.struct("count", "part")).alias("main")))
    rest = held.join(main, "cluster").withColumn("asks", ~F.col("asks") & (F.col("part") != F.col("main")))
    return links.union(_compared(members(rest), percent, workspace, "sizes-rest"))


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, columns = batch.slice(at, 1000), [[], [], [], [], []]
                for text in part.column(1):
                    tokens = shingle_set(text.as_py(), words)
                    least = minwise(tokens)
                    roots = [xxhash.xxh64_intdigest(token.tobytes(), tree) for tree, token in enumerate(least[:TREES])]
                    for column, value in zip(columns, (len(tokens), xxhash.xxh3_128_digest(tokens.tobytes()), packed(tokens),
                                                       np.array(roots, np.uint64).view(np.int64), least[TREES:].astype(np.uint8).tobytes())):
                        column.append(value)
                kinds = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
                yield pa.record_batch([part.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                      names=["id", "n_shingles", "digest", "tokens", "roots", "sketch"])

    return run


def similar_documents(docs: DataFrame, workspace: Workspace, id_col: str = "doc_id", text_col: str = "text",
                      words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row for each row of ``docs``: id, n_shingles and component_id.

    Two rows are linked if the intersection of their shingle sets is at least
    ``percent`` % (85 or more) of the union.  ``component_id`` is the smallest
    id that is reachable over links, the row's own included.  Null texts and
    texts without words have no shingles and no links.  Rows that share an id
    stay separate rows; a null id never names a component that has another.
    Other columns are not read.
    """
    if percent < PERCENT:
        raise ValueError(f"the trees are planted for similarities of at least {PERCENT} %")
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    rows = workspace.save(texts.mapInArrow(
        _sketches(words), "id long, n_shingles long, digest binary, tokens binary, roots array<long>, sketch binary",
    ).withColumn("row", F.monotonically_increasing_id()), "sets")
    # exact copies take part once, as the first of them; their sketches are the same
    copies = workspace.save(rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("row").alias("doc"), F.min("id").alias("least"), F.any_value("roots").alias("roots"), F.any_value("sketch").alias("sketch")), "distinct")
    sketched = copies.select("doc", "roots", "sketch")
    likely = connected_components(likely_links(sketched, workspace), Workspace(workspace.spark, workspace.root, "likely"))
    clusters = workspace.save(likely, "clusters")
    links = true_links(clusters, rows.select(F.col("row").alias("doc"), "tokens"), workspace, percent)
    parts = workspace.save(connected_components(links, Workspace(workspace.spark, workspace.root, "true")), "parts")
    named = copies.join(parts, copies.doc == parts.node, "left").select("digest", "least", F.coalesce("component", "doc").alias("part"))
    named = workspace.save(named, "named")
    components = named.join(named.groupBy("part").agg(F.min("least").alias("component_id")), "part").select("digest", "component_id")
    linked = rows.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).join(components, "digest", "left")
    return linked.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set, the smallest doc_id of its near copies, and whether it is that one."""
    found = similar_documents(read_table(spark, folder, "documents"), Workspace(spark, name="similar-sets"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
