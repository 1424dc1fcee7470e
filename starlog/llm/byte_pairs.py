"""Byte-level BPE encoding and decoding with recursive queries.

Spark deals out the documents; each task splits its texts into words and
encodes the distinct ones in an in-process DuckDB.  There a word is a set of
token-position rows.  They join the merge table, and the leftmost pair of the
lowest rank is contracted in every word at once, until no pair merges.  An
ordered aggregation turns token rows back into bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.common import read_table

# The split pattern that the rank files are meant for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SLICE_BYTES = 4_000_000  # text held at once, unless one document is longer
KNOWN_WORDS = 400_000  # encoded words that a worker remembers
LONG_WORD = 128
CONTRACTED = 10_000  # words in one recursive query

CONTRACT_SQL = """
WITH RECURSIVE parts(step, word, pos, tok, next, merged) AS (
  SELECT 0, s.word, s.pos, s.tok, s.next, m.merged
  FROM start s LEFT JOIN merges m ON m.pair = s.tok::BIGINT << 32 | s.next
  UNION ALL
  SELECT n.step, n.word, n.pos, n.tok, n.next, CASE WHEN n.pair IS NULL THEN n.merged ELSE m.merged END
  FROM (
    SELECT step + 1 AS step, word, pos - (pos > spot)::INTEGER AS pos,
      CASE WHEN pos = spot THEN best ELSE tok END AS tok,
      CASE WHEN pos = spot THEN after WHEN pos = spot - 1 THEN best ELSE next END AS next,
      merged,
      CASE WHEN pos = spot THEN coalesce(best::BIGINT << 32 | after, -1)
           WHEN pos = spot - 1 THEN tok::BIGINT << 32 | best END AS pair
    FROM parts JOIN (
      SELECT l.word AS in_word, (leftmost & 4294967295)::INTEGER AS spot, (leftmost >> 32)::INTEGER AS best, f.next AS after
      FROM (SELECT word, min(merged::BIGINT << 32 | pos) AS leftmost FROM parts WHERE merged IS NOT NULL GROUP BY word) l
      JOIN parts f ON f.word = l.word AND f.pos = (leftmost & 4294967295) + 1
    ) ON word = in_word
    WHERE pos <> spot + 1
  ) n LEFT JOIN merges m ON m.pair = n.pair
), ended AS (SELECT word AS in_word, max(step) AS last FROM parts GROUP BY word)
SELECT word, pos, tok FROM parts JOIN ended ON word = in_word AND step = last
"""

DECODE_SQL = """
SELECT text, string_agg(bytes, '') AS bytes
FROM (SELECT text, bytes FROM tokens JOIN vocabulary USING (id) ORDER BY pos)
GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(PATTERN).findall
        self.first = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        pairs = [(left << 32 | right, rank) for token, rank in ranks.items() for i in range(1, len(token))
                 if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None]
        pair, merged = (np.array(x, np.int64) for x in zip(*pairs)) if pairs else np.empty((2, 0), np.int64)
        merges = pa.table({"pair": pair, "merged": merged.astype(np.int32)})
        # one character for each byte, so that SQL strings can hold any bytes
        vocabulary = pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": [t.decode("latin-1") for t in ranks]})
        self.tables = {"merges": merges, "vocabulary": vocabulary}

    def open(self) -> None:
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "200MB", "preserve_insertion_order": True})
        for name, rows in self.tables.items():
            self.sql.register("given", rows)
            self.sql.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.sql.unregister("given")

    def close(self) -> None:
        """Gives the database's memory back; known words stay."""
        self.sql.close()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, in order.

        A single space always opens a word, so texts are cut there first and
        the distinct stretches between spaces are split by the pattern once.
        Texts in which a space meets other white space are split as a whole.
        """
        cut = pc.split_pattern(pa.array(texts, pa.string()), " ")
        coded, bounds = cut.values.dictionary_encode(), cut.offsets.to_numpy()
        distinct, stretch, first = coded.dictionary.to_pylist(), coded.indices.to_numpy(), bounds[:-1]
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        spaced = np.fromiter((not s or s[0].isspace() for s in distinct), bool, len(distinct))
        inner = np.ones(len(stretch), bool)
        inner[first] = False
        whole = np.zeros(len(texts), bool)
        whole[text[inner & spaced[stretch]]] = True
        inner &= ~whole[text]
        used = np.flatnonzero(np.bincount(stretch[inner], minlength=len(distinct)))
        words = self.split("".join([" " + distinct[i] for i in used.tolist()]))
        opening = [self.split(t if w else distinct[s]) for t, w, s in zip(texts, whole.tolist(), stretch[first].tolist())]
        self._learn(set(words).union(*opening))

        # the ids of every distinct stretch and then of every opening, and where each of them starts
        octets = [self.known[w] for part in (words, *opening) for w in part]
        ids = np.frombuffer(b"".join(octets), "<u4")
        starts = [i for i, w in enumerate(words) if w[0] == " "]
        starts = np.r_[starts, len(words) + np.cumsum([0, *map(len, opening)])].astype(np.int64)
        place = np.cumsum([0, *map(len, octets)])[starts] // 4
        number = np.zeros(len(distinct), np.int64)
        number[used] = np.arange(len(used))
        piece = number[stretch]
        piece[first] = len(used) + np.arange(len(texts))
        inner[first] = True
        piece, text = piece[inner], text[inner]
        length = np.diff(place)[piece]
        end = np.cumsum(length)
        found = ids[np.repeat(place[piece] - end + length, length) + np.arange(end[-1])]
        return np.split(found, np.cumsum(np.bincount(text, length, len(texts)).astype(np.int64))[:-1])

    def _learn(self, words: set[str]) -> None:
        """Adds the ids of all words that are not known yet."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {w: self.known[w] for w in words if w in self.known}  # common words come back
        rest = []
        for word in new:
            octets = word.encode("utf-8", "replace")
            rank = self.ranks.get(octets)
            if rank is not None:
                self.known[word] = rank.to_bytes(4, "little")
            elif len(octets) > LONG_WORD:
                self.known[word] = self._long(octets)
            else:
                rest.append((word, octets))
        for at in range(0, len(rest), CONTRACTED):
            some = rest[at:at + CONTRACTED]
            self.known.update(zip((w for w, _ in some), self._contracted([o for _, o in some])))

    def _contracted(self, words: list[bytes]) -> Iterator[bytes]:
        length = np.fromiter(map(len, words), np.int32, len(words))
        token = self.first[np.frombuffer(b"".join(words), np.uint8)]
        end = np.cumsum(length)
        last = np.zeros(len(token), bool)
        last[end - 1] = True
        start = pa.table({
            "word": np.repeat(np.arange(len(words), dtype=np.int32), length),
            "pos": (np.arange(len(token)) - np.repeat(end - length, length)).astype(np.int32),
            "tok": token, "next": pa.array(np.r_[token[1:], np.int32(0)], pa.int32(), mask=last),
        })
        self.sql.register("start", start)
        found = self.sql.sql(CONTRACT_SQL).to_arrow_table()
        self.sql.unregister("start")
        word, pos, token = (found[name].to_numpy() for name in ("word", "pos", "tok"))
        flat = token[np.argsort(word.astype(np.int64) << 32 | pos)].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(word, minlength=len(words))) * 4).tolist()
        return (flat[a:b] for a, b in zip([0, *ends], ends))

    def _long(self, word: bytes) -> bytes:
        """The same contraction with a queue of pairs: rows of each step would fill the memory."""
        token: list[bytes | None] = [word[i:i + 1] for i in range(len(word))]
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        queue: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(word) and (rank := self.ranks.get(token[i] + token[after[i]])) is not None:
                heapq.heappush(queue, (rank, i, len(token[i]) + len(token[after[i]])))

        for i in range(len(word)):
            offer(i)
        while queue:
            rank, i, size = heapq.heappop(queue)
            right = after[i]
            if token[i] is None or right >= len(word) or len(token[i]) + len(token[right]) != size:
                continue
            token[i], token[right] = token[i] + token[right], None
            after[i] = after[right]
            if after[i] < len(word):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return np.array([self.ranks[t] for t in token if t is not None], "<u4").tobytes()

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of each text's ids."""
        length = [len(x) for x in ids]
        tokens = pa.table({
            "text": np.repeat(np.arange(len(ids), dtype=np.int32), length),
            "pos": np.arange(sum(length), dtype=np.int32), "id": np.concatenate([*ids, np.array([], "<u4")]).astype(np.int32),
        })
        self.sql.register("tokens", tokens)
        found = self.sql.sql(DECODE_SQL).to_arrow_table()
        self.sql.unregister("tokens")
        out = [b""] * len(ids)
        for text, octets in zip(found["text"].to_pylist(), found["bytes"]):
            out[text] = octets.as_py().encode("latin-1")
        return out


@lru_cache(maxsize=1)
def _codec(path: str) -> Codec:
    return Codec(read_ranks(path))


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """Runs of whole texts of bounded size."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size > SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_texts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", vocabulary: str | None = None) -> DataFrame:
    """(id, ids, decoded) of every row: the token ids of its whole text, and the bytes they stand for.

    Null texts count as empty and have no tokens.  Repeated rows and null ids
    are kept; other columns are not read.  ``vocabulary`` is a rank file that
    every executor can open, by default the one in the folder TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        codec.open()
        try:
            for batch in batches:
                at = 0
                for texts in _slices(batch.column(1)):
                    ids = codec.encode(texts)
                    length = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(length), pa.array(np.concatenate(ids).astype(np.int32)))
                    yield pa.record_batch([batch.column(0).slice(at, len(texts)), lists, pa.array(codec.decode(ids), pa.binary())],
                                          names=["id", "ids", "decoded"])
                    at += len(texts)
        finally:
            codec.close()  # Spark keeps the worker for other tasks

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
            .mapInArrow(run, f"id {kind}, ids array<int>, decoded binary"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.values.to_numpy().astype("<u4") if len(x) else np.array([], "<u4") for x in batch.column(1)]
            yield pa.record_batch([
                batch.column(0), pa.array([len(x) for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(x.as_py()).hexdigest() for x in batch.column(2)], pa.string()),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    encoded = encode_texts(read_table(spark, folder, "documents"))
    return encoded.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
