"""Scoring texts with an n-gram model kept in Elias-Fano tries.

The model gives a word's probability after the word before it:

    p(word | before) = (count(before, word) + PRIOR * p(word)) / (count(before) + PRIOR)
    p(word) = (count(word) + 1) / (all + distinct + 1)

Every word counts as a word before.  Those that make up 1/65535 of all tokens
or more have a number of two bytes; their counts are the only table that every
task gets.  The others go by their hash.  Nobody needs to look up how often a
rare word comes before another: since a text's end also stands before its first
word, the words before are the text's own tokens, so the logarithm of
count(before) + PRIOR is taken off where the word itself is counted.

One shuffle deals all tokens to shards by their word.  A shard counts its
training tokens, builds a trie of them and scores all of its tokens with it.
A word's node points to the words seen before it; both levels are rising
sequences in memory-mapped arrays, with one quantised probability for each
entry.  Frequent words are dealt by both words, so that none fills a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.common import read_table
from starlog.llm.elias_fano import RisingSequence, mapped
from starlog.llm.languages import held_out
from starlog.session import Workspace

PRIOR = 1000.0
CONTEXTS = 65_535  # frequent words, at most; 0 stands for a word that goes by its hash
HASH_BYTES = 6  # kept of it, to tell the rare words before one word apart
SLICE_BYTES, SLICE_DOCS = 8_000_000, 60_000
SHARD_TOKENS = 6_000_000
STEP = 1 / 2048  # of the quantised log10 probabilities
END = xxhash.xxh64_intdigest(b" ")  # no word holds a space
FOUND = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
OF_TEXTS = "row long, size int, learn binary, ids array<long>, lengths array<long>"
DEALT = f"shard int, {OF_TEXTS}, words binary, counts binary, texts binary, before binary, rare binary"
SUMS = {"text": np.uint16, "n_known": np.uint32, "base_score": np.float64, "score": np.float32}
PARTIAL = f"{OF_TEXTS}, " + ", ".join(f"{name} binary" for name in SUMS)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all texts in a row, each text with an end; the texts' lengths; the hash of each word number."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = words.flatten()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    real = pc.not_equal(pc.binary_length(flat), 0)
    coded = flat.filter(real).dictionary_encode()
    length = np.bincount(text[real.to_numpy(zero_copy_only=False)], minlength=len(texts))
    hashes = np.array([xxhash.xxh64_intdigest(w.as_buffer()) for w in coded.dictionary] + [END], np.uint64)
    ends = np.cumsum(length + 1) - 1
    token = np.full(int(length.sum()) + len(texts), len(hashes) - 1, np.int64)
    inner = np.ones(len(token), bool)
    inner[ends] = False
    token[inner] = coded.indices.to_numpy()
    return token, length + 1, hashes


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of whole texts (last column) of bounded size; a longer text stands alone."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(size), 0
        while start < len(size):
            limit = (total[start - 1] if start else 0) + SLICE_BYTES
            end = min(max(start + 1, int(np.searchsorted(total, limit, "right"))), start + SLICE_DOCS)
            yield batch.slice(start, end - start)
            start = end


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _slices(batches):
        token, _, hashes = _tokens(part.column(0))
        count = np.bincount(token, minlength=len(hashes))
        yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(count)], names=["word", "count"])


class Trie:
    """Quantised logarithms, none above 0, of pairs (word, before), for words and befores numbered from 0.

    A pair is one number whose last ``bits`` bits are the word before.
    """

    def __init__(self, pairs: np.ndarray, log_p: np.ndarray, words: int, bits: int):
        self.bits = bits
        word = (pairs >> bits).astype(np.int64)
        self.pointers = RisingSequence(np.r_[0, np.cumsum(np.bincount(word, minlength=words))], len(pairs) + 1)
        # each word's entries rise from where the last word's ended, so the level as a whole rises
        self.entries = RisingSequence(pairs, words << bits)
        self.codes = mapped(np.clip(np.round(-log_p / STEP), 0, 65_535).astype(np.uint16))

    def log_p(self, pairs: np.ndarray) -> np.ndarray:
        """The stored value of each pair, or NaN."""
        word = pairs >> self.bits
        start, end = self.pointers[word].astype(np.int64), self.pointers[word + 1].astype(np.int64)
        at = np.full(len(pairs), -1)
        some = np.flatnonzero(start < end)
        place = self.entries.find(pairs[some])
        inside = place < end[some]
        some, place = some[inside], place[inside]
        equal = self.entries[place] == pairs[some].astype(np.uint64)
        at[some[equal]] = place[equal]
        return np.where(at >= 0, -STEP * self.codes[np.maximum(at, 0)].astype(float), np.nan) if len(self.codes) else np.full(len(pairs), np.nan)


def score_texts(docs: DataFrame, learn: Column, workspace: Workspace, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Model and baseline scores for each row of ``docs``; the model learns from the rows for which ``learn`` holds.

    Columns: doc_id, held_out (not learned from), n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (single words), score.  Texts
    are split at ASCII white space after lower-casing A-Z, and closed by an end
    token, so a null or empty text has one token.  Repeated rows and null ids
    stay apart.  If no row is learned from, all tokens are equally unlikely.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.col(f"`{text_col}`").cast("string").alias("text"))
    counts = workspace.save(
        rows.where("learn").select("text").mapInArrow(_count_words, "word long, count long")
        .groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    total, distinct = (x or 0 for x in counts.agg(F.sum("count"), F.count("*")).first())
    frequent = counts.where(F.col("count") >= max(1, total / CONTEXTS)).toPandas().sort_values("word", key=lambda w: w.to_numpy().view(np.uint64))
    known = frequent["word"].to_numpy(np.int64).view(np.uint64)
    often = np.r_[0, frequent["count"].to_numpy(np.int64)].astype(float)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, int(size / 5 / SHARD_TOKENS)) * 2

    def contexts(hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
        return np.where(known[at] == hashes, at + 1, 0) if len(known) else np.zeros(len(hashes), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in _slices(batches):
            token, length, hashes = _tokens(part.column(2))
            context = contexts(hashes)
            last = np.r_[len(hashes) - 1, token[:-1]]
            spread = np.where(context[token] > 0, hashes[last], np.uint64(0)) * np.uint64(0x9E3779B97F4A7C15)
            shard = (((hashes[token] + spread) >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard * len(hashes) + token, kind="stable")
            text = np.repeat(np.arange(len(length)), length)[order].astype(np.uint16)
            token, last, shard = token[order], last[order], shard[order]
            before = context[last].astype(np.uint16)
            cuts = np.searchsorted(shard, np.arange(shards + 1))
            learn = np.packbits(part.column(1).to_numpy(zero_copy_only=False)).tobytes()
            ids, lengths = part.column(0).to_pylist(), length
            for s in np.flatnonzero(np.diff(cuts)).tolist():
                a, b = cuts[s], cuts[s + 1]
                word, count = np.unique(token[a:b], return_counts=True)
                rare = hashes[last[a:b][before[a:b] == 0]].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
                packed = [hashes[word], count.astype(np.uint32), text[a:b], before[a:b], rare]
                yield pa.record_batch(
                    [pa.array([s], pa.int32()), pa.array([row], pa.int64()), pa.array([len(length)], pa.int32()), pa.array([learn], pa.binary()),
                     *(pa.array([x], pa.list_(pa.int64())) for x in (ids, lengths)), *(pa.array([x.tobytes()], pa.binary()) for x in packed)],
                    names=["shard", "row", "size", "learn", "ids", "lengths", "words", "counts", "texts", "before", "rare"])
                ids = lengths = None  # one shard brings them back
            row += len(length)

    def score(table: pa.Table) -> pa.Table:
        width = table["size"].to_numpy().astype(np.int64)
        first = np.cumsum(width) - width
        learned = np.concatenate([np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=n) for x, n in zip(table["learn"], width)]).astype(bool)
        column = lambda name, kind: [np.frombuffer(x.as_py(), kind) for x in table[name]]
        texts, before = column("texts", np.uint16), np.concatenate(column("before", np.uint16)).astype(np.int64)
        cut = np.concatenate(column("rare", np.uint8)).reshape(-1, HASH_BYTES)
        others, place = np.unique(np.pad(cut, ((0, 0), (0, 8 - HASH_BYTES))).view(np.uint64).ravel(), return_inverse=True)
        before[before == 0] = len(often) + place
        bits = int(len(often) + len(others)).bit_length()
        text = np.concatenate([t + f for t, f in zip(texts, first)]).astype(np.int64)
        hashes, place = np.unique(np.concatenate(column("words", np.uint64)), return_inverse=True)
        word = np.repeat(place, np.concatenate(column("counts", np.uint32)))
        context, training = contexts(hashes), learned[text]
        count = np.where(context > 0, often[context], np.bincount(word[training], minlength=len(hashes)))
        single = (count + 1) / (total + distinct + 1)
        # both parts of a probability over the same total, so that neither is above 1
        smoothed = lambda pair, n: np.log10((n + PRIOR * single[pair >> bits]) / (total + PRIOR))
        as_before = np.log10((count + PRIOR) / (total + PRIOR))
        pair, at = np.unique(word << bits | before, return_inverse=True)
        seen = np.bincount(at[training], minlength=len(pair))
        trie = Trie(pair[seen > 0], smoothed(pair, seen)[seen > 0], len(hashes), bits)
        log_p = trie.log_p(pair)
        log_p = np.where(np.isnan(log_p), smoothed(pair, 0), log_p)
        sums = [np.bincount(text, w, len(learned)) for w in (None, count[word] > 0, np.log10(single)[word], log_p[at] - as_before[word])]
        out = table.select(["row", "size", "learn", "ids", "lengths"])
        some = [np.flatnonzero(sums[0][f:f + n]) for f, n in zip(first, width)]  # texts with a token here
        for name, values in zip(SUMS, [np.concatenate([np.arange(n) for n in width]), *sums[1:]]):
            packed = [values[f + x] for f, x in zip(first, some)]
            out = out.append_column(name, pa.array([x.astype(SUMS[name]).tobytes() for x in packed], pa.binary()))
        return out

    def add(table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        total_of = {name: np.zeros(size) for name in SUMS}
        for part in table.to_batches():
            for i in range(len(part)):
                value = {name: np.frombuffer(part[name][i].as_py(), kind) for name, kind in SUMS.items()}
                for name in SUMS:
                    total_of[name][value["text"]] += value[name]
        ids, lengths = (table[name].combine_chunks().flatten() for name in ("ids", "lengths"))
        learned = np.unpackbits(np.frombuffer(table["learn"][0].as_py(), np.uint8), count=size).astype(bool)
        return pa.table({"row": table["row"][0].as_py() + np.arange(size), "doc_id": ids, "held_out": ~learned, "n_tokens": lengths,
                         "n_known": total_of["n_known"].astype(np.int64),
                         "base_score": total_of["base_score"], "score": total_of["score"]})

    sums = rows.mapInArrow(deal, DEALT).groupBy("shard").applyInArrow(score, PARTIAL).groupBy("row").applyInArrow(add, FOUND)
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability; a seventh of them is kept from training."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs, ~held_out(F.col("doc_id"), 7, 2), Workspace(spark, name="ngrams"))
