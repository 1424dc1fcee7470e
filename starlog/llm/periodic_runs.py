"""Stretches of words that repeat with a fixed period, found with an enhanced suffix array.

A square is a stretch followed at once by its own copy.  It cannot be moved on
by a word exactly if its two halves, as suffixes of the text, agree for one
half and no further.  Such a pair is parted at one boundary of the suffix
array, whose LCP is the half's length: so at each boundary the suffixes of the
smaller side look up the suffix one half before and after them, and test by
its rank whether it lies on the other side.  Each square found is turned back
as far as the words allow, which gives the whole run; runs over the same
stretch are one, and keep the smallest period.

Many texts share one suffix array.  Each text has words of its own there, so
that no comparison leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
WORDS_TOGETHER = 200_000  # words in one suffix array, unless one text has more
PAIRS_TOGETHER = 2_000_000  # lookups made at once
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of the suffixes by their first 1, 2, 4, ... symbols; the last ranks are all different.

    The last symbol must occur once.  Suffixes that are alone in their rank
    are not sorted again.
    """
    order = np.argsort(symbols, kind="stable")
    at = np.arange(len(order))
    opens = np.r_[True, symbols[order[1:]] != symbols[order[:-1]]]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.maximum.accumulate(np.where(opens, at, 0))
    levels, length = [rank], 1
    open_ranks = order[~(opens & np.r_[opens[1:], True])]
    while len(open_ranks):
        first, second = rank[open_ranks], rank[open_ranks + length]
        order = np.argsort(first * len(rank) + second, kind="stable")
        open_ranks, first, second = open_ranks[order], first[order], second[order]
        at = np.arange(len(order))
        group = np.r_[True, first[1:] != first[:-1]]
        opens = group | np.r_[True, second[1:] != second[:-1]]
        rank = rank.copy()
        rank[open_ranks] = first + np.maximum.accumulate(np.where(opens, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        levels.append(rank)
        open_ranks = open_ranks[~(opens & np.r_[opens[1:], True])]
        length *= 2
    return levels


def common_prefixes(levels: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """How many symbols each suffix, in order, shares with the one before it (0 for the first)."""
    shared = np.zeros(len(suffixes), np.int64)
    near = 1 + np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    a, b, found = suffixes[near - 1], suffixes[near], np.zeros(len(near), np.int64)
    for k in reversed(range(len(levels) - 1)):
        found += (levels[k][a + found] == levels[k][b + found]).astype(np.int64) << k
    shared[near] = found
    return shared


def boundary_sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary of the suffix array, where its left side begins and its right side ends.

    A side reaches as far as all suffixes share the boundary's prefix; of equal
    boundaries in a row, the earlier one parts the later one's left side off.
    """
    begin, end = [0] * len(shared), [len(shared)] * len(shared)
    waiting: list[int] = []
    depths = shared.tolist()
    for at, depth in enumerate(depths):
        while waiting and depths[waiting[-1]] > depth:
            end[waiting.pop()] = at
        begin[at] = waiting[-1] if waiting else 0
        waiting.append(at)
    return np.array(begin), np.array(end)


def _squares(levels: list[np.ndarray], longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, half) of every square that cannot be moved on by a word; ``longest`` bounds the half for each place."""
    rank = levels[-1]
    suffixes = np.empty_like(rank)
    suffixes[rank] = np.arange(len(rank))
    shared = common_prefixes(levels, suffixes)
    begin, end = boundary_sides(shared)
    cut = np.flatnonzero((shared > 0) & (shared <= longest[suffixes]))
    left = cut - begin[cut] <= end[cut] - cut  # the smaller side
    low, high = np.where(left, begin[cut], cut), np.where(left, cut, end[cut])
    other_low, other_high = np.where(left, cut, begin[cut]), np.where(left, end[cut], cut)
    found = [np.empty((2, 0), np.int64)]
    lookups = np.cumsum(high - low)
    at = 0
    while at < len(cut):
        to = max(at + 1, int(np.searchsorted(lookups, (lookups[at - 1] if at else 0) + PAIRS_TOGETHER, "right")))
        size = (high - low)[at:to]
        own = np.repeat(np.arange(at, to), size)
        place = suffixes[np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size) + low[own]]
        half = shared[cut[own]]
        for start, copy in ((place, place + half), (place - half, place - half)):
            inside = (copy >= 0) & (copy < len(rank))
            there = rank[np.where(inside, copy, 0)]
            inside &= (there >= other_low[own]) & (there < other_high[own])
            found.append(np.stack([start[inside], half[inside]]))
        at = to
    return tuple(np.concatenate(found, axis=1))


def find_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, sorted: maximal stretches of at least
    ``min_words`` words and ``min_periods`` (2 or more) times their smallest period."""
    if min_periods < 2:
        raise ValueError("a run repeats its period at least twice")
    sizes = np.array([len(words) for words in texts], np.int64)
    number: dict[bytes, int] = {}
    symbols = np.fromiter((number.setdefault(w, len(number)) for words in texts for w in words), np.int64, int(sizes.sum()))
    # each text has symbols of its own, and ends with one that occurs nowhere else
    text = np.repeat(np.arange(len(texts)), sizes)
    keys = np.full(len(symbols) + len(texts), -1, np.int64)
    ends = np.cumsum(sizes + 1) - 1
    begins = ends - sizes
    words = np.arange(len(symbols)) + text
    keys[words] = symbols + text * len(number) + len(texts)
    keys[ends] = np.arange(len(texts))
    if not len(symbols):
        return np.empty((0, 4), np.int64)
    levels = suffix_ranks(keys)
    longest = np.zeros(len(keys), np.int64)
    longest[words] = np.repeat(sizes // min_periods, sizes)
    start, period = _squares(levels, longest)
    end = start + 2 * period
    for k in reversed(range(len(levels) - 1)):
        back = start - (1 << k)
        turned = (back >= 0) & (levels[k][np.maximum(back, 0)] == levels[k][np.maximum(back, 0) + period])
        start = np.where(turned, back, start)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    kept = first & (end - start >= np.maximum(min_words, min_periods * period))
    start, end, period = start[kept], end[kept], period[kept]
    text = np.searchsorted(ends, start)
    runs = np.stack([text, start - begins[text], end - start, period], axis=1)
    return runs[np.lexsort((period, runs[:, 1], text))]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without what any run (start, length, period) repeats after its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """id, runs (start, length and period in words, in this order) and the collapsed text of each row.

    Words are parted by ASCII white space and compared as they are.  A null
    text counts as empty: it has no runs and collapses to ''.  Repeated rows
    and rows with a null id stay separate rows.  Other columns are not read.
    A text is analysed whole, in memory that grows with its length.
    """
    def found(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = find_runs(texts, min_words, min_periods)
        cut = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
        of_text = [runs[a:b, 1:] for a, b in zip(cut[:-1], cut[1:])]
        listed = [[{"start": s, "length": n, "period": p} for s, n, p in r.tolist()] for r in of_text]
        return pa.record_batch(
            [pa.array(ids, pa.int64()), pa.array(listed, RUNS),
             pa.array([collapsed(w, r).decode("utf-8", "replace") for w, r in zip(texts, of_text)], pa.string())],
            names=["id", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                ids.append(key.as_py())
                texts.append((text.as_py() or "").encode("utf-8", "replace").split())
                size += len(texts[-1])
                if size >= WORDS_TOGETHER:
                    yield found(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield found(ids, texts)

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(run, "id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
