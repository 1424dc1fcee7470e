"""Language identification by cross-parsing.

Each language has the suffix automaton of a sample of its labelled texts.  A
text is cut, from left to right, into the longest phrases that occur in that
sample.  The closer the language, the longer the phrases, so the language
that needs the fewest phrases, normalised by what naming a phrase of its
sample costs, wins.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.common import read_table

UNKNOWN = "und"
LANGUAGES = 1000  # more labels than that are an error
SAMPLE_CHARS = 60_000  # of whole labelled texts for each language, at most
SAMPLE_TEXTS = 256  # texts of each language that they are chosen from, or somewhat more
STRETCH = 16_384  # symbols parsed in one go; a longer text is several stretches
TOGETHER = 8_000_000  # characters parsed at once, unless one text is longer
OTHER, GAP, FIRST = 0, 1, 2


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every stretch of ``symbols``.

    Entry s maps each symbol that can follow state s to the state after it; 0 is the start.
    """
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = step[at][symbol]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(step)
                step.append(dict(step[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and step[at].get(symbol) == target:
                    step[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return step


class Transitions:
    """All transitions of an automaton in one table: rows lie shifted over each other so that no two entries meet.

    Its size follows the number of transitions, however many symbols there are.
    """

    def __init__(self, step: list[dict[int, int]], width: int):
        cells: list[int] = []
        self.base = np.zeros(len(step), np.int64)
        long_rows = sorted((s for s in range(len(step)) if len(step[s]) > 1), key=lambda s: -len(step[s]))
        for rows in (long_rows, [s for s in range(len(step)) if len(step[s]) == 1]):  # single entries fill the holes
            at = 0
            for state in rows:
                row, low = step[state], min(step[state])
                while any(at + symbol - low < len(cells) and cells[at + symbol - low] >= 0 for symbol in row):
                    at += 1
                cells.extend([-1] * (at + max(row) - low + 1 - len(cells)))
                for symbol, target in row.items():
                    cells[at + symbol - low] = state << 32 | target
                self.base[state] = at - low + width  # never negative
        self.cells = np.array([-1] * width + cells + [-1] * width, np.int64)
        self.first = np.zeros(width, np.int64)
        self.first[list(step[0])] = list(step[0].values())

    def after(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The state after each symbol, 0 where there is none."""
        cell = self.cells[self.base[state] + symbol]
        return np.where(cell >> 32 == state, cell & 0xFFFFFFFF, 0)


class Detector:
    """Names the language of texts, given sample texts for each language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.names = np.array([name for name, _ in samples] or [UNKNOWN], object)
        letters = sorted({c for _, text in samples for c in text.lower() if c.isalpha()})
        self.symbol = np.full(0x110000, GAP, np.uint16)
        for code in range(0x110000):
            if chr(code).isalpha():
                self.symbol[code] = OTHER
        for i, letter in enumerate(letters):
            for form in {letter, letter.upper(), letter.title()}:
                if len(form) == 1:
                    self.symbol[ord(form)] = FIRST + i
        self.width = FIRST + len(letters)
        known = [self.symbols(text) for _, text in samples]
        self.automata = [Transitions(suffix_automaton(k.tolist()), self.width) for k in known]
        self.cost = np.array([math.log2(len(k) + 2) for k in known])

    def symbols(self, text: str) -> np.ndarray:
        """Letters as symbols, with one gap for whatever stands between words."""
        found = self.symbol[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        gap = found == GAP
        return found[~gap | np.r_[True, ~gap[:-1]]] if len(found) else found

    def phrases(self, texts: list[str]) -> np.ndarray:
        """How many phrases each text needs in each language."""
        parts = [(i, s[at:at + STRETCH]) for i, text in enumerate(texts) for s in [self.symbols(text)] for at in range(0, len(s), STRETCH)]
        parts.sort(key=lambda part: -len(part[1]))  # so that those not yet at their end come first
        size = np.array([len(s) for _, s in parts], np.int64)
        flat = np.concatenate([np.empty(0, np.uint16), *(s for _, s in parts)])
        begin = np.cumsum(size) - size
        state = np.zeros((len(self.automata), len(parts)), np.int64)
        count = np.zeros_like(state)
        for at in range(int(size[0]) if len(size) else 0):
            going = int(np.searchsorted(-size, -at, "left"))
            symbol = flat[begin[:going] + at]
            for step, now, opened in zip(self.automata, state, count):
                after = step.after(now[:going], symbol)
                opened[:going] += (after == 0) | (now[:going] == 0)
                now[:going] = np.where(after == 0, step.first[symbol], after)
        text = np.array([i for i, _ in parts], np.int64)
        return np.stack([np.bincount(text, c, len(texts)) for c in count], axis=1) if len(count) else np.zeros((len(texts), 0))

    def detect(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language, and by what share the runner-up needs more than it."""
        need = self.phrases(texts) * self.cost
        order = np.argsort(need, axis=1, kind="stable")
        best = np.take_along_axis(need, order[:, :1], 1)[:, 0]
        second = np.take_along_axis(need, order[:, 1:2], 1)[:, 0] if need.shape[1] > 1 else np.full(len(texts), np.inf)
        return self.names[order[:, 0]], 1 - best / np.maximum(second, 1e-9)


@lru_cache(maxsize=1)
def _detector(samples: tuple[tuple[str, str], ...]) -> Detector:
    return Detector(samples)


def sample_languages(labelled: DataFrame, lang: Column, text: Column, key: Column,
                     chars: int = SAMPLE_CHARS, texts: int = SAMPLE_TEXTS) -> tuple[tuple[str, str], ...]:
    """A sample for each language: whole texts drawn by a hash, up to ``chars`` characters together.

    What is learned has this bound whatever the size of the table.  Longer
    texts, and rows without a label or letters, are not drawn.  Equal rows count once.
    """
    rows = labelled.select(lang.alias("lang"), text.alias("text"), F.xxhash64(key, text).alias("draw")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= chars))
    sizes = rows.groupBy("lang").count().limit(LANGUAGES + 1).collect()
    if len(sizes) > LANGUAGES:
        raise ValueError(f"the column of labels holds more than {LANGUAGES} languages")
    spark = labelled.sparkSession
    sizes = spark.createDataFrame(sizes, "lang string, count long")
    share = F.lit(float(texts)) / F.col("count") * 2.0 ** 63  # draws are even over the whole range of a long
    drawn = (rows.join(F.broadcast(sizes), "lang").where(F.abs(F.col("draw").cast("double")) <= share)
             .groupBy("lang", "draw").agg(F.max(F.length("text")).alias("size")))
    room: dict[str, int] = {}
    chosen = []
    for row in sorted(drawn.collect()):
        room[row.lang] = room.get(row.lang, chars) - row.size
        if room[row.lang] >= 0:
            chosen.append((row.lang, row.draw))
    picked = rows.join(F.broadcast(spark.createDataFrame(chosen, "lang string, draw long")), ["lang", "draw"]).distinct()
    found: dict[str, list] = {}
    for row in picked.collect():
        found.setdefault(row.lang, []).append((row.draw, row.text))
    return tuple((name, "\n".join(t for _, t in sorted(found[name]))) for name in sorted(found))


def language_of(samples: tuple[tuple[str, str], ...]) -> Callable[[Column], Column]:
    """A column function from a text to (lang, score); ``und`` and 0 if the text is null or has no letter.

    score is 0 for a tie, or near 1 if every other language needs far more phrases.
    """
    @F.pandas_udf("lang string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        detector, parts, held, size = _detector(samples), [], [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size > TOGETHER:
                parts.append(detector.detect(held))
                held, size = [], 0
        parts.append(detector.detect(held))
        lang, score = (np.concatenate(p) for p in zip(*parts))
        return pd.DataFrame({"lang": lang, "score": score})

    detect = detect.asNondeterministic()  # a filter on the result must not make Spark parse each text twice

    def column(text: Column) -> Column:
        lettered = text.isNotNull() & text.rlike(r"\p{L}")
        found = detect(F.when(lettered, text).otherwise(""))
        return F.when(lettered & F.lit(bool(samples)), found).otherwise(
            F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))

    return column


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from learning: by the remainder of its id's CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of them is kept from learning."""
    docs = read_table(spark, folder, "documents")
    out = held_out(F.col("doc_id"), 3, 1)
    samples = sample_languages(docs.where(~out), F.col("lang"), F.col("text"), F.col("doc_id"))
    return (docs.select("doc_id", out.alias("held_out"), language_of(samples)(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
