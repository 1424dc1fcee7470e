"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import numpy as np
import pytest

from starlog.llm.periodic_runs import collapsed, find_runs, periodic_runs


def plain_runs(words: list, min_words: int, min_periods: int) -> list[tuple]:
    found: dict[tuple, int] = {}
    for period in range(1, len(words) // min_periods + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(min_words, min_periods * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("min_periods", [2, 3, 4])
def test_runs_equal_a_plain_search(min_periods):
    draw = np.random.default_rng(min_periods)
    texts = [[b"abc"[i:i + 1] for i in draw.integers(0, letters, size)]
             for letters in (1, 2, 3) for size in (0, 1, 5, 6, 40, 90) for _ in range(8)]
    texts += [[b"w", b"x", b"y", b"z"] * n + [b"w"] * n for n in range(1, 9)]
    found = find_runs(texts, 6, min_periods)
    for i, words in enumerate(texts):
        assert [tuple(r) for r in found[found[:, 0] == i, 1:].tolist()] == plain_runs(words, 6, min_periods)


def test_collapsing_keeps_the_first_period():
    words = b"say ho hey ho hey ho hey ho hey now".split()
    runs = find_runs([words])
    assert runs.tolist() == [[0, 1, 8, 2]]
    assert collapsed(words, runs[:, 1:]) == b"say ho hey now"


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (4, "no " * 6, "x"), (4, "no " * 6, "x"), (None, "a\tb\n" * 4 + "a", "x"),
            (5, " ".join(f"word{i}" for i in range(50_000)), "x"), (6, "tick tock " * 30_000, "x"), (7, "é é é É é é é", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = {(r.id, i): ([tuple(x) for x in r.runs], r.collapsed) for i, r in enumerate(periodic_runs(docs.coalesce(1)).collect())}
    assert found[1, 0] == found[2, 1] == found[3, 2] == ([], "")
    assert found[4, 3] == found[4, 4] == ([(0, 6, 1)], "no")
    assert found[None, 5] == ([(0, 9, 2)], "a b")
    assert found[5, 6] == ([], rows[6][1])
    assert found[6, 7] == ([(0, 60_000, 2)], "tick tock")
    assert found[7, 8] == ([], rows[8][1])
    assert periodic_runs(docs.limit(0)).count() == 0
