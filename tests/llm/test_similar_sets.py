"""The similarity join of shingle sets against all pairs of small made-up texts."""

from __future__ import annotations

import re

import numpy as np
import pytest

from starlog.llm import similar_sets
from starlog.llm.similar_sets import similar_documents, spanning_forest
from starlog.session import Workspace

SCHEMA = "doc_id int, text string, row string, tokens string, component_id string"


def shingles(text: str | None) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split("[\x20\x09-\x0d]+", lower) if w]
    return frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def expected(rows: list[tuple]) -> list[tuple]:
    sets, part = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and part[i] != part[j]:
                part = [part[j] if p == part[i] else p for p in part]
    least = {p: min((r[0] for r, q in zip(rows, part) if p == q and r[0] is not None), default=None) for p in part}
    return sorted(((r[0], len(s), least[p]) for r, s, p in zip(rows, sets, part)), key=str)


def made_up_texts() -> list[tuple]:
    """Chains and groups of edited copies, copies that share a passage only, and odd rows."""
    draw = np.random.default_rng(5)
    word = lambda: f"w{draw.integers(3000)}"
    rows, passage = [], [word() for _ in range(40)]
    for group, size in enumerate([60, 30, 12, 5, 2, 2, 1, 1, 1]):
        first = [word() for _ in range(120)]
        text = list(first)
        for _ in range(size):
            rows.append(" ".join(text))
            if group % 2:
                text = list(first)  # a star around the first text, otherwise a chain
            for at in draw.integers(0, 120, draw.integers(1, 5)):
                text[at] = word()
    rows += [" ".join(passage + [word() for _ in range(n)]) for n in (3, 4, 20, 60, 60)]
    rows += [rows[0]] * 20 + [None, "", " \n", "one", "One", "one two", "one two three", " ".join(word() for _ in range(30_000))]
    draw.shuffle(rows)
    ids = [*range(len(rows) - 2), 7, None]
    return [(i, None if t is None else str(t), "x", None, "y") for i, t in zip(ids, rows)]


@pytest.mark.parametrize("block,branch,depth", [(256, 1000, 8), (8, 10, 8), (8, 10, 1)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block, branch, depth):
    """With small blocks and branches, groups go through several blocks and trees through several levels."""
    monkeypatch.setattr(similar_sets, "BLOCK", block)
    monkeypatch.setattr(similar_sets, "BRANCH_DOCS", branch)
    monkeypatch.setattr(similar_sets, "DEPTH", depth)
    rows = made_up_texts()
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), Workspace(spark)).collect()
    assert sorted((tuple(r) for r in found), key=str) == expected(rows)


def test_empty_table_and_low_threshold(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert similar_documents(docs, Workspace(spark)).count() == 0
    with pytest.raises(ValueError):
        similar_documents(docs, Workspace(spark), percent=50)


def test_a_forest_connects_what_the_links_connect():
    draw = np.random.default_rng(6)
    for _ in range(50):
        a, b = draw.integers(0, 40, (2, 25))
        part = np.arange(40)
        for x, y in zip(a, b):
            part[part == max(part[x], part[y])] = min(part[x], part[y])
        child, root = spanning_forest(a, b)
        assert len(set(child)) == len(child)
        found = np.arange(40)
        found[child] = root
        assert (found == part).all()
