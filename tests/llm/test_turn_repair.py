"""Conversation repair against all possible edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from starlog.llm.turn_repair import Conversation, repair_conversations, repaired_turns

TURNS = "conv_id int, turn int, role string, text string, place string"


def cheapest(turns: list[tuple]) -> tuple:
    """(cost, audit, repaired) over every way to edit (role, text) turns."""
    ways = []
    for i, (role, text) in enumerate(turns):
        blank, end = not text.strip(" \t\n\r\x0b\x0c"), text.strip(" \t\n\r\x0b\x0c")[-1:]
        ways.append([(4, "D", [])])
        if not blank and (role, text) not in turns[:i]:
            more = 0 if end in ".!?" else 3
            ways[-1] += [(more, "K", [(role, text)]), (3 + more, "R", [("user", text)]), (3 + more, "R", [("assistant", text)])]
    gap = [(3 * len(g), "I" * len(g), [(r, "") for r in g]) for n in range(3) for g in itertools.product(("user", "assistant"), repeat=n)]
    steps = [gap]
    for way in ways:
        steps += [way, gap]
    best = None
    for choice in itertools.product(*steps):
        rows = [row for _, _, part in choice for row in part]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in rows)):
            found = (sum(c for c, _, _ in choice), "".join(a for _, a, _ in choice), "\n".join(f"{r}:{t}" for r, t in rows))
            best = found if best is None or found < best else best
    return best


def test_repair_is_the_cheapest_of_all():
    draw = random.Random(7)
    for n in [0, 1, 1, 1] + [2] * 40 + [3] * 40:
        turns = [(draw.choice(["system", "user", "assistant", "user", "assistant", "tool", " "]),
                  draw.choice(["Yes.", "No!", "Well", " \n", "Why? "])) for _ in range(n)]
        chat, seen = Conversation(), set()
        for i, turn in enumerate(turns):
            chat.read(i, *turn, turn in seen)
            seen.add(turn)
        cost, audit, repaired = cheapest(turns)
        found = chat.result()
        assert (found["cost"], found["audit"]) == (cost, audit), turns
        assert found["repaired_sha256"] == hashlib.sha256(repaired.encode()).hexdigest(), turns


def test_faults_and_odd_rows(spark):
    rows = [(1, 2, "user", "Hi.", ""), (1, 5, "assistant", "Hello", ""), (1, 5, "assistant", "Hello", ""), (1, None, None, None, ""),
            (2, 0, "user", "Hi.", None), (2, 1, "assistant", "Hi.", None), (None, 1, "user", "Ho?", ""), (None, 1, "user", "Ho?", "")]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert found[1][1:8] == (2, 1, 1, 1, 2, 11, "DKKD")
    assert found[2][1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[None][1:8] == (0, 0, 1, 0, 1, 7, "KDI")
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_edits_of_long_conversations_rebuild_the_repaired_turns(spark):
    draw = random.Random(8)
    text = lambda i: draw.choice([f"Turn {i}.", f"Turn {i}", "", "Again!"])
    rows = [(c, i, draw.choice(["user", "assistant", "other"] if c else ["other"]), text(i), "") for c in range(3) for i in range(3000)]
    turns = spark.createDataFrame(rows, TURNS)
    repairs = repair_conversations(turns)
    found = {r.conv_id: r for r in repairs.collect()}
    rebuilt: dict[int, list] = {}
    for r in repaired_turns(turns, repairs).sort("conv_id", "place").collect():
        rebuilt.setdefault(r.conv_id, []).append((r.role, r.text, r.edit))
    for conv, repaired in rebuilt.items():
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _, _ in repaired))
        assert "".join(edit for _, _, edit in repaired) == found[conv].audit.replace("D", "")
        lines = "\n".join(f"{role}:{text}" for role, text, _ in repaired)
        assert hashlib.sha256(lines.encode()).hexdigest() == found[conv].repaired_sha256
    assert len(rebuilt) == 3
