"""Repair of damaged conversations by weighted generalised LR parsing.

A legal conversation is an optional system turn and then pairs of a user and
an assistant turn:

    chat  -> nothing | pairs | system pairs
    pairs -> user assistant | pairs user assistant

An LR parser reads the turns.  Where a turn does not fit, it goes on with every
edit at once: delete the turn, give it the role that fits, or insert an empty
turn.  The stacks share what lies below their tops, and stacks with equal tops
are merged: only the one with the least (cost, edits) can win, so it stays.
As few tops are possible, a turn takes a bounded amount of work.

Conversations are read as a sorted stream.  What is held of one is a letter for
each turn's edit, never its texts: each stack carries a running SHA-256 of the
repaired turns, and ``repaired_turns`` applies the edits in a stream of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}  # roles that an edit can give
DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3  # costs; the last is for each truncated turn that stays
SETTLE = 512  # turns after which the edits so far are replaced by their rank among the stacks

# The parser's tables: where each state goes on a role's initial, how many symbols
# a finished pair takes off the stack, and the state after it.
SHIFT = {0: {"s": 3, "u": 4}, 2: {"u": 5}, 3: {"u": 4}, 4: {"a": 7}, 5: {"a": 8}, 6: {"u": 5}}
REDUCE = {7: 2, 8: 3}
AFTER_PAIRS = {0: 2, 3: 6}
COMPLETE = {0, 2, 6}


@lru_cache(maxsize=None)
def push(stack: tuple, initial: str) -> tuple | None:
    """The stack after a turn, None if no turn of this role can follow."""
    state = SHIFT[stack[0]].get(initial)
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = (AFTER_PAIRS[stack[0]], stack)
    return stack


class Head(NamedTuple):
    """A stack's top with its cheapest edits; heads compare by cost, then by the edits' letters."""
    cost: int
    rank: int  # of the settled edits among the stacks that are left
    edits: str  # since then
    stack: tuple
    settled: tuple | None
    digest: object
    line: str | None  # the last turn, not yet in the digest

    def then(self, cost: int, letter: str, stack: tuple, line: str | None) -> Head:
        return Head(self.cost + cost, self.rank, self.edits + letter, stack, self.settled, self.digest, line)


def _merge(heads: Iterable[Head]) -> dict[int, Head]:
    """The best head for each top, with its last turn in the digest."""
    best: dict[int, Head] = {}
    for head in heads:
        known = best.get(head.stack[0])
        if known is None or head[:3] < known[:3]:
            best[head.stack[0]] = head
    for top, head in best.items():
        if head.line is not None:
            digest = hashlib.sha256() if head.digest is None else head.digest.copy()
            digest.update((("" if head.digest is None else "\n") + head.line).encode("utf-8", "replace"))
            best[top] = head._replace(digest=digest, line=None)
    return best


def _inserted(heads: dict[int, Head]) -> dict[int, Head]:
    """The heads with those that empty turns lead to; more than a pair of them never pays."""
    for _ in range(2):
        more = [head.then(INSERT, "I", stack, f"{role}:") for head in heads.values()
                for initial, role in ROLES.items() if (stack := push(head.stack, initial))]
        heads = _merge([*heads.values(), *more])
    return heads


class Conversation:
    """Reads the turns of one conversation in order."""

    def __init__(self) -> None:
        self.heads = _inserted({0: Head(0, 0, "", (0, None), None, None, None)})
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.least = self.last = self.before = None

    def read(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last:
            self.least = turn if self.least is None else self.least
            self.last = turn
            self.numbers += 1
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        end = text.rstrip(SPACE)[-1:]
        blank, repeated = not end, repeated and bool(end)
        cut = not blank and not repeated and end not in ".!?"
        self.blank += blank
        self.duplicate += repeated
        self.truncated += cut
        after = []
        for head in self.heads.values():
            after.append(head.then(DELETE, "D", head.stack, None))
            if blank or repeated:
                continue
            if stack := push(head.stack, initial):
                after.append(head.then(UNFINISHED * cut, "K", stack, f"{role}:{text}"))
            for other, name in ROLES.items():
                if stack := push(head.stack, other):
                    after.append(head.then(REROLE + UNFINISHED * cut, "R", stack, f"{name}:{text}"))
        heads = _merge(after)
        self.turns += 1
        if self.turns % SETTLE == 0:
            # all edits end with this turn's, so none begins another and ranks order them for good
            order = {key: i for i, key in enumerate(sorted({head[1:3] for head in heads.values()}))}
            heads = {top: head._replace(rank=order[head[1:3]], edits="", settled=(head.settled, head.edits))
                     for top, head in heads.items()}
        self.heads = _inserted(heads)

    def result(self) -> dict:
        best = min((head for top, head in self.heads.items() if top in COMPLETE), key=lambda head: head[:3])
        pieces, settled = [best.edits], best.settled
        while settled:
            settled, piece = settled
            pieces.append(piece)
        return {
            "gaps": self.last - self.least + 1 - self.numbers if self.numbers else 0,
            "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated, "illegal": self.illegal,
            "cost": best.cost, "audit": "".join(reversed(pieces)),
            "repaired_sha256": (best.digest or hashlib.sha256()).hexdigest(),
        }


FOUND = pa.schema([("conv_id", pa.int64())] + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                  + [("audit", pa.string()), ("repaired_sha256", pa.string())])
ORDER = ["turn", "role", "text"]  # ascending, nulls first


def _read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, chat = None, None
    for batch in batches:
        done = []
        for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if chat is None or key != current:
                if chat is not None:
                    done.append({"conv_id": current, **chat.result()})
                current, chat = key, Conversation()
            chat.read(*row)
        yield pa.RecordBatch.from_pylist(done, schema=FOUND)
    if chat is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": current, **chat.result()}], schema=FOUND)


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conv_id of a table (conv_id, turn, role, text): its faults and cheapest repair.

    Turns are read by number, those without one first, and equal numbers by
    role and text.  Null roles and texts count as empty; rows without a conv_id
    form one conversation.  Other columns are not read.

    Each turn counts for its first fault: ``blank``, ``duplicate`` (role and
    text seen earlier) or ``truncated`` (no sentence end).  ``gaps`` are numbers
    that no turn has, ``illegal`` neighbours whose roles can't follow each other.
    ``audit`` holds the letters of the edits in order: Keep, Rerole, Delete,
    Insert; blank and duplicate turns are always deleted.  Of equal costs the
    first audit in ASCII order wins.  ``repaired_sha256`` is the digest of the
    repaired turns as lines ``role:text``.
    """
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = _turns(turns).withColumn("repeated", F.row_number().over(earlier) > 1)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return ordered.mapInArrow(_read_all, ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in FOUND))


def _apply_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits, at, place, stack = "", 0, 0, (0, None)
    current = None
    for batch in batches:
        out = []

        def put(role: str, text: str, letter: str) -> None:
            nonlocal stack, place
            stack = push(stack, role[:1])
            out.append((current, place, role, text, letter))
            place += 1

        def insert() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                put(next(name for initial, name in ROLES.items() if push(stack, initial)), "", "I")
                at += 1

        for key, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                current, edits, at, place, stack = key, audit, 0, 0, (0, None)
            else:
                letter, at = edits[at], at + 1
                if letter == "R":
                    role = next(name for initial, name in ROLES.items() if push(stack, initial))
                if letter != "D":
                    put(role, text, letter)
            insert()
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()])],
            names=["conv_id", "place", "role", "text", "edit"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations, a row for each turn: conv_id, place (from 0), role, text and the edit that put it there.

    ``repairs`` holds the conv_id and audit that ``repair_conversations`` returned for these turns.
    """
    none = lambda kind: F.lit(None).cast(kind)
    heads = repairs.select("conv_id", none("long").alias("turn"), none("string").alias("role"), none("string").alias("text"), "audit")
    rows = heads.unionByName(_turns(turns).withColumn("audit", none("string")))
    # a conversation's edits come first, then its turns
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        _apply_all, "conv_id long, place long, role string, text string, edit string")
