"""Chat formatting with a minimum-cost repair of the roles.

A legal chat is an optional system turn, then user and assistant turns in
alternation, ending with the assistant.  Dynamic programming over these states
finds the cheapest edits that make a conversation legal: merging a turn into
the one before it, giving it another role, or inserting an empty turn.

Long conversations are cut into parts.  A part is summed up by its cheapest
cost between any two states; chaining these small tables tells each part its
first and last state, and then the parts are repaired and rendered apart.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlog.llm.common import read_table
from starlog.session import Workspace

ROLES = ["", "system", "user", "assistant"]  # '' is the state before the first turn
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, INSERT, RELABEL = 1, 2, 3  # what an edit costs
CLOSING = np.array([0, 2 * INSERT, INSERT, 0])  # empty turns up to the assistant's end
PART_TURNS = 256
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"


def _moves(state: int, role: int) -> list[tuple[int, int, tuple[int, ...]]]:
    """(cost, next state, turns opened) for each way to take a turn of ``role``; no turn is opened by a merge."""
    wrong = lambda new: 0 if new == role else RELABEL
    found = [(wrong(new), new, (new,)) for new in FOLLOWS[state]]
    found += [(INSERT + wrong(new), new, (empty, new)) for empty in FOLLOWS[state] for new in FOLLOWS[empty]]
    if state:
        found.append((MERGE + wrong(state), state, ()))
    return sorted(found)


MOVES = {(s, r): _moves(s, r) for s, r in itertools.product(range(4), range(-1, 4))}  # -1: an unknown role


def _cheapest(roles: list[int], first: int) -> tuple[np.ndarray, list[dict]]:
    """Costs of ending in each state, and how each state was reached at each turn."""
    cost, trace = np.full(4, np.inf), []
    cost[first] = 0
    for role in roles:
        after, how = np.full(4, np.inf), {}
        for state in range(4):
            for price, new, opened in MOVES[state, role]:
                if cost[state] + price < after[new]:
                    after[new] = cost[state] + price
                    how[new] = (state, opened)
        cost = after
        trace.append(how)
    return cost, trace


def _role(name: str | None) -> int:
    name = (name or "").strip().lower()
    return ROLES.index(name) if name in ROLES[1:] else -1


def part_costs(turns: pd.Series) -> pd.Series:
    """A part's cheapest cost from each of the four states to each of them."""
    return pd.Series([np.concatenate([_cheapest([_role(t["role"]) for t in part], s)[0] for s in range(4)])
                      for part in turns])


def part_states(parts: pd.Series) -> pd.Series:
    """The states at both ends of each part of a conversation, on its cheapest way."""
    out = []
    for conversation in parts:
        cost, back = np.array([0, np.inf, np.inf, np.inf]), []
        for part in conversation:
            way = cost[:, None] + np.array(part["costs"], float).reshape(4, 4)
            back.append(way.argmin(axis=0))
            cost = way.min(axis=0)
        last, states = int((cost + CLOSING).argmin()), []
        for part, before in zip(reversed(conversation), reversed(back)):
            states.append({"part": part["part"], "first": int(before[last]), "last": last, "ends": not states})
            last = int(before[last])
        out.append(states[::-1])
    return pd.Series(out)


def render(turns: list[dict], first: int, last: int, ends: bool) -> dict:
    """The text of a part and the number of edits of each kind."""
    _, trace = _cheapest([_role(t["role"]) for t in turns], first)
    steps, state = [], last
    for how in reversed(trace):
        state, opened = how[state]
        steps.append((state, opened))
    text, edits = [], {"merged": 0, "relabelled": 0, "inserted": 0}
    for turn, (state, opened) in zip(turns, reversed(steps)):
        for role in opened:
            text.append((CLOSE if state else "") + OPEN.format(ROLES[role]))
            state = role
        text.append(("" if opened else "\n") + (turn["text"] or "").replace("<|", "< |"))
        edits["merged"] += not opened
        edits["inserted"] += max(0, len(opened) - 1)
        edits["relabelled"] += state != _role(turn["role"])
    while ends and state not in (0, 3):
        state = FOLLOWS[state][0]
        text.append(CLOSE + OPEN.format(ROLES[state]))
        edits["inserted"] += 1
    return {"text": "".join(text) + (CLOSE if ends else ""), **edits}


def rendered(turns: pd.Series, first: pd.Series, last: pd.Series, ends: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([render(*row) for row in zip(turns, first, last, ends)],
                        columns=["text", "merged", "relabelled", "inserted"])


def _numbered(turns: DataFrame, workspace: Workspace) -> DataFrame:
    """(conv_id, role, text, place): each row's place in its conversation, from 0.

    All rows are sorted over the cluster, so a long conversation lies in several
    pieces.  Rows are numbered in each piece and moved on by the pieces before.
    """
    order = ["unnumbered", "turn", "role", "text", "row"]
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = turns.select("conv_id", F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text", F.monotonically_increasing_id().alias("row"))
    pieces = workspace.save(rows.repartitionByRange(partitions, "conv_id", *order).withColumn("piece", F.spark_partition_id()), "pieces")
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    # only the first conversation of a piece can have begun in an earlier one
    moved = (pieces.groupBy("conv_id", "piece").agg(F.count("*").alias("size")).withColumn("before", F.sum("size").over(earlier))
             .where("before > 0").select(F.col("conv_id").alias("conv"), F.col("piece").alias("of_piece"), "before"))
    inside = F.row_number().over(Window.partitionBy("conv_id", "piece").orderBy(*order))
    return (pieces.withColumn("inside", inside)
            .join(F.broadcast(moved), F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("piece") == F.col("of_piece")), "left")
            .select("conv_id", "role", "text", (F.coalesce("before", F.lit(0)) + F.col("inside") - 1).alias("place")))


def format_chats(turns: DataFrame, workspace: Workspace, part_turns: int = PART_TURNS) -> DataFrame:
    """Rendered chats of a table (conv_id, turn, role, text): one row for each part of a conversation.

    A part holds up to ``part_turns`` turns in a row; the texts of a
    conversation's parts, joined in order, are the whole chat.  Repeated rows
    are kept, as different chats can hold equal turns.  Turns of one number are ordered by role and
    text, and turns without a number come last.  Null texts are empty, null or
    unknown roles are relabelled, and rows without a conv_id form one
    conversation.  ``<|`` in a text becomes ``< |``, so that no text can open
    or close a turn.
    """
    costs = F.pandas_udf(part_costs, "array<double>")
    states_of = F.pandas_udf(part_states, "array<struct<part:long,first:int,last:int,ends:boolean>>")
    text_of = F.pandas_udf(rendered, "text string, merged long, relabelled long, inserted long")
    parts = workspace.save(
        _numbered(turns, workspace).groupBy("conv_id", F.floor(F.col("place") / part_turns).alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns")), "parts")
    chain = (parts.select("conv_id", "part", costs("turns").alias("costs")).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts")))
    states = workspace.save(
        chain.select(F.col("conv_id").alias("conv"), F.explode(states_of("parts")).alias("s")).select("conv", "s.*"),
        "states").withColumnRenamed("part", "of_part")
    return (parts.join(states, parts.conv_id.eqNullSafe(states.conv) & (F.col("part") == F.col("of_part")))
            .select("conv_id", "part", F.size("turns").alias("turns"),
                    text_of("turns", "first", "last", "ends").alias("r"))
            .select("conv_id", "part", "turns", "r.*"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation in chat markup, with its roles repaired."""
    return format_chats(read_table(spark, folder, "conversations"), Workspace(spark, name="chats"))
