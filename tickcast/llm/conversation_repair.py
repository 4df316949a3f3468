"""Repair the structure of conversations by the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user's and the
assistant's turn. Turns are kept (free), given the user's or assistant's role (2),
deleted (3) or inserted with an empty text (2). Blank and repeated turns must go, and
a truncated turn that stays costs 1.

The edits form a lattice: a node is a number of turns read and a state of the
conversation, an arc is an edit. The auction algorithm finds the shortest way. A path
starts at the first node, and every node has a price, never above its distance to the
end. If the last node's price is below its cheapest arc and the price behind it, the
price rises and the path steps back; else the path goes on along that arc. At the end,
every arc of every cheapest way is tight: its cost is the difference of its nodes'
prices. Of these the walk takes, letter by letter, the least row of edits.

Long conversations are solved in stretches from their end, so the work grows with
their length alone. A conversation is repaired in one task, as its result is one row.

Turns are ordered by number, nulls first, then by role and text. Null texts are blank,
and turns with a null role are given one or go. Rows without a conversation id form
one conversation. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.common import map_batches

SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
#: Per state, the state after each role's initial. The first and the last may end a conversation.
AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
FINAL = (0, 3)
#: The role that an inserted or changed turn gets in each state.
MISSING = ("user", "user", "assistant", "user")
LEGAL_PAIRS = {"su", "ua", "au"}
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns solved at once.
STRETCH = 32

REPAIRED = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
            "cost bigint, audit string, repaired array<struct<role:string,text:string>>")


def edits(turn: tuple[str, str] | None, at: int, state: int) -> list[tuple[str, int, tuple[int, int]]]:
    """The arcs from a node: letter, cost and next node, by letter."""
    filled = AFTER[state][MISSING[state][0]]
    arcs = [("I", INSERT, (at, filled))]
    if turn is not None:
        initial, fault = turn
        arcs.insert(0, ("D", DELETE, (at + 1, state)))
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault == "truncated" else 0
            if initial in AFTER[state]:
                arcs.append(("K", extra, (at + 1, AFTER[state][initial])))
            arcs.append(("R", RELABEL + extra, (at + 1, filled)))
    return arcs


def settle(arcs: dict, prices: dict, start: tuple[int, int], stop: int) -> None:
    """Raise the prices until the one of ``start`` is its distance to the end.

    Prices of nodes that have read ``stop`` turns are distances already, and the others
    start at the least of these, so they never have far to rise.
    """
    path = [start]
    while True:
        node = path[-1]
        best, following = min((cost + prices[after], after) for _, cost, after in arcs[node])
        if prices[node] < best:
            prices[node] = best
            if len(path) > 1:
                path.pop()
        elif following[0] == stop:
            return
        else:
            path.append(following)


def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of turns ``(initial, fault)``."""
    count = len(turns)
    end = (count + 1, 0)
    nodes = [(at, state) for at in range(count + 1) for state in range(len(AFTER))]
    arcs = {(at, state): edits(turns[at] if at < count else None, at, state) for at, state in nodes}
    for state in FINAL:
        arcs[count, state].insert(0, ("", 0, end))
    prices = dict.fromkeys([*nodes, end], 0)
    stop = count + 1
    while stop > 0:
        first = max(0, stop - STRETCH)
        nearest = min(prices.get((stop, state), 0) for state in range(len(AFTER)))
        prices.update(((at, state), nearest) for at in range(first, stop) for state in range(len(AFTER)))
        for state in range(len(AFTER)):
            settle(arcs, prices, (first, state), stop)
        stop = first
    return prices[0, 0], least_tight_way(arcs, prices, end)


def least_tight_way(arcs: dict, prices: dict, end: tuple[int, int]) -> str:
    """The letters of the first way to the end along tight arcs, arcs being sorted by letter."""
    def tight(node):
        return iter([(letter, after) for letter, cost, after in arcs[node] if prices[node] == cost + prices[after]])

    way, seen = [("", tight((0, 0)))], {(0, 0)}
    while True:
        letter, node = next(way[-1][1], (None, None))
        if node == end:
            return "".join(letter for letter, _ in way)
        if node is None:
            way.pop()
        elif node not in seen:
            seen.add(node)
            way.append((letter, tight(node)))


remembered_edits = lru_cache(maxsize=50_000)(cheapest_edits)


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn ``(role, text)``, or an empty string."""
    faults, seen = [], set()
    for turn in turns:
        content = turn[1].strip(SPACES)
        faults.append("blank" if not content else "duplicate" if turn in seen
                      else "truncated" if not content.endswith(SENTENCE_ENDS) else "")
        seen.add(turn)
    return faults


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits."""
    repaired, state, ahead = [], 0, iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(ahead)
        if letter != "D":
            role = role if letter == "K" else MISSING[state]
            repaired.append((role, text))
            state = AFTER[state][role[0]]
    return repaired


def repair(turns: list[tuple[str, str]]) -> dict:
    """Faults, edits and repaired turns of one conversation."""
    faults = find_faults(turns)
    initials = [role[:1] for role, _ in turns]
    solve = remembered_edits if len(turns) <= STRETCH else cheapest_edits
    cost, audit = solve(tuple(zip(initials, faults)))
    pairs = zip(initials, initials[1:])
    return {"blank": faults.count("blank"), "duplicate": faults.count("duplicate"),
            "truncated": faults.count("truncated"), "illegal": sum(a + b not in LEGAL_PAIRS for a, b in pairs),
            "cost": cost, "audit": audit,
            "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, the cheapest edits and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out. ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may
    not follow each other, and ``audit`` has a letter per edit: K kept, R given a role,
    D deleted, I inserted.
    """
    turn = F.col("turn").cast("long")
    conversations = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1, F.lit(0)).alias("span"), F.collect_set(turn).alias("numbers"),
        F.sort_array(F.collect_list(F.struct(turn.alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                                             F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    conversations = conversations.select("conv_id", (F.col("span") - F.size("numbers")).alias("gaps"),
                                         F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def repaired(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, gaps = batch["conv_id"], batch["gaps"]
        rows = [repair(list(zip(roles.as_py(), texts.as_py())))
                for roles, texts in zip(batch["roles"], batch["texts"])]
        found = pa.Table.from_pylist(rows, RESULTS)
        yield from found.add_column(0, "gaps", gaps).add_column(0, "conv_id", ids).to_batches()

    return map_batches(conversations, repaired, REPAIRED)


RESULTS = pa.schema([*[(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")],
                     ("audit", pa.string()),
                     ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
