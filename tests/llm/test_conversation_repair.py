"""Conversation repair, held against a search through all rows of edits by cost."""

from __future__ import annotations

import heapq
import random

import pytest

from tickcast.llm import conversation_repair
from tickcast.llm.conversation_repair import AFTER, FINAL, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def plain_search(turns: tuple) -> tuple[int, str]:
    """The first sound row of edits by cost and letters."""
    ways, seen = [(0, "", 0, 0)], set()
    while True:
        cost, letters, at, state = heapq.heappop(ways)
        if at == len(turns) and state in FINAL:
            return cost, letters
        if (at, state) in seen:
            continue
        seen.add((at, state))
        filled = AFTER[state]["a" if state == 2 else "u"]
        heapq.heappush(ways, (cost + 2, letters + "I", at, filled))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(ways, (cost + 3, letters + "D", at + 1, state))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                heapq.heappush(ways, (cost + 2, letters + "R", at + 1, filled))
                if initial in AFTER[state]:
                    heapq.heappush(ways, (cost, letters + "K", at + 1, AFTER[state][initial]))


@pytest.mark.parametrize("stretch", [1, 3, 32])
def test_cheapest_edits(monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    for size in [*range(9)] * 60 + [200]:
        turns = tuple((rng.choice(["s", "u", "u", "a", "a", "x", ""]),
                       rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(size))
        assert cheapest_edits(turns) == plain_search(turns)


def test_repaired_turns(spark):
    """Made-up turns: faults of all kinds, nulls, equal numbers and repeated rows."""
    turns = [(1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (2, 0, "user", "Why?"), (2, 3, "user", "And how?"),
             (2, 4, "assistant", "So"), (2, 4, "assistant", "So"), (2, 5, "user", " \t"), (3, None, None, None),
             (None, 7, "assistant", "x."), (4, 2, "system", "Be brief."), (4, 2, "tool", "Ok.")]
    frame = spark.createDataFrame([(*t, "other") for t in turns], SCHEMA)
    found = {r.conv_id: r for r in repair_conversations(frame).collect()}
    text = {k: [f"{t.role}:{t.text}" for t in r.repaired] for k, r in found.items()}
    assert (found[1].cost, found[1].audit, text[1]) == (0, "KK", ["user:Hi.", "assistant:Hello!"])
    two = found[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (2, 1, 1, 1, 2)
    assert (two.cost, two.audit) == (9, "KIKKDD")
    assert text[2] == ["user:Why?", "assistant:", "user:And how?", "assistant:So"]
    assert (found[3].gaps, found[3].blank, found[3].audit, text[3]) == (0, 1, "D", [])
    assert (found[None].cost, text[None]) == (2, ["user:", "assistant:x."])
    assert (found[4].cost, text[4]) == (4, ["system:Be brief.", "user:", "assistant:Ok."])


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
