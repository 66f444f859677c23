import heapq
import random
from collections import defaultdict

import pytest

from ledgerloom.llm import turn_repair as T

SCHEMA = "conv_id long, turn long, role string, text string"
BEFORE = {"s": (" ",), "u": (" ", "s", "a"), "a": ("u",)}


def searched(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The cheapest edits, first in alphabetical order, by a search through all of them."""
    ways, done = [(0, "", 0, " ", ())], set()
    while True:
        cost, audit, at, state, kept = heapq.heappop(ways)
        if at == len(turns) and state in " a":
            return cost, audit, list(kept)
        if (at, state) in done:
            continue
        done.add((at, state))
        for to, role in (("u", "user"), ("a", "assistant")):
            if state in BEFORE[to]:
                heapq.heappush(ways, (cost + 5, audit + "I", at, to, (*kept, (role, ""))))
        if at < len(turns):
            heapq.heappush(ways, (cost + 2, audit + "D", at + 1, state, kept))
            role, text = turns[at]
            if text.strip(" \n") and turns[at] not in turns[:at]:
                extra = 0 if text.strip(" \n")[-1] in ".!?" else 5
                for to, name in (("s", None), ("u", "user"), ("a", "assistant")):
                    if state in BEFORE[to] and role[:1] == to:
                        heapq.heappush(ways, (cost + extra, audit + "K", at + 1, to, (*kept, turns[at])))
                    elif state in BEFORE[to] and name:
                        heapq.heappush(ways, (cost + extra + 1, audit + "R", at + 1, to, (*kept, (name, text))))


@pytest.mark.parametrize("piece", [T.PIECE, 7])
def test_repairs_equal_a_search_through_all_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(T, "PIECE", piece)
    # chat turns made up for this test, many of them broken
    draw = random.Random(8)
    conversations = {c: [(draw.choice(["system", "user", "assistant", "user", "assistant", "tool"]), draw.choice(["", " \n", "cut off", "Yes.", "No! "] + [f"{i}." for i in range(40)]))
                         for _ in range(draw.randrange(1, 30))] for c in range(120)}
    rows = [(c, n, *turn) for c, turns in conversations.items() for n, turn in enumerate(turns)]
    found, turns = T.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    repaired = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.position)):
        repaired[r.conv_id].append((r.role, r.text))
    assert {r.conv_id: (r.cost, r.audit, repaired[r.conv_id]) for r in found.collect()} == {c: searched(t) for c, t in conversations.items()}


def test_faults(spark):
    # made up: two numbers missing, a blank, a repeated and an unfinished turn, two users in a row
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "\t"), (1, 4, "assistant", "and so")]
    found, _ = T.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    row = found.first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (2, 1, 1, 1, 2)
    assert (row.cost, row.audit) == (8, "DDDD")


def test_odd_rows(spark):
    # made up: nulls in every column, extra columns with clashing names
    rows = [(1, None, None, "a."), (1, None, "user", None), (None, 0, "user", "lost")]
    found, turns = T.repair_conversations(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS row", "2 AS place", "3 AS sign"))
    assert [(r.conv_id, r.gaps, r.blank, r.cost, r.audit) for r in found.collect()] == [(1, 0, 1, 4, "DD")] and turns.count() == 0
    found, turns = T.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and turns.count() == 0
