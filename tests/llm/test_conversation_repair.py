"""Repairs against all edits of short conversations, and long ones against the same search in one block."""

import itertools
import random
import re

import pytest

from clickshield.llm import conversation_repair as repair

LEGAL = re.compile("(s?(ua)+)?")
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def plain_repair(rows, most_inserts=4):
    """The best of all ways to edit the rows with a few insertions."""
    best = None
    for own in itertools.product("KRD", repeat=len(rows)):
        if any(edit != "D" and row[-1] in "bd" for edit, row in zip(own, rows)):
            continue
        for inserts in range(most_inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(rows) + 1), inserts):
                edits = [[] for _ in range(len(rows) + 1)]
                for place in places:
                    edits[place].append("I")
                for at, edit in enumerate(own):
                    edits[at].append((edit, rows[at]))
                audit, roles, cost = "", [""], 0
                for edit in itertools.chain(*edits):
                    kind, row = edit if isinstance(edit, tuple) else (edit, None)
                    audit, cost = audit + kind, cost + COSTS[kind] + (3 if row and row[-1] == "t" and kind != "D" else 0)
                    if kind != "D":
                        roles = [r + x for r in roles for x in (row[:-1] if kind == "K" else "ua")]
                if any(LEGAL.fullmatch(r) for r in roles):
                    best = min(best or (cost, audit), (cost, audit))
    return best


def test_cheapest_edits_are_the_best_of_all(monkeypatch):
    draw = random.Random(3)
    for _ in range(60):
        rows = [draw.choice("suaux") + draw.choice("---bdt") for _ in range(draw.randrange(5))]
        expected = plain_repair(rows)
        for block in (1, 2, 256):
            monkeypatch.setattr(repair, "BLOCK", block)
            assert repair.cheapest_edits(rows) == expected, rows


def test_blocks_of_long_conversations(monkeypatch):
    draw = random.Random(4)
    rows = [draw.choice("suaua") + draw.choice("-----bdt") for _ in range(700)]
    found = repair.cheapest_edits(rows)
    monkeypatch.setattr(repair, "BLOCK", 1000)
    assert repair.cheapest_edits(rows) == found


@pytest.mark.parametrize("empty", [False, True])
def test_repaired_turns(spark, empty):
    # Made-up conversations with every fault, repeated and null turns, null roles and texts, and a null id.
    made = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Ho"), (1, 6, "assistant", " \t"),
            (2, None, "assistant", "Yes."), (2, 3, None, None), (None, 1, "user", "Who?"), (3, 1, "", "?"), (3, 1, "", "?")]
    rows = spark.createDataFrame([(*m, 7) for m in made], "conv_id long, turn long, role string, text string, cost int")
    report, repaired = repair.repair_conversations(rows.limit(0) if empty else rows)
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == ({} if empty else {
        1: (2, 1, 1, 1, 2, 11, "KKDKD"), 2: (0, 1, 0, 0, 1, 7, "IKD"), None: (0, 0, 0, 0, 0, 3, "KI"), 3: (0, 0, 1, 0, 1, 8, "DD")})
    assert sorted((r.conv_id or 0, r.position, r.role, r.text, r.edit) for r in repaired.collect()) == ([] if empty else [
        (0, 1, "user", "Who?", "K"), (0, 2, "assistant", "", "I"), (1, 1, "system", "Be kind.", "K"), (1, 2, "user", "Hi.", "K"),
        (1, 3, "assistant", "Ho", "K"), (2, 1, "user", "", "I"), (2, 2, "assistant", "Yes.", "K")])
