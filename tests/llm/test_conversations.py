"""Conversation repair against a trial of all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from melodata.llm import conversations
from melodata.llm.conversations import find_repairs, in_order, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, audit int"
EMPTY = hashlib.sha256(b"").hexdigest()


def _fault(turns, i):
    role, text = turns[i]
    ending = text.rstrip(" \t\n\x0b\f\r")
    if not ending:
        return "blank"
    if (role, text) in turns[:i]:
        return "duplicate"
    return None if ending[-1] in ".!?" else "truncated"


def _best(turns):
    """The cheapest edits of all, found by trying each edit of each turn with up to two insertions at each gap."""
    faults, best = [_fault(turns, i) for i in range(len(turns))], None
    choices = [["D"] if f in ("blank", "duplicate") else ["D", "Ku", "Ru", "Ra"] for f in faults]
    gaps = ["", "u", "a", "ua", "au"]
    for added in product(gaps, repeat=len(turns) + 1):
        for edits in product(*choices):
            cost, audit, lines = 0, "", []
            for i, edit in enumerate([*edits, ""]):
                for role in added[i]:
                    cost, audit = cost + 3, audit + "I"
                    lines.append(({"u": "user", "a": "assistant"}[role], ""))
                if edit:
                    audit += edit[0]
                    cost += {"D": 4, "K": 0, "R": 3}[edit[0]] + 3 * (faults[i] == "truncated" and edit != "D")
                    if edit != "D":
                        role = turns[i][0] if edit[0] == "K" else {"u": "user", "a": "assistant"}[edit[1]]
                        lines.append((role, turns[i][1]))
            initials = "".join(role[:1] or "-" for role, _ in lines)
            if re.fullmatch("(s?(ua)+)?", initials) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(f"{r}:{t}" for r, t in lines)
    return best


@pytest.mark.parametrize("block", [1, 2, 1000])
def test_short_conversations_against_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    rng, rows, want = random.Random(block), [], {}
    texts = ["Yes.", "No!\n", "cut off", " \t", "", "Why? ", "é."]
    for conv in range(60):
        turns = [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(texts)) for _ in range(rng.randrange(1, 4))]
        numbers = sorted(rng.sample(range(9), len(turns)))
        rows += [(conv, n, *t, "clash", 1) for n, t in zip(numbers, turns, strict=True)]
        faults = [_fault(turns, i) for i in range(len(turns))]
        pairs = [a[0][0] + b[0][0] for a, b in zip(turns, turns[1:])]
        cost, audit, text = _best(turns)
        want[conv] = (
            numbers[-1] - numbers[0] + 1 - len(numbers),
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs),
            cost,
            audit,
            hashlib.sha256(text.encode()).hexdigest(),
        )
    rng.shuffle(rows)
    assert {r[0]: tuple(r[1:]) for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def test_long_conversation_and_blocks_agree(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(1, n // 2, rng.choice(["user", "assistant"]), f"{n}{rng.choice(['.', '.', ''])}", "", 0) for n in range(1500)]
    found = []
    for block in (1000, 64):
        monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
        found.append([tuple(r) for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()])
    assert found[0] == found[1] and len(found[0]) == 1 and found[0][0][1] == 0

    ordered = in_order(spark.createDataFrame(rows, SCHEMA)).checkpoint()
    left = repaired_turns(ordered, find_repairs(ordered)).orderBy("place").collect()
    assert [r.role for r in left] == ["user", "assistant"] * (len(left) // 2)
    assert [r.place for r in left] == list(range(1, len(left) + 1))


def test_missing_values_repeated_rows_and_conversations_without_turns(spark):
    rows = [(5, None, "user", "Hi.", "", 0), (5, None, "user", "Hi.", "", 0), (5, 3, None, "So.", "", 0), (6, 1, "user", None, "", 0)]
    rows += [(None, 2, "user", "Hi.", "", 0), (None, 2, "assistant", "Yes.", "", 0)]
    ids = spark.createDataFrame([(5,), (5,), (7,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r[1:]) for r in repair_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    hi = hashlib.sha256(b"user:Hi.\nassistant:So.").hexdigest()
    assert got[5] == (0, 0, 1, 0, 2, 7, "KDR", hi)
    assert got[6] == (0, 1, 0, 0, 0, 4, "D", EMPTY)
    assert got[7] == (0, 0, 0, 0, 0, 0, "", EMPTY)
    # The same turn number twice: the assistant's line comes first by role.
    assert got[None][:6] == (0, 0, 0, 0, 0, 6)
    assert len(got) == 4
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
