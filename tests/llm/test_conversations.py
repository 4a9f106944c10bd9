"""Repair of damaged conversations, against a search through all repairs.

All turns are made up for the tests.
"""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from ridelake.llm import conversations
from ridelake.llm.conversations import (
    FAULTS,
    INITIALS,
    cheapest_edits,
    conversation_digests,
    repair_conversations,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string"


def all_repairs(turns, kept="", cost=0, audit="", added=0):
    """Cost and audit of every repair of ``(initial, fault)`` pairs, up to two added turns too."""
    if added < 2:
        for role in "ua":
            yield from all_repairs(turns, kept + role, cost + 5, audit + "I", added + 1)
    if not turns:
        body = kept[1:] if kept[:1] == "s" else kept
        if body == "ua" * (len(body) // 2) and (body or not kept):
            yield cost, audit
        return
    (initial, fault), rest = turns[0], turns[1:]
    yield from all_repairs(rest, kept, cost + 2, audit + "D", added)
    if fault not in ("blank", "duplicate"):
        more = cost + (5 if fault == "truncated" else 0)
        yield from all_repairs(rest, kept + initial, more, audit + "K", added)
        for role in "ua":
            yield from all_repairs(rest, kept + role, more + 1, audit + "R", added)


@pytest.mark.parametrize("seed", range(6))
def test_cheapest_edits_equal_a_full_search(seed, monkeypatch):
    monkeypatch.setattr(conversations, "_SPAN", 3 + 4 * seed)
    draw = random.Random(seed)
    faults = [*FAULTS, "none", "none"]
    cases = [
        [(draw.choice("suuasuua?"), draw.choice(faults)) for _ in range(draw.randint(1, 5))]
        for _ in range(60)
    ]
    symbols = [bytes(4 * FAULTS.index(f) + INITIALS.index(i) for i, f in turns) for turns in cases]
    costs, edits = cheapest_edits(symbols)
    for turns, cost, edit in zip(cases, costs, edits, strict=True):
        assert (cost, edit.replace("U", "R").replace("A", "R")) == min(all_repairs(turns))


def test_repairs_in_spark(spark):
    long = "A very long turn. " * 200_000
    rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "assistant", "Yes!"),
        (2, 0, "system", "Rules."),
        (2, 1, "user", "Hi."),
        (2, 2, "user", "So?"),
        (2, 2, "user", "So?"),
        (3, 0, "user", "cut off"),
        (3, 5, "assistant", "\t"),
        (4, None, None, None),
        (4, None, "user", long),
        (4, 7, "assistant", long),
        (None, 1, "user", "Who?"),
        (None, 2, "user", "Me."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    report, repaired = repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (0, 0, 1, 0, 2, 3, "KKRD"),
        3: (4, 1, 0, 1, 0, 4, "DD"),
        4: (0, 1, 0, 0, 1, 2, "DKK"),
        None: (0, 0, 0, 0, 1, 1, "KR"),
    }
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    lines = {
        1: "user:Hi.\nassistant:Yes!",
        2: "system:Rules.\nuser:Hi.\nassistant:So?",
        4: f"user:{long}\nassistant:{long}",
        None: "user:Who?\nassistant:Me.",
    }
    assert digests == {k: sha256(v.encode()).hexdigest() for k, v in lines.items()}
    report, repaired = repair_conversations(turns.limit(0))
    assert report.isEmpty() and repaired.isEmpty()
