"""Repair of conversations against a search over all edits. All chat turns are made up."""

from __future__ import annotations

import random
from functools import cache
from hashlib import sha256

import pytest

from orderlake.llm import conversations
from orderlake.llm.conversations import audit_conversations, cheapest_edits, conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def searched(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cheapest edits of (initial, fault) turns, the first in the alphabet, by trying them all."""

    @cache
    def best(at: int, last: str, inserted: int) -> tuple[int, str]:
        options = [(0 if at == len(turns) and last in ("", "a") else 10**6, "")]
        following = "a" if last == "u" else "u"
        if inserted < 2:
            cost, edits = best(at, following, inserted + 1)
            options.append((2 + cost, "I" + edits))
        if at < len(turns):
            initial, fault = turns[at]
            cost, edits = best(at + 1, last, 0)
            options.append((3 + cost, "D" + edits))
            if fault in ("", "truncated"):
                extra = fault == "truncated"
                cost, edits = best(at + 1, following, 0)
                options.append((2 + extra + cost, "R" + edits))
                if initial == following or (initial == "s" and last == ""):
                    cost, edits = best(at + 1, initial, 0)
                    options.append((extra + cost, "K" + edits))
        return min(options)

    return best(0, "", 0)


def code(initial: str, fault: str) -> int:
    return 4 * conversations.FAULTS.index(fault) + conversations.INITIALS.index(initial)


@pytest.mark.parametrize("stretch", [1, 3, 32])
def test_edits_are_the_first_of_the_cheapest(monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    rng = random.Random(stretch)
    for _ in range(1500):
        turns = [(rng.choice(["s", "u", "u", "a", "a", ""]), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(12))]
        assert cheapest_edits(bytes(code(*t) for t in turns)) == searched(turns)


def test_a_long_conversation_takes_time_in_proportion():
    turns = bytes(code(initial, "truncated") for initial in ["u", "u", "a", "s"] * 10_000)
    cost, edits = cheapest_edits(turns)
    assert len(edits.replace("I", "")) == len(turns) and cost > len(turns)


def test_faults_counts_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 2, "user", "Hello?"),
        (1, 2, "user", "Hello?"),
        (1, 3, "user", "So\t"),
        (1, 5, "user", " \n"),
        (2, None, None, None),
        (3, 4, "assistant", "Yes!"),
        (None, 1, "user", "Who?"),
        (None, 2, "assistant", "Me."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], f"{SCHEMA}, audit string")
    audits = audit_conversations(table)
    assert {r["conv_id"]: tuple(r)[1:] for r in audits.collect()} == {
        1: (2, 1, 1, 1, 3, 9, "KKDRD"),
        2: (0, 1, 0, 0, 0, 3, "D"),
        3: (0, 0, 0, 0, 0, 2, "IK"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = repair_conversations(table, audits)
    found = [tuple(r) for r in repaired.orderBy("conv_id", "place").collect()]
    assert found == [
        (None, 0, 1, "user", "Who?"),
        (None, 1, 2, "assistant", "Me."),
        (1, 0, 0, "system", "Be kind."),
        (1, 1, 2, "user", "Hello?"),
        (1, 2, 3, "assistant", "So\t"),
        (3, 0, None, "user", ""),
        (3, 1, 4, "assistant", "Yes!"),
    ]
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    assert digests[3] == sha256(b"user:\nassistant:Yes!").hexdigest() and 2 not in digests


def test_repaired_conversations_need_no_repair(spark):
    rng = random.Random(1)
    words = ["Yes.", "No!", "Why?", "cut", " ", None, "Well. "]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), f"{t} {rng.choice(words)}") for c in range(300) for t in range(rng.randrange(1, 9))]
    rows += [(999, t, "user", f"{t}.") for t in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA)
    repaired = repair_conversations(table, audit_conversations(table))
    again = audit_conversations(repaired.filter("text <> ''").withColumn("turn", repaired["place"]).drop("place"))
    assert audit_conversations(repaired.withColumn("turn", repaired["place"])).filter("illegal > 0").count() == 0
    assert again.filter("blank + duplicate > 0").count() == 0
    empty = table.limit(0)
    assert audit_conversations(empty).count() == repair_conversations(empty, audit_conversations(empty)).count() == 0
