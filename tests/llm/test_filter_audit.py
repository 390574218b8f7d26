"""The filter audit against a plain loop over documents and orders."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pytest

from orderlake.llm.filter_audit import COUNTS, audit_filters, removal_steps

# Made-up texts: long enough or not, repetitive, shouting, with symbols, missing.
SOUND = " ".join(f"word{i}" for i in range(60))
TEXTS = [SOUND, SOUND, "few words", "same " * 80, SOUND.upper(), f"{SOUND} #", "FEW $", None, "", "\x0b \t", SOUND + " ok", SOUND]


def failures(doc_id, text, rows) -> set[str]:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    tests = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id is not None and any((t or "") == text and i is not None and i < doc_id for i, _, t in rows),
    }
    return {name for name, failed in tests.items() if failed}


def expected(rows, labels):
    found = {}
    failed = [(i, s or "", failures(i, t, rows)) for i, s, t in rows]
    for part in {s for _, s, _ in failed}:
        inside = [(i, f) for i, s, f in failed if s == part]
        for order in map("".join, permutations("ABCDE")):
            left = list(inside)
            for step, name in enumerate(order, 1):
                removed = [(i, f) for i, f in left if name in f]
                left = [d for d in left if d not in removed]
                found[part, order, step] = [
                    len(left),
                    len(removed),
                    sum(name in f for _, f in inside) - len(removed),
                    sum(f == {name} for _, f in inside),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in removed),
                    sum(labels.get(i, (0, 0))[1] == 1 for i, _ in removed),
                ]
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                total = sum(v[1] for (p, o, s), v in found.items() if p == part and o[s - 1] == name)
                found[part, order, step] = [*found[part, order, step][:6], total]
    return found


def test_equals_a_loop_over_documents_and_orders(spark):
    rows = [(i, ["web", "books", None][i % 3], text) for i, text in enumerate(TEXTS)] + [(None, "web", SOUND)]
    labels = {0: (1, 0), 1: (1, 1), 3: (0, 1), 4: (1, None), 7: (None, 1)}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, failed int")
    graded = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    found = audit_filters(docs, graded).collect()
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COUNTS] for r in found} == expected(rows, labels)
    assert len(found) == 3 * 120 * 5
    assert audit_filters(docs.limit(0), graded).count() == 0


def test_repeated_rows_of_one_id_do_not_repeat_each_other(spark):
    docs = spark.createDataFrame([(1, "a", SOUND)] * 3 + [(2, "a", SOUND)], "doc_id long, source string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = audit_filters(docs, labels).filter("filter_order = 'EABCD' AND step = 1").first()
    assert (first["removed"], first["kept"]) == (1, 3)


@pytest.mark.parametrize("filters", [1, 3, 4])
def test_removal_steps(filters):
    orders, steps = removal_steps(filters)
    for failed in range(1, 2**filters):
        for order, step in zip(orders.tolist(), steps[failed].tolist()):
            assert step == 1 + min(order.index(f) for f in range(filters) if failed >> f & 1)
    assert (np.diff(orders.sum(axis=1)) == 0).all()
