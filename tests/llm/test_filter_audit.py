"""The filters' overlaps, against applying them one by one in every order to made-up documents."""

from __future__ import annotations

import random
from itertools import permutations

from landfall.llm.filter_audit import audit_filters, with_failures


def expected(rows, filters):
    out = {}
    for part in {r["part"] for r in rows}:
        docs, total = [r for r in rows if r["part"] == part], dict.fromkeys(filters, 0)
        found = []
        for order in permutations(filters):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[f]]
                left = [r for r in left if not r[f]]
                total[f] += len(gone)
                redundant = sum(bool(r[f]) for r in docs) - len(gone)
                alone = sum(bool(r[f]) and not any(r[g] for g in filters if g != f) for r in docs)
                found.append((order, step, len(left), len(gone), redundant, alone, sum(bool(r["good"]) for r in gone)))
        for order, step, *numbers in found:
            out[part, "".join(order), step] = (*numbers, total[order[step - 1]])
    return out


def test_matches_every_order_applied_to_the_documents(spark):
    rng = random.Random(3)
    flag = lambda: rng.choice([True, False, False, None])
    rows = [
        {"part": rng.choice(["web", "web", "books", "", None]), **{f: flag() for f in "ABCD"}, "good": flag(), "step": 5}
        for _ in range(300)
    ]
    kinds = ", ".join(f"{f} boolean" for f in "ABCD")
    table = spark.createDataFrame(rows, f"part string, {kinds}, good boolean, step int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(table, "ABCD", ["good"]).collect()}
    assert got == expected(rows, "ABCD")
    assert audit_filters(table.limit(0), "ABCD").collect() == []


def test_failures_of_odd_texts(spark):
    many = " ".join(f"w{i}" for i in range(60))
    rows = [
        (1, "a", None), (2, "a", ""), (3, None, many), (3, None, many), (4, "b", many), (None, "b", many),
        (5, "a", many + " " + many), (6, "a", "ÀÉ " * 50), (7, "a", "A" + "é" * 19), (8, "a", "A" + "é" * 18),
        (9, "a", many + "$"), (10, "a", "same " * 500_000), (11, "a", many + "\u00a0" + many),
        (12, "a", many + " " + many),
    ]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, part int")
    got = {}
    for r in with_failures(table).collect():
        got.setdefault(r["doc_id"], []).append((r["part"], "".join(f for f in "ABCDE" if r[f])))
    assert got == {
        1: [("a", "A")], 2: [("a", "AE")], 3: [("", ""), ("", "")], 4: [("b", "E")], None: [("b", "")], 5: [("a", "B")],
        6: [("a", "B")], 7: [("a", "A")], 8: [("a", "AC")], 9: [("a", "D")], 10: [("a", "B")], 11: [("a", "B")],
        12: [("a", "BE")],
    }
