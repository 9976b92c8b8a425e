"""Shared passages against a direct search over small made-up texts."""

from __future__ import annotations

import random

import pytest

from landfall.llm.passages import cut_repeated_passages


def expected(rows, length):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k : k + length]), i)
    out = []
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - length + 1):
            if first[tuple(w[k : k + length])] < i:
                gone.update(range(k, k + length))
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("length", [13, 5])
def test_matches_a_direct_search(spark, length):
    rng = random.Random(5)
    passages = [[rng.choice("abcdefgh") for _ in range(rng.randint(5, 40))] for _ in range(12)]
    rows = [(7, None), (8, ""), (9, " \n"), (10, "one two"), (11, "one two"), (-5, "x " * 40)]
    for i in range(150):
        parts = [rng.choice(passages) for _ in range(rng.randint(0, 4))]
        parts.insert(rng.randint(0, len(parts)), [str(rng.random()) for _ in range(rng.randint(0, 20))])
        rows.append((1000 + 37 * i, rng.choice([" ", "\n", "\t "]).join(w for p in parts for w in p)))
    rows += [(90_001, rows[-1][1]), (90_002, "x " * 50), (90_003, "long " * 30_000)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, block int")
    got = cut_repeated_passages(table, length).collect()
    assert sorted((r[0], r[1], r[2], bytes(r[3])) for r in got) == expected(rows, length)


def test_no_documents(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
