"""Likeness of fingerprints against the true share of common word runs, on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from landfall.llm.fingerprints import BINS, fingerprint, likeness


def runs(text):
    w = (text or "").split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or {tuple(w)}


def test_likeness(spark):
    rng = random.Random(6)
    rows = [(None, ""), ("", " \n"), ("a b", "a  b\n"), ("a b", "b a"), ("x " * 40_000, "x " * 7), ("é", "è")]
    for _ in range(600):
        a = [str(rng.randrange(10**6)) for _ in range(rng.choice([6, 30, 100, 400]))]
        b = list(a)
        for _ in range(rng.randrange(0, len(a) // 3)):
            b[rng.randrange(len(b))] = "new"
        rows.append((" ".join(a), " ".join(b[: rng.randrange(len(b) // 2, len(b) + 1)])))
    table = spark.createDataFrame(rows, "a string, b string").select(fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"), "a", "b")
    got = table.select("*", likeness(F.col("x"), F.col("y")).alias("near")).collect()
    off = []
    for r in got:
        assert len(r.x) == len(r.y) == BINS * 2
        true = len(runs(r.a) & runs(r.b)) / len(runs(r.a) | runs(r.b))
        assert 0 <= r.near <= 1 and (true < 1 or r.near == 1.0)
        off.append(r.near - true)
    assert abs(sum(off) / len(off)) < 0.01
    assert (sum(x * x for x in off) / len(off)) ** 0.5 < 0.08
