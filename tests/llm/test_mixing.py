"""Targets against a plain calculation, and how near a mix of made-up documents comes to them."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from landfall.llm.mixing import _balanced, mix_sources, source_targets, word_counts


def plain_targets(totals):
    order = sorted(totals, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    target, full, left = {}, set(), float(sum(totals.values()))
    while True:
        unit = left / max(1, sum(weight[s] for s in order if s not in full))
        target = {s: 3 * totals[s] if s in full else unit * weight[s] for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * totals[s]}
        if not over:
            return target
        full |= over
        left -= sum(3 * totals[s] for s in over)


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = []
    for s, n in [("a", 2000), ("B", 300), (None, 200), ("é", 40), ("z", 500), ("tiny", 60), ("blank", 3)]:
        for _ in range(n):
            size = 0 if s == "blank" else int(rng.lognormvariate(4, 1.2))
            rows.append((len(rows), " ".join(["w"] * size) or None, s, 1.0))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    sizes = word_counts(documents).cache()
    got = {r.source: r for r in source_targets(sizes).collect()}
    totals = Counter()
    for _, text, s, _ in rows:
        totals[s] += len((text or "").split())
    want = plain_targets(totals)
    assert {s: r.target for s, r in got.items()} == pytest.approx(want)
    mix = mix_sources(sizes, source_targets(sizes)).collect()
    assert mix and sorted(r.doc_id for r in mix) == list(range(len(rows)))
    taken = Counter()
    for r in mix:
        assert 0 <= r.copies <= 3
        taken[rows[r.doc_id][2]] += r.copies * r["size"]
    for s, t in want.items():
        assert taken[s] == pytest.approx(t, rel=0.01, abs=5), s
    again = mix_sources(sizes, source_targets(sizes)).collect()
    assert sorted(again) == sorted(mix)


def test_rates_agree_with_a_direct_solver(spark):
    rng = random.Random(6)
    texts = {s: [int(rng.lognormvariate(3, 1)) + 1 for _ in range(n)] for s, n in (("a", 400), ("b", 90), (None, 9), ("one", 1))}
    share = {"a": 0.3, "b": 1.9, None: 3.0, "one": 1.0}
    sizes = spark.createDataFrame([(s, x) for s, all_of in texts.items() for x in all_of], "source string, size long")
    rows = [(s, len(t), sum(t), share[s] * sum(t)) for s, t in texts.items()]
    targets = spark.createDataFrame(rows, "source string, docs long, source_size long, target double")
    got = {r.source: r.b / r.mean for r in _balanced(sizes, targets).collect()}
    used = lambda s, b: sum(x * min(3.0, math.exp(min(b * x, 9))) for x in texts[s])
    for s, (_, _, total, target) in zip(texts, rows):
        low, high = -50.0, 50.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if used(s, middle) < target * (1 - 1e-12) else (low, middle)
        assert used(s, got[s]) == pytest.approx(target, rel=1e-5)
        if share[s] < 3:
            assert got[s] == pytest.approx(high, rel=1e-3, abs=1e-6)
    assert got["a"] < 0 < got["b"]


def test_no_documents(spark):
    sizes = word_counts(spark.createDataFrame([], "doc_id long, text string, source string"))
    assert mix_sources(sizes, source_targets(sizes)).count() == 0
