"""Nearest vectors against all cosines: exact on small tables, recall on a larger one."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landfall.llm.neighbours import nearest_embeddings, nearest_vectors


def brute_force(rows, queries, count=5):
    good = {i: v for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    width = max(map(len, good.values()))
    ids = np.array(sorted(good))
    m = np.array([list(good[i]) + [0.0] * (width - len(good[i])) for i in ids], np.float64)
    m /= np.linalg.norm(m, axis=1)[:, None]
    out = {}
    for q in queries:
        if q in good:
            s = (m * m[np.searchsorted(ids, q)]).sum(axis=1)
            best = [i for i in np.lexsort((ids, -s)) if ids[i] != q][:count]
            out[q] = [(int(ids[i]), float(s[i])) for i in best]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_small_and_odd_vectors(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.standard_normal(8).astype("f4").tolist()) for i in range(100, 160)]
    rows += [(i, rows[3][1]) for i in range(200, 230)] + [(300, [1.0, 2.0]), (301, [0.0] * 8), (302, None)]
    rows += [(303, [None] + [1.0] * 7), (304, [float("nan")] * 8), (305, []), (306, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    got = found(nearest_vectors(table, "vec_id", "embedding", F.col("vec_id") % 10 == 0))
    want = brute_force(rows, range(100, 310, 10))
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}
    for q in want:
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in want[q]], abs=1e-12)
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert {len(v) for v in found(nearest_vectors(few, "vec_id", "embedding", F.lit(True))).values()} == {2}
    assert nearest_vectors(few.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0


def recall(got, want):
    assert set(got) == set(want)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    return hits / sum(map(len, want.values()))


def test_recall(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()
    want = brute_force([tuple(r) for r in rows], [r.vec_id for r in rows if r.vec_id % 50 == 0])
    assert recall(found(nearest_embeddings(spark, f"{data_root}/sf0.1")), want) >= 0.9


@pytest.mark.parametrize("size, clusters", [(8_000, 0), (32_000, 0), (32_000, 600)])
def test_recall_holds_as_the_table_grows(spark, size, clusters):
    rng = np.random.default_rng(size)
    vectors = rng.standard_normal((size, 32))
    if clusters:
        vectors = 0.4 * vectors + rng.standard_normal((clusters, 32))[rng.integers(0, clusters, size)]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(size), "embedding": list(vectors)}))
    got = found(nearest_vectors(table, "vec_id", "embedding", F.col("vec_id") % 100 == 0))
    want = brute_force(list(enumerate(vectors.tolist())), range(0, size, 100))
    assert recall(got, want) >= 0.9
