"""Held-out accuracy of the quality model, and odd rows."""

from __future__ import annotations

import numpy as np

from landfall.llm.quality import document_quality, fit, quality_scores


def test_held_out_accuracy(spark, data_root):
    got = document_quality(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = got.filter("held_out").join(labels, "doc_id").select("quality", "score", "predicted").collect()
    kinds = {q: [r for r in rows if r.quality == q] for q in (0, 1)}
    right = {q: sum(r.predicted == q for r in v) / len(v) for q, v in kinds.items()}
    print(right, {q: len(v) for q, v in kinds.items()})
    assert min(right.values()) > 0.9
    assert got.count() == spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").count()


def test_a_pair_that_no_single_feature_explains():
    values = np.random.default_rng(1).random((4000, 3))
    labels = ((values[:, 0] > 0.5) != (values[:, 1] > 0.5)).astype(float)
    model = fit(values[:3000], labels[:3000])
    assert ((model.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.9


def test_odd_rows(spark):
    rows = [(i, t, None) for i, t in enumerate([None, "", " ", "x" * 200_000, "a\n" * 50_000, "é"])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2 if i else None, 1) for i in range(6)], "doc_id long, quality int, text int")
    assert all(0 <= r.score <= 1 for r in quality_scores(documents, labels).collect())
    assert {r.score for r in quality_scores(documents, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(documents.limit(0), labels).count() == 0
