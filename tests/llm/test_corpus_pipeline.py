"""The stages in a row, each on what the one before kept."""

from __future__ import annotations

from corpus_pipeline import STAGES, keep_one_of_each_group, mix, run


def test_stages(spark, data_root):
    at = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{at}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, at).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    assert "@mail" in " ".join(r.text for r in docs.select("text").collect())
    tokens = STAGES[-1][1](spark, docs, at)
    assert tokens.count() == docs.count()
    assert tokens.filter("n_tokens = 0").count() == docs.filter("trim(text) = ''").count()


def test_odd_rows_of_the_middle_stages(spark, data_root):
    # Made-up documents: a repeated id, none, and columns named like those that the stages use.
    text = lambda n: " ".join(f"w{n}x{i}" for i in range(40))
    rows = [(1, text(1), "a", 7, "x"), (1, text(1), "a", 7, "x"), (1, text(5), "a", 7, "x"), (2, text(2), None, 8, "y"), (None, text(3), "a", 9, "z"), (4, None, "a", 1, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, copy string")
    kept = keep_one_of_each_group(spark, docs, data_root)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    mixed = mix(spark, kept, data_root)
    assert mixed.columns == docs.columns
    assert {(r.doc_id, r.copies, r.copy) for r in mixed.collect()} <= {(1, 7, "x"), (2, 8, "y")}


def test_run(spark, data_root):
    assert run(spark, f"{data_root}/sf0.001").count() > 0


def test_no_documents(spark, data_root):
    at = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{at}/documents.parquet").limit(0)
    for _, stage in STAGES:
        docs = stage(spark, docs, at)
        assert docs.count() == 0
        docs = spark.createDataFrame([], docs.schema)
