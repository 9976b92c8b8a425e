"""Ranks must run 1..n without gaps or repeats, however the shuffle is planned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landfall.operators.ranking import with_rank


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_are_exact_over_millions_of_rows(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(3_000_000, numPartitions=16).select(
            "id", F.xxhash64("id").alias("value"), F.lit("x").alias("extra")
        )
        ranked = with_rank(rows, [F.col("value").desc(), F.col("id").asc()])
        got = ranked.agg(
            F.count_distinct("rank"), F.min("rank"), F.max("rank"), F.count("extra")
        ).first()
        assert tuple(got) == (3_000_000, 1, 3_000_000, 3_000_000)
        top = ranked.filter("rank <= 5").orderBy("rank").select("id").collect()
        assert top == rows.orderBy(F.col("value").desc(), "id").limit(5).select("id").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_ranks_within_groups(spark):
    rows = spark.range(50_000).select("id", (F.col("id") % 3).alias("g"))
    ranked = with_rank(rows, [F.col("id").asc()], groups=["g"], size_col="n")
    wrong = ranked.filter("rank != (id - g) / 3 + 1").count()
    assert wrong == 0
    assert {r.n for r in ranked.select("n").distinct().collect()} == {16_667, 16_666}


def test_ranks_of_no_rows(spark):
    assert with_rank(spark.range(0), [F.col("id").asc()]).count() == 0
