"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the least node around it."""
    ends = edges.select(F.col("low").alias("node"), F.col("low").alias("least")).union(
        edges.select("node", F.col("low"))
    )
    least = ends.groupBy("node").agg(F.min("least").alias("least"))
    return edges.join(least.withColumnRenamed("node", "low"), "low").select(
        "node", F.col("least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the least of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.filter("node != low").union(least.select("node", F.col("least").alias("low")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every end of an edge.

    ``edges`` has two long columns, which may hold nulls, loops and repeats; these link
    nothing. Two star steps alternate until every node points at its component's least node,
    in a number of rounds that grows with the logarithm of the longest path. A node with a
    third of all edges only costs partial minima and a join that Spark can split.
    """
    a, b = edges.columns[:2]
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    ordered = ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    now = written(ordered.distinct(), "edges")
    loops = now.filter("node = low")
    now, before = now.filter("node != low"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        now = written(_small_star(_large_star(now).distinct()).distinct(), "edges")
    ends = now.select("node", F.col("low").alias("component"))
    own = now.select("low").union(loops.select("low"))
    return (
        ends.union(own.select(F.col("low").alias("node"), F.col("low").alias("component")))
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
