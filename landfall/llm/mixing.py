"""Mix document sources to target shares of the words, by entropy balancing.

A document's rate says how often the mix repeats it. Of all rates that meet each source's
target, the balanced ones stay closest to equal use of every document: they have the form
exp(b * size) with one multiplier a source. Newton steps on the convex dual find the
multipliers; each step sums the documents by source in one pass. Rates then become copies.
"""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import WORD, read_corpus, written
from landfall.operators.ranking import with_rank

MOST_COPIES = 3
GROUP_ROWS = 2_000  # documents whose copies are rounded together
MOST_STEPS = 60
TOLERANCE = 1e-6


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source of ``sizes`` (source, size).

    Sources in the order of their names, null last, weigh ``weights`` over and over, and share
    the total size by weight. No target exceeds ``MOST_COPIES`` times its source; what is over
    goes to the others by weight, until none is above.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    ranked = with_rank(total, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = written(ranked.withColumn("weight", weight), "sources")
    most = F.col("source_size") * MOST_COPIES
    unit, left = -1.0, ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    while left[1] and left[0] / left[1] > unit:
        unit = left[0] / left[1]
        full = most <= unit * F.col("weight")
        left = ranked.agg(
            F.sum("source_size") - F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
    target = F.least(most.cast("double"), F.col("weight") * F.lit(float(unit)))
    return ranked.select("source", "docs", "source_size", target.alias("target"))


def _balanced(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the multiplier ``b`` and ``mean`` size of each source.

    The rate of a document of x times its source's mean size is exp(b * x), at most
    ``MOST_COPIES``. Each step starts from where the last one came and stays between bounds that
    are known to enclose the solution. Sizes are counted first, so a step reads one row per source
    and size.
    """
    counts = written(sizes.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    about = counts.groupBy("source").agg(
        (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"), F.min("size").alias("least")
    )
    same = lambda left, right: left["source"].eqNullSafe(right["source"])
    share, least = F.col("target") / F.col("source_size"), F.col("least") / F.col("mean")
    state = targets.join(about, same(targets, about)).select(
        targets["*"], "mean",
        (F.least(F.log(share), F.lit(0.0)) / least).alias("low"),
        (F.lit(log(MOST_COPIES)) / least).alias("high"),
    )
    all_of_it = F.col("target") >= F.col("source_size") * (MOST_COPIES - TOLERANCE)
    state = state.withColumn("b", F.when(all_of_it, F.col("high")).otherwise(0.0)).withColumn("off", F.lit(None).cast("double"))
    columns, b = state.columns, F.col("b")
    for _ in range(MOST_STEPS):
        x = F.col("size") / F.col("mean")
        rate, words = _rate(b, x), F.col("n") * F.col("size")
        sums = counts.join(state, same(counts, state)).groupBy(*[state[c] for c in columns]).agg(
            F.sum(words * rate).alias("used"),
            F.sum(F.when(rate < MOST_COPIES, words * rate * x).otherwise(0.0)).alias("slope"),
        )
        over = F.log(F.col("used") / F.col("target"))
        low, high = F.when(over < 0, b).otherwise(F.col("low")), F.when(over > 0, b).otherwise(F.col("high"))
        newton = b - over * F.try_divide("used", "slope")
        after = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        near = F.abs(over) < TOLERANCE
        state = written(
            sums.select(
                *targets.columns, "mean", low.alias("low"), high.alias("high"),
                F.when(near, b).otherwise(after).alias("b"), F.abs(over).alias("off"),
            ),
            "multipliers",
        )
        if (state.agg(F.max("off")).first()[0] or 0) < TOLERANCE:
            break
    return state


def _rate(b: Column, x: Column) -> Column:
    """exp(b * x), but no more than ``MOST_COPIES``."""
    return F.exp(F.least(b * x, F.lit(log(MOST_COPIES))))


def _copies(rows: pd.DataFrame) -> pd.DataFrame:
    """Round rates to copies, largest documents first, passing on what rounding leaves."""
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True])
    copies, over = np.zeros(len(rows), np.int64), 0.0
    for i, (size, rate) in enumerate(zip(rows["size"].tolist(), rows["rate"].tolist())):
        if size:
            due = size * rate + over
            copies[i] = min(MOST_COPIES, max(0, round(due / size)))
            over = due - int(copies[i]) * size
    return rows.assign(copies=copies)[["doc_id", "size", "source_size", "target", "copies"]]


def mix_sources(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How often to repeat each document so that every source meets its target size.

    ``sizes`` needs ``doc_id`` (unique), ``source`` (null is a source too) and ``size`` (long);
    ``targets`` is as ``source_targets`` returns it, with no target above ``MOST_COPIES`` times
    its source. Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` (0 to
    ``MOST_COPIES``). Empty documents get 0 copies. A source's words miss its target by about
    half its smallest documents' size for every ``GROUP_ROWS`` documents. Equal input gives
    equal copies.
    """
    state = _balanced(sizes, targets)
    rate = F.when(F.col("size") > 0, _rate(F.col("b"), F.col("size") / F.col("mean")))
    spread = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("docs") / GROUP_ROWS))
    of_source = targets.join(state.select("source", "mean", "b"), targets["source"].eqNullSafe(state["source"]), "left")
    of_source = of_source.select(targets["*"], "mean", "b")
    rows = sizes.join(of_source, sizes["source"].eqNullSafe(of_source["source"])).select(
        "doc_id", sizes["source"], "size", "source_size", "target",
        F.coalesce(rate, F.lit(0.0)).alias("rate"), spread.alias("part"),
    )
    kind = "doc_id long, size long, source_size long, target double, copies long"
    return rows.groupBy("source", "part").applyInPandas(_copies, kind)


def word_counts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of each text (null: 0)."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", words.alias("size"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with sources weighted 1, 2, 3 in turn takes from each document."""
    sizes = written(word_counts(read_corpus(spark, tables_dir, "documents")), "words")
    mix = mix_sources(sizes, source_targets(sizes))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
