"""Totals of all subtrees of trees of any shape, by contracting them in parallel.

Two steps alternate. *Rake* removes every leaf and adds its values to its parent's. *Compress*
removes nodes with a single child from inside chains and adds their values to their parents'; no
two neighbours go at once, so about a third of a chain goes each time. Both steps are one
aggregation of messages that nodes send to their neighbours, so a node with millions of children
costs partial sums, and the number of rounds grows with the logarithm of the tree's size even where
the tree is one long chain. Last, the nodes removed from chains get their totals from below.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import written


def _message(to: str, measures: Sequence[str], parent=None, kids=0, kid: Column | int = 0, adds: bool = True) -> list[Column]:
    """What a row tells the node in its column ``to``; ids of parents and children are combined by xor."""
    return [
        F.col(to).alias("node"),
        (F.lit(None) if parent is None else parent).cast("long").alias("parent"),
        F.lit(kids).cast("long").alias("kids"),
        (F.lit(kid) if isinstance(kid, int) else kid).cast("long").alias("kid"),
        *[(F.col(m) if adds else F.lit(0)).cast("long").alias(m) for m in measures],
    ]


def _gathered(messages: Sequence[DataFrame], measures: Sequence[str]) -> DataFrame:
    """Each node's state: its parent, how many children it has, and the xor of their ids."""
    return written(
        reduce(DataFrame.union, messages).groupBy("node").agg(
            F.bit_xor("parent").alias("parent"), F.sum("kids").alias("kids"), F.bit_xor("kid").alias("kid"),
            *[F.sum(m).alias(m) for m in measures],
        ),
        "contracted",
    )


def subtree_totals(tree: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``node`` and the sums of ``measures`` over the node and all nodes below it.

    ``tree`` has a row for each node: ``node``, a unique id; ``parent``, the id of another row or
    null for a root; and the measures, all whole numbers. Null measures count as 0; other columns
    are left out. An empty table has no totals.
    """
    rows = tree.select("node", "parent", *[F.coalesce(m, F.lit(0)).alias(m) for m in measures])
    inner, total = F.col("parent").isNotNull(), ["node", *measures]
    state = _gathered(
        [
            rows.select(_message("node", measures, F.col("parent"))),
            rows.filter(inner).select(_message("parent", measures, kids=1, kid=F.col("node"), adds=False)),
        ],
        measures,
    )
    finished, chained, rounds = [], [], 0
    while not state.filter(inner).isEmpty():
        leaf = inner & (F.col("kids") == 0)
        finished.append(state.filter(leaf).select(total))
        leaves_to_parents = _message("parent", measures, kids=-1, kid=F.col("node"))
        state = _gathered([state.filter(~leaf), state.filter(leaf).select(leaves_to_parents)], measures)

        rounds += 1
        luck = lambda c: F.xxhash64(F.lit(rounds), F.col(c))
        goes = inner & (F.col("kids") == 1) & (luck("node") > luck("parent")) & (luck("node") > luck("kid"))
        gone = state.filter(goes)
        chained.append(gone.select(*total, F.col("kid").alias("below")))
        past = F.col("node").bitwiseXOR
        state = _gathered(
            [
                state.filter(~F.coalesce(goes, F.lit(False))),
                gone.select(_message("parent", measures, kid=past(F.col("kid")))),
                gone.select(_message("kid", measures, parent=past(F.col("parent")), adds=False)),
            ],
            measures,
        )
    known = reduce(DataFrame.union, [*finished, state.select(total)])
    if not chained:
        return known
    # A node removed from a chain has its own values and the total of the node below it, which may
    # have been removed in a later round; joining these links with themselves doubles their reach.
    links = written(reduce(DataFrame.union, chained), "links")
    for _ in range(ceil(log2(rounds))):
        further = links.select(F.col("node").alias("below"), F.col("below").alias("next"), *[F.col(m).alias(f"_{m}") for m in measures])
        links = written(
            links.join(further, "below", "left").select(
                "node", *[(F.col(m) + F.coalesce(f"_{m}", F.lit(0))).alias(m) for m in measures],
                F.coalesce("next", "below").alias("below"),
            ),
            "links",
        )
    known = written(known, "totals")
    ends = known.select(F.col("node").alias("below"), *[F.col(m).alias(f"_{m}") for m in measures])
    return known.union(
        links.join(ends, "below").select("node", *[(F.col(m) + F.col(f"_{m}")).alias(m) for m in measures])
    )
