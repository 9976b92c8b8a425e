"""The tree of shared beginnings of conversations, and what storing each of them once would save.

Conversations that begin with the same turns are one path from the root to where they part. A node
stands for one distinct sequence of first turns. Sequences are compared by 128 bits of hashes, in
which each turn's place counts, so that every turn finds its node without its conversation's other
turns being gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.common import written
from landfall.llm.contraction import subtree_totals
from landfall.operators.ranking import with_rank

_BLOCK = 4096  # turns of one conversation that a window holds
_PATH = ["depth", "x", "y"]


def _paths(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, and hashes of the turns so far (x, y) and before this one (px, py)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    told = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("_x"), F.xxhash64(F.lit("y"), text, role).alias("_y"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("_x"), F.col("_y")]
    placed = with_rank(told, order, ["conv_id"], "depth", size_col="turns").select(
        "conv_id", "turns", "bytes", F.col("depth").cast("long").alias("depth"),
        F.xxhash64("depth", "_x").alias("_x"), F.xxhash64("depth", "_y").alias("_y"),
        F.floor(F.col("depth") / _BLOCK).alias("block"),
    )
    placed = written(placed, "turns")
    of_conversation = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.filter(F.col("turns") >= _BLOCK).groupBy("conv_id", "block")
        .agg(F.bit_xor("_x").alias("bx"), F.bit_xor("_y").alias("by"))
        .select("conv_id", "block", *[F.bit_xor(c).over(of_conversation).alias(c) for c in ("bx", "by")])
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    paths = placed.select("*", F.bit_xor("_x").over(so_far).alias("x"), F.bit_xor("_y").over(so_far).alias("y"))
    for c in "xy":
        paths = paths if c == "y" else paths.join(before, ["conv_id", "block"], "left")
        paths = paths.withColumn(c, F.col(c).bitwiseXOR(F.coalesce(f"b{c}", F.lit(0))))
        paths = paths.withColumn(f"p{c}", F.col(c).bitwiseXOR(F.col(f"_{c}")))
    return paths.select("conv_id", "turns", "bytes", *_PATH, "px", "py")


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and ``conversations`` every
    ``conv_id``, also of conversations without turns, which end at the root. Turns go by ``turn``,
    null first; those with equal numbers have a fixed order among them, and repeated rows are turns
    of their own. A null role or text is an empty one. Rows without a ``conv_id`` and other columns
    are left out. Without conversations there are no nodes.

    Nodes: ``node`` and ``parent`` ids; ``conv_id``, the least conversation that begins so;
    ``depth``, the number of turns; ``parent_conv_id``; ``n_convs``, the conversations that begin
    so; ``n_children``; and over the node and all below it ``n_leaves``, the nodes without
    children, and ``saved_bytes``, the bytes of text that all conversations but one repeat.
    Ends: ``conv_id`` and ``node``.
    """
    paths = written(_paths(turns), "paths")
    everyone = conversations.select("conv_id").union(turns.select("conv_id")).dropna().distinct()
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    nodes = paths.groupBy(*_PATH).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"),
        F.min("px").alias("px"), F.min("py").alias("py"),
    )
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    nodes = nodes.unionByName(
        root.select("*", *[zero.alias(c) for c in (*_PATH, "bytes")], none.alias("px"), none.alias("py"))
    )
    nodes = written(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    tree = written(nodes.join(above, ["depth", "px", "py"], "left"), "tree")
    children = tree.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = written(
        tree.join(children, "node", "left").select(
            "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "x", "y",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.isnull("n_children").cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"),
        ),
        "tree",
    )
    totals = subtree_totals(tree, ["n_leaves", "saved_bytes"])
    last = everyone.join(paths.filter("depth = turns").select("conv_id", *_PATH), "conv_id", "left")
    last = last.select("conv_id", *[F.coalesce(c, zero).alias(c) for c in _PATH])
    ends = last.join(tree.select("node", *_PATH), _PATH).select("conv_id", "node")
    return tree.drop("x", "y", "n_leaves", "saved_bytes").join(totals, "node"), ends
