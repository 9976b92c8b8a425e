"""Global and per-group ranking without a single-task window.

``Window.orderBy(...)`` with no partition clause, or a window partitioned by a coarse key
such as a month, sorts a whole group in one task. Here the rows are range-partitioned on
(group, order) instead, sorted and numbered within each partition, and written once with
their numbers; a small table of per-partition counts then gives each partition's offset
within each group. The result is the same 1-based row number a window would give, computed
by all tasks at once.

The numbered rows are written before they are counted, because Spark samples range
boundaries anew each time it plans the shuffle: counts taken from a second run could belong
to other boundaries, and ranks would repeat.

The order must be total (end it with a unique column) so ranks are well defined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import fresh_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_rank(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    rank_col: str = "rank",
    size_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order`` within its group.

    With ``size_col`` set, also add the number of rows in the row's group.
    """
    groups = list(groups)
    key_order = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = (
        df.repartitionByRange(num_partitions, *key_order)
        if num_partitions
        else df.repartitionByRange(*key_order)
    )
    numbered = ranged.sortWithinPartitions(*key_order).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    spark = df.sparkSession
    path = fresh_dir(spark, "ranked")
    numbered.write.parquet(path)
    numbered = spark.read.schema(numbered.schema).parquet(path)
    numbered = numbered.withColumn("_pid", F.shiftright("_mid", _ROW_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )

    # One row per (partition, group): at most partitions + groups rows.
    pieces = numbered.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first")
    )
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy()
    before = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if size_col:
        pieces = pieces.withColumn(size_col, F.sum("_cnt").over(by_group))
    pieces = pieces.drop("_cnt")

    # Without groups the table has one row per partition, a proven bound.
    if not groups:
        pieces = F.broadcast(pieces)
    joined = numbered.join(
        pieces,
        on=[numbered["_pid"] == pieces["_pid"]]
        + [numbered[g].eqNullSafe(pieces[g]) for g in groups],
        how="inner",
    )
    out = joined.select(
        numbered["*"],
        (pieces["_offset"] + numbered["_idx"] - pieces["_first"] + 1).alias(rank_col),
        *([pieces[size_col]] if size_col else []),
    )
    return out.drop("_mid", "_pid", "_idx")


def ntile_of_rank(rank: Column, size: Column, buckets: int) -> Column:
    """Bucket 1..buckets of a 1-based rank among ``size`` rows, as SQL NTILE assigns it.

    With q = size div buckets and m = size mod buckets, the first m buckets hold q + 1 ranks
    and the rest q; with fewer rows than buckets each rank is its own bucket.
    """
    q = F.floor(size / F.lit(buckets)).cast("bigint")
    m = (size % F.lit(buckets)).cast("bigint")
    big = m * (q + 1)
    return (
        F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1)
        .when(q > 0, m + F.floor((rank - 1 - big) / q) + 1)
        .cast("int")
    )


def top_fraction_count(size: Column, buckets: int) -> Column:
    """Rows in bucket 1: ceil(size / buckets)."""
    return F.ceil(size / F.lit(buckets)).cast("bigint")
