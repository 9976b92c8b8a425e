"""Versions of records over time, each valid until the next one of the same key starts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.ranking import with_rank
from landfall.session import fresh_dir


def version_history(rows: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """One row per version, its ``end`` no later than the next later ``start`` of its ``key``.

    Rows that are equal in every column but ``end`` are one version, which ends at the earliest of
    their ends. Adds ``conflict``: another version of the key has the same start, and nothing tells
    which one is right, so both stay. A row without a key or start is bounded by no other.
    Feeding a history back in, alone or with rows that it holds already, changes nothing.

    A key's starts are numbered by all tasks at once and joined number to number, so that one with
    very many versions doesn't fill a task.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "versions")
    rows.groupBy(*[c for c in rows.columns if c != end]).agg(F.min(end).alias(end)).select(rows.columns).write.parquet(path)
    versions = spark.read.parquet(path)
    starts = versions.dropna(subset=[key, start]).groupBy(key, start).agg((F.count("*") > 1).alias("conflict"))
    numbered = with_rank(starts, [F.col(start)], [key], "_number")
    later = numbered.select(key, (F.col("_number") - 1).alias("_number"), F.col(start).alias("_next"))
    bounds = numbered.join(later, [key, "_number"], "left").drop("_number")
    return versions.join(bounds, [key, start], "left").select(
        *[F.least(end, "_next").alias(c) if c == end else F.col(c) for c in versions.columns],
        F.coalesce("conflict", F.lit(False)).alias("conflict"),
    )


def validity_gaps(versions: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """The times at which no version of a ``key`` is valid, from ``since`` on and before ``until``.

    A version is valid from its ``start`` on and before its ``end``; without an end it stays valid.
    ``since`` is null for the time before a key's first version, ``until`` for that after its last.
    Adds ``last_end``, the latest end until then, and ``next_start``, the earliest start after it.
    The gaps of a key don't overlap. Rows without a key or start are left out.
    """
    known = versions.dropna(subset=[key, start])
    valid = F.coalesce(F.col(end) > F.col(start), F.lit(True)).cast("int")
    no_time = F.lit(None).cast("timestamp")

    def change(since: Column, opened: Column, started: Column = no_time, ended: Column = no_time) -> Column:
        return F.struct(since.alias("since"), opened.alias("opened"), started.alias("start"), ended.alias("end"))

    changes = F.array(
        change(no_time, F.lit(0)), change(F.col(start), valid, started=F.col(start)), change(F.col(end), -valid, ended=F.col(end))
    )
    ended = F.col(end).isNotNull()
    changes = F.when(ended, changes).otherwise(F.slice(changes, 1, 2))
    times = known.select(key, F.inline(changes)).groupBy(key, "since").agg(
        F.sum("opened").alias("opened"), F.max("start").alias("start"), F.max("end").alias("end")
    )
    order = Window.partitionBy(key).orderBy("since")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(key).orderBy(F.desc("since")).rowsBetween(Window.unboundedPreceding, -1)
    return times.select(
        key, "since", F.lead("since").over(order).alias("until"), F.sum("opened").over(so_far).alias("valid"),
        F.max("end").over(so_far).alias("last_end"), F.min("start").over(later).alias("next_start"),
    ).filter("valid = 0").drop("valid")
