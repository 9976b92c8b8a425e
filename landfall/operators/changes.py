"""What would change if one set of records replaced another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import fresh_dir

_OLD, _NEW = 1, 2  # bits: the sides that have a row


def _comparable(rows: DataFrame) -> DataFrame:
    """The rows with -0.0 as 0.0, which are one number but two texts."""
    return rows.select(*[F.when(F.col(c) == 0, 0.0).otherwise(F.col(c)).alias(c) if t == "double" else c for c, t in rows.dtypes])


def changed_records(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row for each ``key`` whose sets of old and new rows differ: ``id``, ``change``, ``fields``.

    ``change`` is added, removed or changed. ``fields`` lists, in the order of the columns, those
    whose sets of values differ, null being a value; it is empty for added and removed records,
    and where several rows only combine the same values otherwise. Repeated rows count as one.

    Only rows of changed records are compared field by field, and each field on its own, so that
    an id with very many rows doesn't fill a task.
    """
    columns, path = old.columns, fresh_dir(old.sparkSession, "compared-rows")
    sides = [_comparable(rows.select(columns)).withColumn("side", F.lit(s)) for rows, s in ((old, _OLD), (new, _NEW))]
    reduce(DataFrame.union, sides).groupBy(columns).agg(F.bit_or("side").alias("side")).write.parquet(path)
    rows = old.sparkSession.read.parquet(path)
    ids = rows.groupBy(F.col(key).alias("_id")).agg(
        F.bit_or("side").alias("has"), F.bool_or(F.col("side") != _OLD | _NEW).alias("differs")
    )
    kind = F.when(F.col("has") == _OLD, "removed").when(F.col("has") == _NEW, "added").otherwise("changed")
    ids = ids.filter("differs").select("_id", kind.alias("change"))
    fields = F.array(*[
        F.struct(F.lit(i).alias("_place"), F.lit(c).alias("_field"), F.col(c).cast("string").alias("_value")) for i, c in enumerate(columns)
    ])
    values = (
        rows.join(ids.filter("change = 'changed'"), F.col(key).eqNullSafe(F.col("_id"))).select("_id", "side", F.inline(fields))
        .groupBy("_id", "_place", "_field", "_value").agg(F.bit_or("side").alias("side")).filter(F.col("side") != _OLD | _NEW)
    )
    found = F.array_sort(F.collect_set(F.struct("_place", "_field")))["_field"]
    named = values.groupBy(F.col("_id").alias("_named")).agg(found.alias("fields"))
    none = F.array().cast("array<string>")
    return ids.join(named, F.col("_id").eqNullSafe(F.col("_named")), "left").select(
        F.col("_id").alias("id"), "change", F.coalesce("fields", none).alias("fields")
    )
