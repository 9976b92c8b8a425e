"""Propose field contracts for CSV files from their headers and values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.casting import parse_as
from landfall.functions.text import path_stem
from landfall.operators import validation as v
from landfall.sources.tables import read_table

# The types that a value can fail, in the order in which they are proposed.
PROPOSED_TYPES = ("INTEGER", "FLOAT", "DATE", "TIMESTAMP")
PERCENT = 99  # of a field's values that must be of its type, or of its lines that must fill it


def propose_contracts(lines: DataFrame) -> DataFrame:
    """One row per kind of file (its ``stem``) and field ``name``, with a ``type`` and ``mode``.

    ``lines`` are those of CSV objects. ``type`` is the first that nearly all filled values have:
    INTEGER, FLOAT, DATE, TIMESTAMP, BOOLEAN (only true or false, in any case), else STRING. A
    field is REQUIRED if nearly all ``lines`` of the files that have it are ``filled``. Files whose
    header repeats a name, and lines with another number of fields than the header, don't count.

    Every value adds to a few counters of its field where its line is read, so one pass over the
    lines is enough and only the counters are shuffled.
    """
    first = lines.filter("line_no = 1").select("file_path", "generation", v.header_names(F.col("line")).alias("header"), "line")
    heads = first.filter(F.size(F.array_distinct("header")) == F.size("header")).select(
        "file_path", "generation", "header", path_stem("file_path").alias("stem"), v.strip_bom(F.col("line")).alias("header_line")
    )
    split = v.data_lines(lines, heads).select("stem", "header", v.split_fields(F.col("line")).alias("fields"))
    pairs = F.when(F.size("fields") == F.size("header"), F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value")))
    values = split.select("stem", F.inline(pairs)).withColumn("value", F.nullif("value", F.lit("")))
    is_boolean = F.lower("value").isin("true", "false")
    counts = values.groupBy("stem", "name").agg(
        F.count("*").alias("lines"), F.count("value").alias("filled"), F.count_if(is_boolean).alias("BOOLEAN"),
        *[F.count(parse_as(F.col("value"), t)).alias(t) for t in PROPOSED_TYPES],
    )
    named = heads.select("stem", F.explode("header").alias("name")).distinct()
    proposed = F.lit("STRING")
    for kind in reversed((*PROPOSED_TYPES, "BOOLEAN")):
        enough = (F.col("filled") > 0) & (100 * F.col(kind) >= PERCENT * F.col("filled"))
        proposed = F.when(enough, kind).otherwise(proposed)
    required = (F.col("lines") > 0) & (100 * F.col("filled") >= PERCENT * F.col("lines"))
    return named.join(counts, ["stem", "name"], "left").select(
        "stem", "name", proposed.alias("type"), F.when(required, "REQUIRED").otherwise("NULLABLE").alias("mode"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "filled")],
    )


def infer_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts for all CSV files that have landed, mapped or not."""
    landed, nested = (read_table(spark, tables_dir, n) for n in ("landed_lines", "nested_lines"))
    return propose_contracts(landed.unionByName(nested).filter(F.col("file_path").endswith(".csv")))
