"""Load JSON and Parquet objects with the routing and validation that CSV files get.

An object's name needn't tell its format; its bytes do. Records bind to the contract by field name,
so their fields can come in any order, and a field that a record lacks is null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import record_text, strip_bom, trim_unicode
from landfall.operators.contracts import load_contracts
from landfall.operators.joins import broadcast_if_bounded
from landfall.operators.records import UNREADABLE, bound_records
from landfall.operators.routing import route_paths
from landfall.plans.csv_folder import path_below
from landfall.plans.ingest import stage_and_quarantine
from landfall.session import fresh_dir
from landfall.sources.lake import Lake

PARQUET_MARK = "PAR1"  # the first and last four bytes of every Parquet file


class DamagedFile(RuntimeError):
    """Fewer records could be read from a Parquet file than it says it has; nothing was loaded."""


def _object() -> Column:
    """The whole address of the object that a row was read from."""
    return F.col("_metadata.file_path").alias("object")


def _texts(lake: Lake, folder: str) -> DataFrame:
    """All objects under ``folder`` as lines of text, whatever they are."""
    reader = lake.spark.read.option("recursiveFileLookup", True).option("lineSep", "\n")
    return reader.text(folder).select(
        _object(), path_below(folder).alias("file_path"), F.col("value").alias("line"),
        (F.col("_metadata.file_block_start") == 0).alias("at_start"), F.monotonically_increasing_id().alias("place"),
    )


def object_formats(texts: DataFrame) -> DataFrame:
    """``object``, ``file_path`` and ``format``: json, parquet, or null for a cut-off Parquet file."""
    # The least of these numbers is that of the first line, and odd if the mark begins it.
    marked = F.when(F.col("at_start"), 2 * F.col("place") + F.col("line").startswith(PARQUET_MARK).cast("int"))
    begins, ends = F.min(marked) % 2 == 1, F.max(F.col("line").endswith(PARQUET_MARK))
    kind = F.when(~begins, "json").when(ends, "parquet")
    return texts.groupBy("object", "file_path").agg(kind.alias("format"))


def _parquet_records(lake: Lake, folders: Sequence[str]) -> DataFrame:
    """``object`` and ``record``, a map of names to texts, of every Parquet file under ``folders``.

    Files of other formats are passed over. A column has one type in all files.
    """
    reader = lake.spark.read.option("recursiveFileLookup", True).option("mergeSchema", True)
    rows = reader.option("ignoreCorruptFiles", True).parquet(*folders)
    pairs = [x for c in rows.columns for x in (F.lit(c), F.col(f"`{c}`").cast("string"))]
    return rows.select(_object(), F.create_map(*pairs).alias("record"), F.lit(None).cast("string").alias("line"))


def load_record_files(lake: Lake, folders: Sequence[str], manifest: DataFrame, field_contracts: DataFrame) -> DataFrame:
    """Stage the valid records of all objects under ``folders`` and quarantine the others.

    A JSON object holds one record per line. Returns one row per object: ``file_path`` below its
    folder, ``format``, ``records``, ``valid_rows`` and ``rejected_rows``. Objects that no manifest
    entry or contract fits, and cut-off Parquet files, are skipped and have no counts. Empty
    objects, and those whose names start with ``_`` or ``.``, have no row.
    """
    spark, work = lake.spark, fresh_dir(lake.spark, "record-files")
    contracts = load_contracts(field_contracts)
    texts = [_texts(lake, folder) for folder in folders]
    reduce(DataFrame.union, map(object_formats, texts)).write.parquet(f"{work}/formats")
    formats = spark.read.parquet(f"{work}/formats")
    routes = route_paths(formats.select("file_path").distinct(), manifest, field_contracts)
    formats.join(routes.filter("mapped AND contract IS NOT NULL"), "file_path").write.parquet(f"{work}/files")
    files = spark.read.parquet(f"{work}/files")

    json = files.filter("format = 'json'").drop("file_path")
    lines = reduce(DataFrame.union, texts).filter(trim_unicode("line") != "").join(broadcast_if_bounded(json), "object")
    columns = ["object", "file_path", "dataset", "table", "stem", "contract", "record", "line"]
    records = lines.withColumn("record", F.from_json(strip_bom(F.col("line")), "map<string, string>")).select(columns)
    parquet = files.filter("format = 'parquet'")
    has_parquet = not parquet.isEmpty()
    if has_parquet:
        rows = _parquet_records(lake, folders)
        records = records.union(rows.join(broadcast_if_bounded(parquet), "object").select(columns))

    filled = F.map_filter("record", lambda name, value: value.isNotNull())
    named = records.select(
        "*", F.map_keys(filled).alias("header"), F.map_values(filled).alias("fields"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("generation", "line_no")],
        *[F.lit(True).alias(c) for c in ("usable", "count_ok")],
    )
    checked = bound_records(named, contracts)
    checked = checked.withColumn("error", F.when(F.isnull("record"), f"record: {UNREADABLE}").otherwise(F.col("error")))
    checked = checked.withColumn("valid", F.col("error") == "")
    raw = F.when(~F.col("valid"), F.coalesce(record_text(F.col("header"), F.col("fields")), "line"))
    checked.withColumn("raw_row", raw).drop("record", "header", "fields").write.parquet(f"{work}/checked")
    checked = spark.read.parquet(f"{work}/checked")
    counts = checked.groupBy("object").agg(F.count("*").alias("_records"), F.count_if("valid").alias("_valid"))
    counted = files.select("object", "format").join(counts, "object", "left").select(
        "object", "format", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("_records", "_valid")]
    )
    if has_parquet:
        _check_whole(lake, folders, counted)
    targets = files.select("dataset", "table", "contract").distinct().collect()  # few: the manifest's
    stage_and_quarantine(lake, checked, {tuple(t) for t in targets}, contracts)
    known = F.col("format").isNotNull()
    return formats.join(counted.drop("format"), "object", "left").select(
        "file_path", "format", F.when(known, F.col("_records")).alias("records"), F.when(known, F.col("_valid")).alias("valid_rows"),
        F.when(known, F.col("_records") - F.col("_valid")).alias("rejected_rows"),
    )


def _check_whole(lake: Lake, folders: Sequence[str], counted: DataFrame) -> None:
    """Fail if a Parquet file gave fewer records than its footer, which alone is read here, counts."""
    reader = lake.spark.read.option("recursiveFileLookup", True).option("ignoreCorruptFiles", True)
    footers = reader.schema("no_column string").parquet(*folders).select(_object()).groupBy("object").agg(F.count("*").alias("_said"))
    short = counted.filter("format = 'parquet'").join(footers, "object").filter("_records < _said")
    if damaged := short.select("object").limit(5).collect():
        raise DamagedFile(", ".join(r["object"] for r in damaged))
