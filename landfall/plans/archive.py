"""Keep every landed object after its load, in one of three areas, packed and restorable.

The areas are tables of lines in the ``landing`` database: ``raw`` holds objects that wait for a
manifest entry, a contract or a mended header, ``processed`` those that were loaded, and
``archived`` those that a newer generation replaced. Objects are packed together by range of their
paths, so many small ones share a file and a very large one is spread over several.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.joins import broadcast_if_bounded
from landfall.plans.nested import load_nested_folders
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import Lake
from landfall.sources.tables import read_table

LAYER = "landing"
AREAS = ("archived", "processed", "raw")

_OBJECT = ["file_path", "generation"]
_LINE = [*_OBJECT, "line_no", "line"]


def held_lines(lake: Lake) -> DataFrame:
    """The lines of all areas, each with its ``area``."""
    areas = [lake.read(LAYER, area).select(*_LINE, F.lit(area).alias("area")) for area in AREAS]
    return reduce(DataFrame.union, areas)


def restore_object(lake: Lake, file_path: str, generation: int) -> DataFrame:
    """The lines of one object as they landed: ``line_no`` and ``line``, in order."""
    lines = held_lines(lake).filter((F.col("file_path") == file_path) & (F.col("generation") == generation))
    # After a move that broke off, an object is whole in two areas; the next move mends that.
    found = lines.agg(F.min("area")).first()[0]
    return lines.filter(F.col("area") == found).select("line_no", "line").orderBy("line_no")


def archive_objects(lake: Lake, landed: DataFrame, loads: DataFrame) -> int:
    """File new objects, and move those whose state changed; returns how many were written.

    ``landed`` has the lines of new objects; those that an area holds already are not taken twice.
    ``loads`` is the result of a load: ``file_path``, ``generation`` and ``valid_rows``, null where
    the file was skipped. An object that the load doesn't name stays where it is, or waits in
    ``raw``, until a newer generation of its path lands.

    An object is written to its new area before it leaves the old one, and each of these steps
    takes effect as a whole. So a run that breaks off loses nothing, and the next one completes it.
    """
    spark = lake.spark
    lake.create_layer(LAYER)
    for area in AREAS:
        lake.create_empty(LAYER, area, landed.select(*_LINE).schema)
    held = held_lines(lake).groupBy(*_OBJECT).agg(F.collect_set("area").alias("held"))
    objects = landed.select(*_OBJECT).distinct().join(held, _OBJECT, "full")
    newest = objects.groupBy("file_path").agg(F.max("generation").alias("newest"))
    loaded = loads.select(*_OBJECT, F.col("valid_rows").isNotNull().alias("loaded"))
    was_loaded = F.coalesce("loaded", F.array_contains("held", "processed"), F.lit(False))
    area = F.when(F.col("generation") < F.col("newest"), "archived").when(was_loaded, "processed").otherwise("raw")
    path = fresh_dir(spark, "moves")
    (
        objects.join(newest, "file_path").join(loaded, _OBJECT, "left")
        .select(*_OBJECT, F.coalesce("held", F.array().cast("array<string>")).alias("held"), area.alias("to"))
        .filter(F.col("held") != F.array("to"))
        .write.parquet(path)
    )
    moves = spark.read.parquet(path)
    arriving = moves.filter(~F.array_contains("held", F.col("to")))
    sources = {name: lake.read(LAYER, name) for name in AREAS} | {None: landed}
    counts = {r["to"]: r["count"] for r in arriving.groupBy("to").count().collect()}
    for name in counts:
        wanted = arriving.filter(F.col("to") == name).withColumn("from", F.array_min("held"))
        parts = [
            rows.select(*_LINE).join(
                broadcast_if_bounded(wanted.filter(F.col("from").eqNullSafe(F.lit(source))).select(*_OBJECT)), _OBJECT, "left_semi"
            )
            for source, rows in sources.items()
        ]
        lake.append(LAYER, name, _packed(reduce(DataFrame.union, parts)))
    leaving = moves.select(*_OBJECT, F.explode(F.array_remove("held", F.col("to"))).alias("area"))
    for (name,) in leaving.select("area").distinct().collect():
        gone = broadcast_if_bounded(leaving.filter(F.col("area") == name).select(*_OBJECT))
        lake.replace(LAYER, name, _packed(lake.read(LAYER, name).join(gone, _OBJECT, "left_anti").select(*_LINE)))
    return sum(counts.values())


def _packed(lines: DataFrame) -> DataFrame:
    order = [*_OBJECT, "line_no"]
    return lines.repartitionByRange(*order).sortWithinPartitions(*order)


def archive_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the nested folders, then file each object: its area, number of lines and bytes."""
    lines, manifest, contracts = (read_table(spark, tables_dir, n) for n in ("nested_lines", "file_mappings", "field_contracts"))
    lake = Lake(spark, fresh_dir(spark, "archive"), suffix=f"_{run_suffix()}")
    archive_objects(lake, lines, load_nested_folders(lake, lines, manifest, contracts))
    return held_lines(lake).groupBy(*_OBJECT, "area").agg(
        F.count("*").alias("lines"), F.sum(F.octet_length("line") + F.lit(1)).alias("bytes")
    )
