"""Routing landed objects to target tables and contracts, and picking file versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import path_stem
from landfall.operators.contracts import contract_names
from landfall.operators.joins import broadcast_if_bounded

# A path directly inside one drop folder under data/, e.g. data/drop-20240305/x.csv.
DROP_FOLDER_PATTERN = r"^data/[^/]+/[^/]+$"


# A manifest lists routes, not data; up to this many entries are read on the driver.
MAX_DRIVER_MANIFEST = 100_000


def first_entries(manifest: DataFrame) -> DataFrame:
    """One manifest entry per csv_path: the one with the lowest position wins."""
    return manifest.groupBy("csv_path").agg(
        F.min_by(F.struct("dataset", "table"), "position").alias("_entry")
    )


def routing_entries(manifest: DataFrame) -> DataFrame:
    """``first_entries`` ready to broadcast.

    A manifest of at most ``MAX_DRIVER_MANIFEST`` entries is read once and becomes a local
    relation of known size; a larger one is aggregated by Spark and broadcast only behind
    the row-count check.
    """
    rows = (
        manifest.select("csv_path", "dataset", "table", "position")
        .limit(MAX_DRIVER_MANIFEST + 1)
        .collect()
    )
    if len(rows) > MAX_DRIVER_MANIFEST:
        return broadcast_if_bounded(first_entries(manifest))
    best: dict = {}
    for r in rows:
        held = best.get(r["csv_path"])
        if held is None or r["position"] < held["position"]:
            best[r["csv_path"]] = r
    local = manifest.sparkSession.createDataFrame(
        [(path, (r["dataset"], r["table"])) for path, r in best.items()],
        "csv_path string, _entry struct<dataset: string, table: string>",
    )
    return F.broadcast(local)


def route_paths(paths: DataFrame, manifest: DataFrame, contracts: DataFrame) -> DataFrame:
    """Target table and contract of each distinct ``file_path``.

    The route key is the path itself when the manifest names it exactly; otherwise a path
    inside one drop folder (data/FOLDER/NAME) routes as data/NAME. Matching is exact and
    case-sensitive. The contract is the file stem when a contract of that name exists.
    """
    entries = routing_entries(manifest)
    exact = entries.select(F.col("csv_path").alias("file_path"), F.col("_entry").alias("_exact"))
    folded = entries.select(F.col("csv_path").alias("_key"), F.col("_entry").alias("_folded"))
    names = F.broadcast(contract_names(contracts).select(F.col("contract").alias("_contract")))
    keyed = paths.join(exact, "file_path", "left").withColumn(
        "_key",
        F.when(
            F.col("_exact").isNull() & F.col("file_path").rlike(DROP_FOLDER_PATTERN),
            F.concat(F.lit("data/"), F.substring_index("file_path", "/", -1)),
        ),
    )
    routed = keyed.join(folded, "_key", "left").withColumn(
        "_entry", F.coalesce("_exact", "_folded")
    ).withColumn("stem", path_stem("file_path"))
    with_contract = routed.join(names, routed["stem"] == names["_contract"], "left")
    route_key = F.when(F.col("_exact").isNotNull(), F.col("file_path")).when(
        F.col("_folded").isNotNull(), F.col("_key")
    )
    return with_contract.select(
        "file_path",
        F.col("_entry.dataset").alias("dataset"),
        F.col("_entry.table").alias("table"),
        F.col("_entry").isNotNull().alias("mapped"),
        "stem",
        F.col("_contract").alias("contract"),
        route_key.alias("route_key"),
    )


ROUTE_COLUMNS = ("file_path", "dataset", "table", "mapped", "stem", "contract")


def route_landed_files(lines: DataFrame, manifest: DataFrame, contracts: DataFrame) -> DataFrame:
    """Route every distinct path of the landed lines."""
    return route_paths(lines.select("file_path").distinct(), manifest, contracts).select(*ROUTE_COLUMNS)


def route_nested_paths(paths: DataFrame, manifest: DataFrame, contracts: DataFrame) -> DataFrame:
    """Target table and contract of each distinct ``file_path``, at any folder depth.

    A manifest entry fits a path that equals it, or that becomes equal when some whole folders
    between ``data/`` and the file name are left out. Of several that fit, the one that keeps most
    folders wins, then the lowest position. Columns are those of ``ROUTE_COLUMNS``.

    Paths meet only the entries with their own file name.
    """

    def folders(path: str):
        parts = F.split(path, "/", -1)
        return F.slice(parts, 1, F.size(parts) - 1)

    name = F.substring_index(F.col("file_path"), "/", -1)
    entries = manifest.select(
        "csv_path", "dataset", "table", "position",
        F.substring_index("csv_path", "/", -1).alias("_name"), folders("csv_path").alias("_kept"),
    )
    # Folders of the entry found so far, in order, among those of the path.
    found = F.aggregate(
        folders("file_path"), F.lit(0), lambda n, folder: F.when(F.get("_kept", n) == folder, n + 1).otherwise(n)
    )
    nested = F.col("file_path").startswith("data/") & F.col("csv_path").startswith("data/")
    fits = (F.col("file_path") == F.col("csv_path")) | (nested & (found == F.size("_kept")))
    best = (
        paths.select("file_path", name.alias("_name")).join(broadcast_if_bounded(entries), "_name").filter(fits)
        .groupBy("file_path")
        .agg(F.max_by(F.struct("dataset", "table"), F.struct(F.size("_kept"), -F.col("position"))).alias("_entry"))
    )
    names = F.broadcast(contract_names(contracts).withColumn("stem", F.col("contract")))
    return (
        paths.join(best, "file_path", "left").withColumn("stem", path_stem("file_path")).join(names, "stem", "left")
        .select("file_path", "_entry.dataset", "_entry.table", F.isnotnull("_entry").alias("mapped"), "stem", "contract")
    )


def missing_entries(lines: DataFrame, manifest: DataFrame, contracts: DataFrame) -> DataFrame:
    """Manifest entries (one per csv_path, lowest position) that no landed path routes to.

    The landed paths are reduced to their distinct route keys before they meet the
    manifest, so the anti-join compares two tables of at most one row per file.
    """
    keys = (
        route_paths(lines.select("file_path").distinct(), manifest, contracts)
        .filter(F.col("route_key").isNotNull())
        .select(F.col("route_key").alias("csv_path"))
        .distinct()
    )
    entries = first_entries(manifest).select(
        "csv_path",
        F.col("_entry.dataset").alias("dataset"),
        F.col("_entry.table").alias("table"),
    )
    positions = manifest.groupBy("csv_path").agg(F.min("position").alias("position"))
    return entries.join(keys, "csv_path", "left_anti").join(positions, "csv_path")


def latest_versions(lines: DataFrame) -> DataFrame:
    """Per path: newest generation, number of generations, and line count of the newest.

    Lines are first counted per (path, generation), a table with one row per object
    version, so the second step never sees individual lines.
    """
    per_version = lines.groupBy("file_path", "generation").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    return per_version.groupBy("file_path").agg(
        F.max("generation").alias("generation"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by("_lines", "generation").alias("lines"),
    )


def newest_versions(lines: DataFrame) -> DataFrame:
    """(file_path, generation) of the newest version of every path."""
    return lines.groupBy("file_path").agg(F.max("generation").alias("generation"))
