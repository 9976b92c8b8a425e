"""Loads of objects from nested folders, also of files whose columns changed over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import strip_bom
from landfall.operators.routing import newest_versions, route_nested_paths
from landfall.plans.ingest import load_usable_files
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import Lake
from landfall.sources.tables import read_table


def _newest_first_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newest generation of each path, and the first lines of those file versions."""
    newest = newest_versions(lines)
    return newest, lines.filter("line_no = 1").join(newest, ["file_path", "generation"])


def load_nested_folders(lake: Lake, lines: DataFrame, manifest: DataFrame, field_contracts: DataFrame) -> DataFrame:
    """Load the newest version of each path, routed through the manifest at any folder depth.

    Returns one row per path: ``generation``, its target ``dataset`` and ``table``, ``contract``,
    ``valid_rows`` and ``rejected_rows``. A file that is unmapped, has no contract or names other
    fields in its header is skipped and has no counts.
    """
    newest, first = _newest_first_lines(lines)
    routes = route_nested_paths(newest.select("file_path"), manifest, field_contracts)
    loaded = load_usable_files(lake, lines, first, routes, field_contracts).drop("contract", "generation")
    return newest.join(routes, "file_path").join(loaded, "file_path", "left").select(
        "file_path", "generation", "dataset", "table", "contract", "valid_rows", "rejected_rows"
    )


def lowest_fitting_version(first_lines: DataFrame, versions: DataFrame) -> DataFrame:
    """``version``: the lowest of each file's ``contract`` that declares every name of its header.

    ``first_lines`` has ``contract`` beside the columns of lines; ``versions`` is a table of field
    contracts with a column ``version``. Order doesn't count, but case does. ``version`` is null
    where the header repeats a name or no version has all of its names.
    """
    declared = versions.groupBy("contract", "version").agg(F.collect_set("name").alias("_declared"))
    header = F.split(strip_bom(F.col("line")), ",", -1)
    named = first_lines.withColumn("_header", header).join(F.broadcast(declared), "contract", "left")
    once = F.size(F.array_distinct("_header")) == F.size("_header")
    fits = once & (F.size(F.array_except("_header", "_declared")) == 0)
    return named.groupBy("file_path", "generation", "contract").agg(F.min(F.when(fits, F.col("version"))).alias("version"))


def load_by_contract_version(lake: Lake, lines: DataFrame, manifest: DataFrame, versions: DataFrame) -> DataFrame:
    """Load files whose columns changed over time, each by the version of the contract it fits.

    ``versions`` is a table of field contracts with a column ``version``; a field has one type in
    all versions. A file's contract is the one named like the table that its path is routed to,
    whatever the file is called. Targets hold
    the rows of all versions, with null for fields that a version lacks. Returns one row per path
    routed to a table with a contract; ``version`` and counts are null for a file that fits none.
    """
    newest, first = _newest_first_lines(lines)
    named = versions.select(F.col("contract").alias("table")).distinct()
    routes = route_nested_paths(newest.select("file_path"), manifest, versions.drop("version"))
    routes = routes.join(F.broadcast(named), "table").withColumn("contract", F.col("table"))
    path = fresh_dir(lake.spark, "contract-versions")
    lowest_fitting_version(first.join(routes.select("file_path", "contract"), "file_path"), versions).write.parquet(path)
    fitted = lake.spark.read.parquet(path)

    def of_version(contract: str) -> Column:
        return F.concat_ws(" version ", contract, "version")

    one_each = versions.withColumn("contract", of_version("contract")).drop("version")
    chosen = fitted.dropna(subset=["version"]).select("file_path", of_version("contract").alias("contract"))
    loaded = load_usable_files(lake, lines, first, routes.drop("contract").join(chosen, "file_path"), one_each)
    return fitted.join(loaded.drop("contract", "generation"), "file_path", "left").select(
        "file_path", "generation", "contract", F.col("version").cast("int").alias("version"), "valid_rows", "rejected_rows"
    )


def ingest_nested_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, manifest, contracts = (read_table(spark, tables_dir, n) for n in ("nested_lines", "file_mappings", "field_contracts"))
    lake = Lake(spark, fresh_dir(spark, "nested"), suffix=f"_{run_suffix()}")
    return load_nested_folders(lake, lines, manifest, contracts)
