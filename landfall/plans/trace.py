"""The audit trail of a load: where every landed line ended up."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import validation as v
from landfall.operators.contracts import contract_specs, load_contracts
from landfall.operators.joins import broadcast_if_bounded
from landfall.operators.quality import CUSTOMERS_GATE, TRANSACTIONS_GATE, with_failed_checks
from landfall.operators.routing import newest_versions, route_nested_paths
from landfall.plans.quality import run_date
from landfall.session import fresh_dir
from landfall.sources.tables import read_table

GATES = {"customers": CUSTOMERS_GATE, "transactions": TRANSACTIONS_GATE}  # by contract

_VERSION = ["file_path", "generation"]
_TRACE = [*_VERSION, "line_no", "dataset", "table", "outcome"]


def trace_lines(
    lines: DataFrame, manifest: DataFrame, field_contracts: DataFrame, as_of: str | dt.date | None = None
) -> DataFrame:
    """One row per line: the ``dataset`` and ``table`` of its path, and its ``outcome``.

    The outcome is the first of these that holds:

    * ``unmapped``: no manifest entry fits the path;
    * ``superseded``: the path has a newer generation;
    * ``skipped``: the path has no contract, or the file's header can't be used;
    * ``header``: the first line, or a copy of it;
    * ``rejected``: the line breaks its contract;
    * ``blocking``: it is valid, but would make the quality gate of its target table fail;
    * ``staged``: it is loaded and fit for promotion.

    What happens to a whole file is settled in a table of one row per file, so only the valid
    lines of gated tables are shuffled, by their ids.
    """
    spark = lines.sparkSession
    work = fresh_dir(spark, "trace")
    contracts = load_contracts(field_contracts)
    newest = newest_versions(lines)
    route_nested_paths(newest.select("file_path"), manifest, field_contracts).write.parquet(f"{work}/routes")
    routes = spark.read.parquet(f"{work}/routes")
    first = lines.filter("line_no = 1").join(newest, _VERSION)
    v.file_headers(first, routes, contract_specs(field_contracts)).filter("mapped AND usable").write.parquet(f"{work}/heads")
    heads = spark.read.parquet(f"{work}/heads")

    of_file = (
        F.when(~F.col("mapped"), "unmapped")
        .when(F.col("generation") < F.col("_newest"), "superseded")
        .when(F.col("header_line").isNull(), "skipped")
    )
    files = (
        lines.select(*_VERSION).distinct()
        .join(newest.withColumnRenamed("generation", "_newest"), "file_path")
        .join(routes.select("file_path", "dataset", "table", "mapped"), "file_path")
        .join(heads.select(*_VERSION, "header_line"), _VERSION, "left")
        .select(*_VERSION, "dataset", "table", "header_line", of_file.alias("_file"))
    )
    is_header = (F.col("line_no") == 1) | (F.col("line") == F.col("header_line"))
    not_data = (
        lines.join(broadcast_if_bounded(files), _VERSION)
        .withColumn("outcome", F.coalesce("_file", F.when(is_header, "header")))
        .filter("outcome is not null")
    )

    v.outcome_columns(v.annotate(lines, heads, contracts)).write.parquet(f"{work}/lines")
    checked = spark.read.parquet(f"{work}/lines")
    ungated = ~F.col("valid") | ~F.col("contract").isin(*GATES)
    plain = checked.filter(ungated).withColumn("outcome", F.when(F.col("valid"), "staged").otherwise("rejected"))
    traced = [not_data.select(*_TRACE), plain.select(*_TRACE)]
    targets = heads.filter(F.col("contract").isin(*GATES)).select("dataset", "table", "contract").distinct()
    for dataset, table, contract in targets.collect():  # few: the manifest's
        routed = checked.filter((F.col("dataset") == dataset) & (F.col("table") == table))
        rows = with_failed_checks(v.typed_rows(routed, contracts[contract]), GATES[contract], as_of)
        outcome = F.when(F.size("failed") > 0, "blocking").otherwise("staged")
        traced.append(rows.select(*_VERSION, "line_no", F.lit(dataset), F.lit(table), outcome))
    return reduce(DataFrame.union, traced)


def trace_landed_lines(spark: SparkSession, tables_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """The outcome of every line of the flat and the nested landing folders."""
    flat, nested, manifest, contracts = (
        read_table(spark, tables_dir, name) for name in ("landed_lines", "nested_lines", "file_mappings", "field_contracts")
    )
    return trace_lines(flat.unionByName(nested), manifest, contracts, run_date(spark, as_of))
