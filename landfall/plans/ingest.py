"""Ingest jobs over the landed lines: routing, header checks, binding, validation, loads.

A load routes each changed file by the manifest, validates its lines against the contract
named by the file stem, appends the rejects to the shared quarantine log and then replaces
each target staging table once with the union of its files' valid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import month_start
from landfall.functions.text import strip_bom, trim_unicode
from landfall.operators import validation as v
from landfall.operators.contracts import (
    Contract,
    contract_specs,
    layer_columns,
    load_contracts,
)
from landfall.operators.joins import broadcast_if_bounded
from landfall.operators.routing import (
    latest_versions,
    missing_entries,
    newest_versions,
    route_landed_files,
    route_paths,
)
from landfall.plans.logs import LANDING_BUCKET
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import QUARANTINE_TABLE, Lake
from landfall.sources.tables import read_table

QUARANTINE_COLUMNS = ("table", "error", "file_path", "raw_row", "ingestion_ts")

MAX_NAMED_FILES = 5  # files that the error of a failed load names

FILE_HEADER_COLUMNS = ("file_path", "generation", "header", "undeclared", "repeated", "missing", "usable")


class IngestError(RuntimeError):
    """A changed file cannot be loaded; nothing was written."""


def _landing(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "landed_lines"),
        read_table(spark, tables_dir, "file_mappings"),
        read_table(spark, tables_dir, "field_contracts"),
    )


def headers_of(lines: DataFrame, manifest: DataFrame, field_contracts: DataFrame) -> DataFrame:
    """Header checks of every routed file version that has a contract.

    Only versions with a line 1 have a header, so routing starts from the header lines: a
    scan that reads one row per file version (row-group statistics skip the rest) instead
    of a distinct over the paths of every line.
    """
    paths = lines.filter(F.col("line_no") == 1).select("file_path").distinct()
    routes = route_paths(paths, manifest, field_contracts)
    return v.file_headers(lines, routes, contract_specs(field_contracts))


def route_landed_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, manifest, contracts = _landing(spark, tables_dir)
    return route_landed_files(lines, manifest, contracts)


def missing_expected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest entries no landed file routes to: expected files that never arrived.

    A landed path counts for the entry it routes to (its own path, or data/NAME for a file
    in one drop folder), so an alert names each csv_path with its dataset, table and
    position only when no version of any such file is among the landed lines.
    """
    return missing_entries(*_landing(spark, tables_dir))


def file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headers_of(*_landing(spark, tables_dir)).select(*FILE_HEADER_COLUMNS)


def bind_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, manifest, contracts = _landing(spark, tables_dir)
    heads = headers_of(lines, manifest, contracts).filter(F.col("usable"))
    return v.bound_fields(v.annotate(lines, heads, load_contracts(contracts)))


def load_lines(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Valid lines of files routed to ``table`` with the contract of the same name, typed."""
    lines, manifest, contracts = _landing(spark, tables_dir)
    heads = headers_of(lines, manifest, contracts).filter(
        F.col("usable") & (F.col("table") == table) & (F.col("contract") == table)
    )
    loaded = load_contracts(contracts)
    return v.typed_rows(v.annotate(lines, heads, loaded), loaded[table])


def load_transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_lines(spark, tables_dir, "transactions")


def load_customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_lines(spark, tables_dir, "customers")


def load_account_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_lines(spark, tables_dir, "accounts")


def routed_rejects(lines: DataFrame, manifest: DataFrame, field_contracts: DataFrame) -> DataFrame:
    """Rejected lines of every mapped file version that has a contract and a usable header."""
    heads = headers_of(lines, manifest, field_contracts).filter(F.col("usable") & F.col("mapped"))
    return v.rejected_rows(v.annotate(lines, heads, load_contracts(field_contracts)))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line with its file, table and reasons, stamped with one run time."""
    rejects = routed_rejects(*_landing(spark, tables_dir))
    return rejects.select(
        "table", "file_path", "generation", "line_no", "raw_line", "error",
        F.current_timestamp().alias("ingestion_ts"),
    )


def validation_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per (table, field, reason) over the rejected lines.

    A line yields each (field, reason) at most once, since contract field names are unique,
    so the failures of a group are also its distinct lines.
    """
    rejects = routed_rejects(*_landing(spark, tables_dir))
    failures = v.failures_of(rejects).select("table", "field", "reason")
    return failures.groupBy("table", "field", "reason").agg(
        F.count(F.lit(1)).alias("failures"), F.count(F.lit(1)).alias("lines")
    )


def version_outcomes(lines: DataFrame, manifest: DataFrame, field_contracts: DataFrame) -> DataFrame:
    """Per version of every file that has a contract: its route, header check and counts.

    ``data_lines`` counts every data line; ``valid_rows`` and ``rejected_rows`` are null for
    a version whose header is unusable, since its lines are never bound. Lines are counted
    per version on the map side, so only one row per version and task reaches the join.
    """
    heads = headers_of(lines, manifest, field_contracts)
    annotated = v.annotate(lines, heads, load_contracts(field_contracts))
    per_version = annotated.groupBy("file_path", "generation").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("valid")).alias("_valid"),
    )
    joined = heads.select("file_path", "generation", "usable", "mapped", "table").join(
        per_version, ["file_path", "generation"], "left"
    )
    data_lines = F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint")
    valid = F.when(F.col("usable"), F.coalesce(F.col("_valid"), F.lit(0))).cast("bigint")
    rejected = F.when(F.col("usable"), data_lines - F.coalesce(F.col("_valid"), F.lit(0))).cast("bigint")
    return joined.select(
        "file_path",
        "generation",
        "mapped",
        "table",
        "usable",
        data_lines.alias("data_lines"),
        valid.alias("valid_rows"),
        rejected.alias("rejected_rows"),
    )


def file_reject_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and rejected line counts per version of every file that has a contract."""
    outcomes = version_outcomes(*_landing(spark, tables_dir))
    rate = F.when(
        F.col("usable") & (F.col("data_lines") > 0), F.col("rejected_rows") / F.col("data_lines")
    )
    return outcomes.select(
        "file_path", "generation", "usable", "data_lines", "valid_rows", "rejected_rows",
        rate.alias("reject_rate"),
    )


def arrival_days(events: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """(file_path, generation, day): the UTC day each object version was finalised.

    Notifications are delivered at least once, so a version's day is that of its earliest
    finalise notification in the landing bucket; a version with none has no row.
    """
    return (
        events.filter((F.col("event_type") == F.lit("OBJECT_FINALIZE")) & (F.col("bucket") == F.lit(bucket)))
        .groupBy(F.col("name").alias("file_path"), "generation")
        .agg(F.to_date(F.min("object_ts")).alias("day"))
    )


def load_metrics_daily(spark: SparkSession, tables_dir: str, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Per arrival day and target table: files, lines read, valid and rejected lines.

    Every version of a file routed to a table with a contract counts, dated by its arrival
    notification (a null day when none came). ``unusable_files`` had a header the contract
    does not allow, so their lines were read but none was loaded or rejected;
    ``reject_share`` is rejected over checked lines.
    """
    lines, manifest, contracts = _landing(spark, tables_dir)
    outcomes = version_outcomes(lines, manifest, contracts).filter(F.col("mapped"))
    days = arrival_days(read_table(spark, tables_dir, "arrival_events"), bucket)
    dated = outcomes.join(days, ["file_path", "generation"], "left")
    metrics = dated.groupBy("day", "table").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("usable")).alias("unusable_files"),
        F.sum("data_lines").alias("lines_read"),
        F.coalesce(F.sum("valid_rows"), F.lit(0)).alias("valid_lines"),
        F.coalesce(F.sum("rejected_rows"), F.lit(0)).alias("rejected_lines"),
    )
    checked = F.col("valid_lines") + F.col("rejected_lines")
    return metrics.withColumn(
        "reject_share", F.when(checked > 0, F.col("rejected_lines") / checked)
    )


def latest_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_versions(read_table(spark, tables_dir, "landed_lines"))


def repeated_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines occurring at least twice within one file version (blank lines aside)."""
    lines = read_table(spark, tables_dir, "landed_lines")
    heads = lines.filter(F.col("line_no") == 1).select(
        "file_path", "generation", strip_bom(F.col("line")).alias("_header")
    )
    body = lines.filter((F.col("line_no") > 1) & (trim_unicode("line") != F.lit("")))
    body = body.join(broadcast_if_bounded(heads), ["file_path", "generation"], "left").filter(
        F.col("_header").isNull() | (F.col("line") != F.col("_header"))
    )
    return (
        body.groupBy("file_path", "generation", "line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .filter(F.col("copies") >= 2)
    )


def newest_rows(lines: DataFrame, manifest: DataFrame, field_contracts: DataFrame, table: str) -> DataFrame:
    """Valid rows of the newest version of every path routed to ``table``, as ``load_lines`` types them."""
    heads = headers_of(lines, manifest, field_contracts).filter(
        F.col("usable") & (F.col("table") == table) & (F.col("contract") == table)
    )
    heads = heads.join(newest_versions(lines), ["file_path", "generation"])
    loaded = load_contracts(field_contracts)
    return v.typed_rows(v.annotate(lines, heads, loaded), loaded[table])


def newest_transaction_rows(lines: DataFrame, manifest: DataFrame, field_contracts: DataFrame) -> DataFrame:
    return newest_rows(lines, manifest, field_contracts, "transactions")


def months_touched_by_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months holding at least one newly landed valid transaction; late rows keep their month."""
    rows = newest_transaction_rows(*_landing(spark, tables_dir))
    return rows.groupBy(month_start("transaction_dttm").alias("month_date")).agg(
        F.count(F.lit(1)).alias("new_rows"), F.countDistinct("file_path").alias("files")
    )


def create_layers(lake: Lake, field_contracts: DataFrame) -> None:
    """Create the four layers and an empty staging and curated table per contract."""
    lake.create_layers()
    for name, contract in load_contracts(field_contracts).items():
        for layer in ("staging", "curated"):
            lake.create_empty(layer, name, contract.schema())


def create_layer_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the layers in a new lake; return the columns of the tables created."""
    field_contracts = read_table(spark, tables_dir, "field_contracts")
    lake = Lake(spark, fresh_dir(spark, "layers"), suffix=f"_{run_suffix()}")
    create_layers(lake, field_contracts)
    return layer_columns(field_contracts)


def stage_and_quarantine(
    lake: Lake,
    annotated: DataFrame,
    targets: set[tuple[str, str, str]],
    contracts: dict[str, Contract],
    batch: str | None = None,
) -> None:
    """Append the rejected lines to the quarantine log, then replace each target once.

    ``targets`` are the (dataset, table, contract) that the lines are routed to; a table that
    several contracts feed takes the rows of all, with null for fields that a contract lacks. A
    target without valid rows keeps its table. With ``batch``, valid rows are added to the targets
    instead, and a batch that is loaded again under its name leaves log and targets as they are.
    """
    rejects = v.rejected_rows(annotated).select(
        "table", "error", "file_path", "raw_row", F.current_timestamp().alias("ingestion_ts")
    )
    append_rejects(lake, rejects, batch)
    by_table: dict[tuple[str, str], list[str]] = {}
    for dataset, table, contract in sorted(targets, key=lambda t: (-len(contracts[t[2]].fields), t)):
        by_table.setdefault((dataset, table), []).append(contract)
    for (dataset, table), names in by_table.items():
        routed = annotated.filter((F.col("dataset") == dataset) & (F.col("table") == table))
        parts = [v.typed_rows(routed, contracts[c]).drop("file_path", "generation", "line_no") for c in names]
        valid = parts[0]
        for part in parts[1:]:
            valid = valid.unionByName(part, allowMissingColumns=True)
        if valid.isEmpty():
            continue
        lake.create_layer(dataset)
        if batch is None:
            lake.replace(dataset, table, valid)
        else:
            lake.append(dataset, table, valid, batch=batch)


def load_usable_files(
    lake: Lake, lines: DataFrame, first_lines: DataFrame, routes: DataFrame, field_contracts: DataFrame, batch: str | None = None
) -> DataFrame:
    """Stage and quarantine the lines of all files that can be loaded; others are skipped.

    ``first_lines`` are the first lines of the file versions to load, and ``routes`` says where
    each path goes. A file that has no target or contract, or whose header names other fields, has
    no row in the result: ``file_path``, ``generation``, ``contract``, ``data_lines``, ``valid_rows``
    and ``rejected_rows``. ``batch`` is as for ``stage_and_quarantine``.
    """
    spark = lake.spark
    work = fresh_dir(spark, "load")
    contracts = load_contracts(field_contracts)
    v.file_headers(first_lines, routes, contract_specs(field_contracts)).filter("mapped AND usable").write.parquet(
        f"{work}/headers"
    )
    heads = spark.read.parquet(f"{work}/headers")
    v.outcome_columns(v.annotate(lines, heads, contracts)).write.parquet(f"{work}/lines")
    checked = spark.read.parquet(f"{work}/lines")
    targets = heads.select("dataset", "table", "contract").distinct().collect()  # few: the manifest's
    stage_and_quarantine(lake, checked, {tuple(t) for t in targets}, contracts, batch=batch)
    counts = checked.groupBy("file_path", "generation").agg(F.count("*").alias("_lines"), F.count_if("valid").alias("_valid"))
    data_lines, valid_rows = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("_lines", "_valid"))
    return heads.join(counts, ["file_path", "generation"], "left").select(
        "file_path", "generation", "contract", data_lines.alias("data_lines"), valid_rows.alias("valid_rows"),
        (data_lines - valid_rows).alias("rejected_rows"),
    )


def _problem() -> Column:
    """Why a file can't be loaded, from its route and header checks; null if it can."""
    return (
        F.when(~F.col("mapped"), "no manifest entry routes this file")
        .when(F.col("contract").isNull(), F.format_string("no contract named '%s'", "stem"))
        .when(F.col("generation").isNull(), "no landed lines")
        .when(
            ~F.col("usable"),
            F.format_string(
                "header has undeclared [%s] or repeated [%s] names",
                F.array_join("undeclared", ", "), F.array_join("repeated", ", "),
            ),
        )
    )


def ingest(
    lake: Lake,
    lines: DataFrame,
    manifest: DataFrame,
    field_contracts: DataFrame,
    changed_files: DataFrame | list[str],
) -> DataFrame:
    """Load the newest version of each changed file into staging; rejects to quarantine.

    ``changed_files`` are paths, or a table of them with a column ``file_path``. Fails before any
    write when a path is unmapped, has no contract, has no landed lines, or has a header with an
    undeclared or repeated name; the error names the first such files. Returns one row per path
    with its route and line counts. However many files there are, none of their names but those
    in an error reach the driver.
    """
    spark = lines.sparkSession
    if isinstance(changed_files, list):
        changed_files = spark.createDataFrame([(p,) for p in changed_files], "file_path string")
    wanted = changed_files.select("file_path").distinct()
    # Files that change together have similar paths, so their range spares most of the scan.
    first, last = wanted.agg(F.min("file_path"), F.max("file_path")).first()
    if first is None:
        raise IngestError("no changed files to load")
    near = lines.filter(F.col("file_path").between(first, last))
    path = fresh_dir(spark, "routes")
    route_paths(wanted, manifest, field_contracts).write.parquet(path)
    routes = spark.read.parquet(path)
    heads = near.filter("line_no = 1").join(newest_versions(near), ["file_path", "generation"])
    checks = v.file_headers(heads, routes, contract_specs(field_contracts)).select(
        "file_path", "generation", "usable", "undeclared", "repeated"
    )
    problems = routes.join(checks, "file_path", "left").select("file_path", _problem().alias("problem"))
    if bad := problems.dropna().orderBy("file_path").limit(MAX_NAMED_FILES).collect():
        raise IngestError("; ".join(f"{r['file_path']}: {r['problem']}" for r in bad))
    loaded = load_usable_files(lake, near, heads, routes, field_contracts)
    return loaded.join(routes.select("file_path", "dataset", "table"), "file_path").select(
        "file_path", "generation", "dataset", "table", "data_lines", "valid_rows", "rejected_rows"
    )


def loadable_paths(lines: DataFrame, manifest: DataFrame, field_contracts: DataFrame) -> DataFrame:
    """``file_path`` of each path whose newest version is mapped, has a contract and a usable header."""
    heads = headers_of(lines, manifest, field_contracts).join(newest_versions(lines), ["file_path", "generation"])
    return heads.filter(F.col("mapped") & F.col("usable")).select("file_path")


def newest_drops(lines: DataFrame, manifest: DataFrame, field_contracts: DataFrame) -> DataFrame:
    """Of the loadable paths that bring the same file to the same table, the one landed last.

    There is at most one for each manifest entry and contract, however many drops have landed.
    """
    heads = headers_of(lines, manifest, field_contracts).join(newest_versions(lines), ["file_path", "generation"])
    newest = (
        heads.filter(F.col("mapped") & F.col("usable"))
        .groupBy("dataset", "table", "stem")
        .agg(F.max(F.struct("generation", "file_path")).alias("_last"))
    )
    return newest.select("_last.file_path")


def ingest_changed_files(spark: SparkSession, tables_dir: str, changed_files: DataFrame | list[str] | None = None) -> DataFrame:
    """Load changed files into a new lake; by default every loadable landed path."""
    lines, manifest, contracts = _landing(spark, tables_dir)
    if changed_files is None:
        changed_files = loadable_paths(lines, manifest, contracts)
    lake = Lake(spark, fresh_dir(spark, "ingest"), suffix=f"_{run_suffix()}")
    return ingest(lake, lines, manifest, contracts, changed_files)


def append_rejects(lake: Lake, rejects: DataFrame, batch: str | None = None) -> None:
    """Append rejects to the shared log; rows already there are never rewritten.

    Rejects appended again under the same ``batch`` name count once.
    """
    lake.create_layers()
    lake.append("quarantine", QUARANTINE_TABLE, rejects.select(*QUARANTINE_COLUMNS), batch=batch)


def append_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start a lake from the existing reject log, append this run's rejects, read the log."""
    lines, manifest, contracts = _landing(spark, tables_dir)
    lake = Lake(spark, fresh_dir(spark, "quarantine"), suffix=f"_{run_suffix()}")
    append_rejects(lake, read_table(spark, tables_dir, "quarantine_log"))
    rejects = routed_rejects(lines, manifest, contracts).select(
        "table", "error", "file_path", "raw_row",
        F.current_timestamp().alias("ingestion_ts"),
    )
    append_rejects(lake, rejects)
    return lake.read("quarantine", QUARANTINE_TABLE).select(*QUARANTINE_COLUMNS)
