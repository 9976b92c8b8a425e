"""Incremental refresh of the monthly report, the full run, and user-supplied steps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import month_start
from landfall.operators import quality as q
from landfall.operators import spend
from landfall.operators.cleaning import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS, clean_customers, clean_transactions
from landfall.plans import ingest as ingest_jobs
from landfall.plans.quality import promote_customers, promote_transactions, run_date
from landfall.plans.reports import (
    MONTHLY_SPEND_COLUMNS,
    TOP_CUSTOMERS_VIEW,
    publish_top_customers_view,
    write_monthly_spend,
)
from landfall.session import fresh_dir, run_suffix, shared_dir
from landfall.sources.lake import Lake
from landfall.sources.tables import read_table

# Months are few (one per calendar month of history), so the driver may hold their list.
MAX_CHANGED_MONTHS = 100_000

STEPS_DIR = Path(__file__).with_name("steps")


# -- incremental refresh ------------------------------------------------------------------

def clustered(report: DataFrame) -> DataFrame:
    return report.repartitionByRange("month_date", "customer_id").sortWithinPartitions(
        "month_date", "customer_id"
    )


def write_report(report: DataFrame, path: str) -> None:
    """Write the whole month-partitioned report to ``path``."""
    clustered(report).write.mode("overwrite").partitionBy("month_date").parquet(path)


def changed_months(new_rows: DataFrame) -> list[dt.date]:
    months = (
        new_rows.select(month_start("transaction_dttm").alias("m")).distinct()
        .limit(MAX_CHANGED_MONTHS + 1).collect()
    )
    if len(months) > MAX_CHANGED_MONTHS:
        raise ValueError("more changed months than a calendar can hold")
    return sorted(r["m"] for r in months)


def in_months(ts: str, months: list[dt.date]):
    """Rows whose timestamp falls in one of ``months``; the outer range reaches the scan.

    The bounds are dates that Spark casts in the session's zone; times made in Python would be
    read in the machine's.
    """
    last = months[-1]
    wanted = (F.col(ts) >= F.lit(months[0]).cast("timestamp")) & month_start(ts).isin(months)
    if last >= dt.date(dt.MAXYEAR, 12, 1):  # no later month to end before
        return wanted
    after_last = dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    return wanted & (F.col(ts) < F.lit(after_last).cast("timestamp"))


def refresh_months(
    report_path: str,
    transactions: DataFrame,
    new_rows: DataFrame,
    customers: DataFrame,
) -> list[dt.date]:
    """Recompute only the months that ``new_rows`` touch and overwrite just those partitions.

    ``transactions`` are the rows already reported; the new rows are added to them. Other
    month partitions keep their files.
    """
    # The new rows name the months and then join the rewrite; checkpointing them into the
    # shared folder validates the landed lines once and cuts the lineage between the two.
    shared_dir(new_rows.sparkSession)
    new_rows = new_rows.checkpoint()
    months = changed_months(new_rows)
    if not months:
        return []
    rows = transactions.select(*TRANSACTION_COLUMNS).unionByName(new_rows.select(*TRANSACTION_COLUMNS))
    affected = rows.filter(in_months("transaction_dttm", months))
    report = spend.monthly_spend(affected, customers).select(*MONTHLY_SPEND_COLUMNS)
    (
        clustered(report)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_date")
        .parquet(report_path)
    )
    return months


def refresh_monthly_spend_for_changed_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the report from the staged tables, then fold in the newest landed files."""
    transactions = read_table(spark, tables_dir, "staged_transactions")
    customers = read_table(spark, tables_dir, "staged_customers")
    path = fresh_dir(spark, "monthly-spend-refresh")
    write_report(spend.monthly_spend(transactions, customers).select(*MONTHLY_SPEND_COLUMNS), path)
    lines, manifest, contracts = (
        read_table(spark, tables_dir, n) for n in ("landed_lines", "file_mappings", "field_contracts")
    )
    new_rows = ingest_jobs.newest_transaction_rows(lines, manifest, contracts)
    refresh_months(path, transactions, new_rows, customers)
    return spark.read.parquet(path).select(*MONTHLY_SPEND_COLUMNS)


# -- user-supplied steps ------------------------------------------------------------------

CleanStep = Callable[[DataFrame], DataFrame] | str


def latest_customer_versions(staged: DataFrame) -> DataFrame:
    """Keep one row per customer id: the version with the latest valid_from_dttm.

    Grouped with max_by, which combines on the map side, so an id with many versions never
    gathers its rows in one task.
    """
    order = F.struct("valid_from_dttm", *[c for c in CUSTOMER_COLUMNS if c != "valid_from_dttm"])
    latest = staged.groupBy("customer_id").agg(F.max_by(F.struct(*CUSTOMER_COLUMNS), order).alias("_r"))
    return latest.select("_r.*")


def read_step(name: str) -> str:
    """SQL text of a bundled step."""
    return (STEPS_DIR / f"{name}.sql").read_text()


# Example clean steps by staged table name: a function, or SQL over the view ``staged``.
EXAMPLE_CLEAN_STEPS: dict[str, CleanStep] = {
    "customers": latest_customer_versions,
    "transactions": read_step("transactions_clean"),
}


def apply_clean_step(spark: SparkSession, table: str, staged: DataFrame, steps: dict[str, CleanStep]) -> DataFrame:
    """Run the step registered for ``table``; tables without a step pass unchanged."""
    step = steps.get(table)
    if step is None:
        return staged
    if callable(step):
        return step(staged)
    view = f"staged_{table}_{run_suffix()}"
    staged.createOrReplaceTempView(view)
    stepped = spark.sql(step, args={"staged": view})
    spark.catalog.dropTempView(view)  # the result no longer needs the name
    return stepped


def custom_clean_step(spark: SparkSession, tables_dir: str, as_of=None, steps: dict[str, CleanStep] | None = None) -> DataFrame:
    """Run each staged table's clean step, then report its gate on the stepped rows."""
    steps = EXAMPLE_CLEAN_STEPS if steps is None else steps
    reports = []
    for table, gate in (("customers", q.CUSTOMERS_GATE), ("transactions", q.TRANSACTIONS_GATE)):
        staged = read_table(spark, tables_dir, f"staged_{table}")
        stepped = apply_clean_step(spark, table, staged, steps)
        reports.append(
            q.gate_report(stepped, gate, run_date(spark, as_of)).select(F.lit(table).alias("table"), "*")
        )
    return reports[0].unionByName(reports[1])


def run_analysis_step(
    spark: SparkSession,
    sql: str,
    inputs: dict[str, DataFrame],
    lake: Lake | None = None,
    name: str | None = None,
) -> DataFrame:
    """Run a user report over named inputs; with a lake, keep it as an analysis table.

    ``sql`` names its inputs as ``IDENTIFIER(:name)``; each input is bound to a temporary
    view. With ``lake`` and ``name`` the result replaces an analysis table.
    """
    args = {}
    for key, df in inputs.items():
        view = f"{key}_{run_suffix()}"
        df.createOrReplaceTempView(view)
        args[key] = view
    result = spark.sql(sql, args=args)
    for view in args.values():  # the result no longer needs the names
        spark.catalog.dropTempView(view)
    if name is None or lake is None:
        return result
    lake.replace("analysis", name, result)
    return lake.read("analysis", name)


def publish_analysis_view(lake: Lake, sql: str, inputs: dict[str, str], name: str) -> DataFrame:
    """Keep a user report as an analysis view, which follows later changes to its inputs.

    ``sql`` is written as for ``run_analysis_step``; ``inputs`` gives each name's table in SQL.
    """
    for key, table in inputs.items():
        sql = sql.replace(f"IDENTIFIER(:{key})", table)
    lake.publish("analysis", name, sql)
    return lake.read("analysis", name)


def custom_analysis_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the bundled example report (spend per city and category) over cleaned tables."""
    lake = Lake(spark, fresh_dir(spark, "analysis-step"), suffix=f"_{run_suffix()}")
    lake.create_layers()
    inputs = {
        "customers": clean_customers(read_table(spark, tables_dir, "staged_customers")),
        "transactions": clean_transactions(read_table(spark, tables_dir, "staged_transactions")),
    }
    return run_analysis_step(
        spark, read_step("city_category_spend"), inputs, lake=lake, name="city_category_spend"
    )


# -- the full run -------------------------------------------------------------------------

def full_refresh(spark: SparkSession, tables_dir: str, as_of=None, lake: Lake | None = None) -> DataFrame:
    """Ingest the newest drop of every landed file, gate and curate both tables, then report.

    Returns one row per step with its outcome. A failed gate leaves that curated table as it
    was, and skips the reports that read it, which also stay as they were. ``lake`` is a new one
    by default; the tables' versions before the last two are removed from it.
    """
    lines, manifest, contracts = (
        read_table(spark, tables_dir, n) for n in ("landed_lines", "file_mappings", "field_contracts")
    )
    lake = lake or Lake(spark, fresh_dir(spark, "full-refresh"), suffix=f"_{run_suffix()}")
    ingest_jobs.create_layers(lake, contracts)
    loaded = ingest_jobs.ingest(lake, lines, manifest, contracts, ingest_jobs.newest_drops(lines, manifest, contracts))
    steps = [("ingest", r["file_path"], True, None, r["valid_rows"]) for r in loaded.collect()]
    as_of = run_date(spark, as_of)
    failed = []
    for table, promoter in (("customers", promote_customers), ("transactions", promote_transactions)):
        result = promoter(lake, lake.read("staging", table), as_of, raise_on_failure=False)
        steps.append(("curate", table, result.passed, result.message, None))
        failed += [] if result.passed else [table]

    def report(name: str, sources: tuple[str, ...], write: Callable[[], object]) -> None:
        stale = [t for t in sources if t in failed]
        if not stale:
            write()
        message = f"Skipped: {' and '.join(stale)} failed the gate" if stale else None
        steps.append(("analysis", name, not stale, message, None))

    def monthly() -> None:
        spent = spend.monthly_spend(lake.read("curated", "transactions"), lake.read("curated", "customers"))
        write_monthly_spend(lake, spent.select(*MONTHLY_SPEND_COLUMNS))

    report("customer_monthly_spend", ("customers", "transactions"), monthly)
    report(
        TOP_CUSTOMERS_VIEW, ("transactions",),
        lambda: publish_top_customers_view(lake, lake.name("curated", "transactions")),
    )
    lake.expire_versions()
    return spark.createDataFrame(
        steps, "step string, target string, passed boolean, message string, rows bigint"
    )
