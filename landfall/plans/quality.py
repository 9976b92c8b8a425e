"""Quality jobs over the staged tables: gate reports, failing rows, duplicates, profiles,
and promotion of a staged table to the curated layer.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import has_outer_whitespace, record_text
from landfall.operators import quality
from landfall.operators.cleaning import (
    CUSTOMER_COLUMNS,
    TRANSACTION_COLUMNS,
    clean_customers,
    clean_transactions,
)
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import QUARANTINE_TABLE, Lake
from landfall.sources.tables import read_table

# Run date of the checks when none is given: the close of the loaded period. A session can
# override it with the setting below, and callers can pass ``as_of`` directly.
DEFAULT_AS_OF = "2025-12-31"
AS_OF_SETTING = "landfall.as_of"

PAIRS_PER_TASK = 4_000_000  # values that one task of a column profile tells apart, about 600 MB


def run_date(spark: SparkSession, as_of: str | dt.date | None = None) -> str | dt.date:
    if as_of is not None:
        return as_of
    return spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF)


def customers_gate_report(
    spark: SparkSession, tables_dir: str, as_of: str | dt.date | None = None
) -> DataFrame:
    staged = read_table(spark, tables_dir, "staged_customers")
    return quality.gate_report(staged, quality.CUSTOMERS_GATE, run_date(spark, as_of))


def transactions_gate_report(
    spark: SparkSession, tables_dir: str, as_of: str | dt.date | None = None
) -> DataFrame:
    staged = read_table(spark, tables_dir, "staged_transactions")
    return quality.gate_report(staged, quality.TRANSACTIONS_GATE, run_date(spark, as_of))


def gate_failing_customer_rows(
    spark: SparkSession, tables_dir: str, as_of: str | dt.date | None = None
) -> DataFrame:
    staged = read_table(spark, tables_dir, "staged_customers")
    return quality.failing_rows(
        staged,
        quality.CUSTOMERS_GATE,
        keep=["customer_id", "valid_from_dttm", "date_of_birth"],
        flag_names={"duplicate_ids": "duplicate_id"},
        as_of=run_date(spark, as_of),
    )


def gate_failing_transaction_rows(
    spark: SparkSession, tables_dir: str, as_of: str | dt.date | None = None
) -> DataFrame:
    staged = read_table(spark, tables_dir, "staged_transactions")
    return quality.failing_rows(
        staged,
        quality.TRANSACTIONS_GATE,
        keep=["transaction_id", "customer_id", "transaction_dttm", "amount"],
        flag_names={"duplicate_ids": "duplicate_id", "future_transaction_dttm": "future_dttm"},
        as_of=run_date(spark, as_of),
    )


def future_dated_transactions(
    spark: SparkSession, tables_dir: str, as_of: str | dt.date | None = None
) -> DataFrame:
    staged = read_table(spark, tables_dir, "staged_transactions")
    return quality.future_rows(staged, "transaction_dttm", run_date(spark, as_of)).select(
        *TRANSACTION_COLUMNS
    )


def duplicate_ids(df: DataFrame, id_column: str, columns: tuple[str, ...], spread: str | None = None) -> DataFrame:
    """Ids on more than one row: row count and count of distinct whole rows (nulls equal).

    Whole rows are grouped first, so exact repeats of a hot id fold on the map side.
    """
    per_row = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
    if spread:
        aggs.append((F.max(spread) - F.min(spread)).alias(f"{spread}_spread"))
    return per_row.groupBy(id_column).agg(*aggs).filter(F.col("rows") > 1)


def duplicate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = read_table(spark, tables_dir, "staged_customers")
    return duplicate_ids(staged, "customer_id", CUSTOMER_COLUMNS)


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = read_table(spark, tables_dir, "staged_transactions")
    return duplicate_ids(staged, "transaction_id", TRANSACTION_COLUMNS, spread="amount")


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls, distinct non-null values and padded text values of every column.

    Each row becomes one (column, value) pair per column; pairs are counted per distinct
    value first, which folds repeated values on the map side, and then per column.
    """
    text_columns = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    float_columns = {f.name for f in df.schema.fields if f.dataType.simpleString() in ("float", "double")}

    def as_text(c: str) -> Column:
        # -0.0 and 0.0 are one value, as in SQL's DISTINCT, but differ as text.
        value = F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if c in float_columns else F.col(c)
        return value.cast("string")

    tasks = math.ceil(df.count() * len(df.columns) / PAIRS_PER_TASK)
    if tasks > df.rdd.getNumPartitions():
        df = df.repartition(tasks, *[as_text(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), as_text(c).alias("value")) for c in df.columns])
    per_value = df.select(F.inline(pairs)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    # Summed before the names join, so that no task gathers all the values of a column.
    per_column = per_value.groupBy("column").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(has_outer_whitespace(F.col("value")), F.col("_n"))).alias("padded"),
    )
    names = df.sparkSession.createDataFrame([(c, c in text_columns) for c in df.columns], "column string, text boolean")
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("rows", "nulls", "distinct_values", "padded")}
    return names.join(per_column, "column", "left").select(
        F.lit(table).alias("table"),
        "column",
        *[counts[c].alias(c) for c in ("rows", "nulls", "distinct_values")],
        F.when(F.col("text"), counts["padded"]).alias("padded"),
    )


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_columns(read_table(spark, tables_dir, "staged_customers"), "staged_customers").unionByName(
        profile_columns(read_table(spark, tables_dir, "staged_transactions"), "staged_transactions")
    )


@dataclass
class Promotion:
    """Outcome of promoting one staged table."""

    table: str
    passed: bool
    message: str | None
    version: str | None
    cleaned: DataFrame


def promote(
    lake: Lake,
    table: str,
    staged: DataFrame,
    gate: quality.Gate,
    clean,
    order_by: list[str],
    as_of: str | dt.date | None,
    raise_on_failure: bool = True,
) -> Promotion:
    """Gate, clean, sort and replace one curated table.

    The gate is computed before any write. On failure the first failing check's message is
    raised (or returned) and the curated table is untouched; on success the cleaned rows,
    range-sorted by ``order_by``, become a new version of the curated table.
    """
    cleaned = clean(staged)
    report = quality.gate_report(staged, gate, as_of)
    message = quality.first_failure(report)
    if message is not None:
        if raise_on_failure:
            raise quality.GateFailed(message)
        return Promotion(table, False, message, None, cleaned)
    version = lake.replace("curated", table, cleaned.orderBy(*order_by))
    return Promotion(table, True, None, version, cleaned)


def promote_customers(lake: Lake, staged: DataFrame, as_of=None, raise_on_failure=True) -> Promotion:
    return promote(
        lake, "customers", staged, quality.CUSTOMERS_GATE, clean_customers,
        ["customer_id"], as_of, raise_on_failure,
    )


def promote_transactions(lake: Lake, staged: DataFrame, as_of=None, raise_on_failure=True) -> Promotion:
    return promote(
        lake, "transactions", staged, quality.TRANSACTIONS_GATE, clean_transactions,
        ["transaction_id", "customer_id", "transaction_dttm"], as_of, raise_on_failure,
    )


def promote_passing(lake: Lake, staged: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Replace curated transactions by the staged ones that pass; quarantine the others.

    Rows that are equal in every column count as one. Rejects are logged, with every check they
    break, before the curated table is replaced.
    """
    path = fresh_dir(lake.spark, "checked-transactions")
    distinct = staged.select(*TRANSACTION_COLUMNS).distinct()
    quality.with_failed_checks(distinct, quality.TRANSACTIONS_GATE, as_of).write.parquet(path)
    checked = lake.spark.read.parquet(path)
    fields = F.array(
        *[F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("n"), F.col(c).cast("string").alias("v"))) for c in TRANSACTION_COLUMNS]
    )
    rejects = checked.filter(F.size("failed") > 0).withColumn("_fields", F.array_compact(fields))
    lake.append(
        "quarantine",
        QUARANTINE_TABLE,
        rejects.select(
            F.lit("transactions").alias("table"),
            F.array_join("failed", "; ").alias("error"),
            F.lit(None).cast("string").alias("file_path"),
            record_text(F.col("_fields.n"), F.col("_fields.v")).alias("raw_row"),
            F.current_timestamp().alias("ingestion_ts"),
        ),
    )
    passing = clean_transactions(checked.filter(F.size("failed") == 0))
    lake.replace("curated", "transactions", passing.orderBy("transaction_id"))
    return lake.read("curated", "transactions")


def promote_passing_transactions(
    spark: SparkSession, tables_dir: str, as_of: str | dt.date | None = None
) -> DataFrame:
    """Curate the staged transactions that pass the gate, so that bad rows hold back no others."""
    lake = Lake(spark, fresh_dir(spark, "promote-passing"), suffix=f"_{run_suffix()}")
    lake.create_layers()
    return promote_passing(lake, read_table(spark, tables_dir, "staged_transactions"), run_date(spark, as_of))


def _curate(spark, tables_dir, name, promoter, as_of) -> DataFrame:
    lake = Lake(spark, fresh_dir(spark, f"curate-{name}"), suffix=f"_{run_suffix()}")
    lake.create_layers()
    staged = read_table(spark, tables_dir, f"staged_{name}")
    result = promoter(lake, staged, run_date(spark, as_of), raise_on_failure=False)
    if result.passed:
        return lake.read("curated", name)
    return result.cleaned


def curate_customers(spark: SparkSession, tables_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Gate and clean staged customers; on a pass the curated table is replaced.

    Returns the cleaned rows whether or not the gate passed; a failed gate leaves curated as
    it was.
    """
    return _curate(spark, tables_dir, "customers", promote_customers, as_of)


def curate_transactions(spark: SparkSession, tables_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Gate and clean staged transactions; on a pass the curated table is replaced."""
    return _curate(spark, tables_dir, "transactions", promote_transactions, as_of)
