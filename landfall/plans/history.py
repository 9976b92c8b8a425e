"""The history of customers: every version of their details, with the time that it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.cleaning import CUSTOMER_COLUMNS, clean_customers
from landfall.operators.history import validity_gaps, version_history
from landfall.plans.ingest import newest_rows
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import Lake
from landfall.sources.tables import read_table

HISTORY_TABLE = "customer_history"


def update_customer_history(lake: Lake, customers: DataFrame) -> DataFrame:
    """Merge customer rows, as staged, into the curated history; returns the whole history.

    Loading the same rows again changes nothing.
    """
    versions = clean_customers(customers.select(*CUSTOMER_COLUMNS))
    if lake.exists("curated", HISTORY_TABLE):
        versions = versions.unionByName(lake.read("curated", HISTORY_TABLE).drop("conflict"))
    lake.create_layer("curated")
    lake.replace("curated", HISTORY_TABLE, version_history(versions, "customer_id", "valid_from_dttm", "valid_to_dttm"))
    return lake.read("curated", HISTORY_TABLE)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged customers and those of the newest landed files as one history per customer."""
    staged, lines, manifest, contracts = (
        read_table(spark, tables_dir, n) for n in ("staged_customers", "landed_lines", "file_mappings", "field_contracts")
    )
    landed = newest_rows(lines, manifest, contracts, "customers")
    lake = Lake(spark, fresh_dir(spark, "customer-history"), suffix=f"_{run_suffix()}")
    return update_customer_history(lake, staged.select(*CUSTOMER_COLUMNS).unionByName(landed.select(*CUSTOMER_COLUMNS)))


def outside_validity(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Transactions dated when no version of their customer was valid, with the ends of that gap.

    Customers without any version are left out. A customer has few gaps, so a hot one's
    transactions are only split, never multiplied.
    """
    gaps = validity_gaps(history, "customer_id", "valid_from_dttm", "valid_to_dttm")
    time = F.col("transaction_dttm")
    inside = (F.isnull("since") | (time >= F.col("since"))) & (F.isnull("until") | (time < F.col("until")))
    return transactions.join(gaps.withColumnRenamed("customer_id", "_id"), (F.col("customer_id") == F.col("_id")) & inside).select(
        "transaction_id", "customer_id", "transaction_dttm", "amount", "last_end", "next_start"
    )


def transactions_outside_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outside_validity(read_table(spark, tables_dir, "staged_transactions"), customer_history(spark, tables_dir))
