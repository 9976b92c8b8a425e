"""Readers for the landing-area tables, stored as Parquet under one folder.

Tables:
  landed_lines         raw text of every landed object, one row per line
  nested_lines         the same for objects in nested folders
  staged_customers     valid rows of earlier customer loads
  staged_transactions  valid rows of earlier transaction loads
  arrival_events       object notifications from the landing bucket
  quarantine_log       the shared reject log
  file_mappings        the routing manifest (csv_path, dataset, table, position)
  field_contracts      field contracts (contract, position, name, type, mode)
  field_rules          value rules of contract fields (pattern, allowed, minimum, maximum)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.session import use_utc

TABLES = (
    "landed_lines",
    "nested_lines",
    "staged_customers",
    "staged_transactions",
    "arrival_events",
    "quarantine_log",
    "file_mappings",
    "field_contracts",
    "field_rules",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table as a DataFrame; Catalyst prunes its columns and pushes filters into the scan."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
