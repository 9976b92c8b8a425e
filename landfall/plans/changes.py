"""Show what a load would change in staging before it replaces the tables there."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.changes import changed_records
from landfall.operators.contracts import load_contracts
from landfall.plans.ingest import newest_rows
from landfall.session import fresh_dir
from landfall.sources.tables import read_table

STAGED_KEYS = {"customers": "customer_id", "transactions": "transaction_id"}


def staging_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that the newest landed files would add to staging, remove from it or change in it.

    One row per ``table`` and ``id``. A table that no valid line is for would stay as it is. A
    truncated file shows as many removed records, a wrong one as many changed ones.
    """
    lines, manifest, contracts = (read_table(spark, tables_dir, n) for n in ("landed_lines", "file_mappings", "field_contracts"))
    found = []
    for table, key in STAGED_KEYS.items():
        columns = load_contracts(contracts)[table].names
        path = fresh_dir(spark, f"new-{table}")
        newest_rows(lines, manifest, contracts, table).select(*columns).write.parquet(path)
        new, old = spark.read.parquet(path), read_table(spark, tables_dir, f"staged_{table}").select(*columns)
        changes = changed_records(old if not new.isEmpty() else new, new, key)
        found.append(changes.select(F.lit(table).alias("table"), "id", "change", "fields"))
    return reduce(DataFrame.union, found)
