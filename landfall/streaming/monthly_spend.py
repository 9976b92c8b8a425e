"""Monthly spend per customer kept current while transactions stream in.

Transactions are summed per customer and month as they arrive, in a stateful aggregation with no watermark: a row that arrives
months late still updates its own month, and nothing is dropped. State lives in the
checkpoint, so a restart resumes without counting a row twice. Customers' names join the sums
when the report is read, so single transactions never meet the customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import month_start
from landfall.operators.spend import with_names
from landfall.session import fresh_dir
from landfall.sources.tables import read_table
from landfall.streaming.common import current_groups, file_stream, keep_updates, run_until_drained

KEYS = ("customer_id", "month_date")
VALUES = ("_total", "_rows")


def monthly_spend_updates(transactions: DataFrame) -> DataFrame:
    """Streaming sum and count of amounts per (customer_id, month_date)."""
    return transactions.groupBy("customer_id", month_start("transaction_dttm").alias("month_date")).agg(
        F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("_rows")
    )


def run_monthly_spend_stream(
    spark: SparkSession, source_folder: str, file_glob: str, customers: DataFrame, work_dir: str
) -> DataFrame:
    """Drain the transaction stream into the update log under ``work_dir``; read the table."""
    schema = spark.read.parquet(f"{source_folder}/{file_glob}").schema
    stream = file_stream(spark, source_folder, schema, file_glob)
    writer = (
        monthly_spend_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(keep_updates(f"{work_dir}/updates"))
    )
    run_until_drained(writer, f"{work_dir}/checkpoint")
    return with_names(current_groups(spark, f"{work_dir}/updates", KEYS, VALUES), customers)


def streaming_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = read_table(spark, tables_dir, "staged_customers")
    return run_monthly_spend_stream(
        spark, tables_dir, "staged_transactions.parquet", customers, fresh_dir(spark, "spend-stream")
    )
