"""Load transaction records that arrive one by one as messages, each of them once.

A message may be delivered again at any time, so the stream's state keeps the identity of every
message seen. New ones are checked against the contract as lines are: valid records are added to
staging, the others to the shared quarantine log, and each batch adds its sums per hour. A batch
that is repeated after a stop replaces what it wrote before, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import record_text
from landfall.operators import validation as v
from landfall.operators.contracts import load_contracts
from landfall.operators.records import bound_records
from landfall.operators.spend import exact_sum
from landfall.plans.ingest import append_rejects
from landfall.sources.lake import Lake
from landfall.streaming.common import batch_name, file_stream, run_until_drained

CONTRACT = "transactions"
MESSAGE_ID = ("file_path", "generation", "line_no")
HOURLY_TABLE = "hourly_transactions"
HOURLY_COLUMNS = "hour_start timestamp, transactions bigint, total_amount double"


def load_records(lake: Lake, field_contracts: DataFrame, work_dir: str):
    """The foreachBatch function that loads the new messages of one micro-batch."""
    contract = load_contracts(field_contracts)[CONTRACT]

    def load(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(work_dir, batch_id)
        named = batch.select(
            *MESSAGE_ID, F.lit(CONTRACT).alias("contract"), F.map_keys("fields").alias("header"),
            F.map_values("fields").alias("fields"),
        )
        path = f"{work_dir}/checked/{name}"
        checked = bound_records(named, {CONTRACT: contract}).withColumn("valid", F.col("error") == "")
        checked.write.mode("overwrite").parquet(path)
        checked = lake.spark.read.parquet(path)
        rejects = checked.filter("not valid").select(
            F.lit(CONTRACT).alias("table"), "error", "file_path",
            F.coalesce(record_text(F.col("header"), F.col("fields")), F.lit("{}")).alias("raw_row"),
            F.current_timestamp().alias("ingestion_ts"),
        )
        append_rejects(lake, rejects, name)
        valid = v.typed_rows(checked, contract)
        lake.append("staging", CONTRACT, valid.drop(*MESSAGE_ID), batch=name)
        hours = valid.groupBy(F.date_trunc("hour", "transaction_dttm").alias("hour_start")).agg(
            F.count("*").alias("transactions"), exact_sum("amount").alias("total_amount")
        )
        lake.append("analysis", HOURLY_TABLE, hours, batch=name)

    return load


def hourly_totals(lake: Lake) -> DataFrame:
    """Number and total of the valid records per UTC hour, over all batches so far."""
    return lake.read("analysis", HOURLY_TABLE).groupBy("hour_start").agg(
        F.sum("transactions").alias("transactions"), exact_sum("total_amount").alias("total_amount")
    )


def run_record_stream(
    lake: Lake, folder: str, file_glob: str, field_contracts: DataFrame, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Load all messages that have arrived in ``folder``; returns the hourly totals.

    A message has ``fields``, a map of names to texts, and its identity in ``file_path``,
    ``generation`` and ``line_no``. A later run with the same ``work_dir`` goes on where this one ends.
    """
    lake.create_layers()
    lake.create_empty("analysis", HOURLY_TABLE, lake.spark.createDataFrame([], HOURLY_COLUMNS).schema)
    schema = lake.spark.read.parquet(f"{folder}/{file_glob}").schema
    messages = file_stream(lake.spark, folder, schema, file_glob, files_per_batch).dropDuplicates(list(MESSAGE_ID))
    run_until_drained(messages.writeStream.foreachBatch(load_records(lake, field_contracts, work_dir)), f"{work_dir}/checkpoint")
    return hourly_totals(lake)
