"""Streams over tables that are folders of Parquet files, as Spark writes them."""

from __future__ import annotations

import datetime as dt
import tempfile

from landfall.streaming.arrivals import arrival_ingest_stream
from landfall.streaming.monthly_spend import streaming_monthly_spend
from landfall.streaming.reject_counts import streaming_reject_counts

DAY = dt.datetime(2025, 3, 1, 9)


def _folders(spark, **tables):
    """Write each table, given as its columns and its rows, as a folder of two files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, (columns, rows) in tables.items():
        spark.createDataFrame(rows, columns).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_arrivals_are_read_from_a_folder(spark):
    # Made-up objects: one that the manifest names, which is announced twice, and one that it doesn't.
    event = "event_id string, event_type string, bucket string, name string, generation bigint, event_ts timestamp"
    events = [
        (str(n), "OBJECT_FINALIZE", "landing-a1", name, 1, DAY + dt.timedelta(hours=n))
        for n, name in enumerate(["data/accounts.csv", "data/accounts.csv", "data/other.csv"])
    ]
    lines = [("data/accounts.csv", 1, n, line) for n, line in enumerate(["account_id,balance", "A1,5", "A2,x"], 1)]
    folder = _folders(
        spark,
        arrival_events=(event, events),
        landed_lines=("file_path string, generation bigint, line_no bigint, line string", lines),
        file_mappings=("csv_path string, dataset string, table string, position bigint", [("data/accounts.csv", "staging", "accounts", 1)]),
        field_contracts=(
            "contract string, position bigint, name string, type string, mode string",
            [("accounts", 1, "account_id", "STRING", "REQUIRED"), ("accounts", 2, "balance", "FLOAT", "NULLABLE")],
        ),
    )
    got = arrival_ingest_stream(spark, folder).select("file_path", "first_event_ts", "valid_rows", "rejected_rows")
    assert sorted(map(tuple, got.collect())) == [
        ("data/accounts.csv", DAY, 1, 1), ("data/other.csv", DAY + dt.timedelta(hours=2), None, None)
    ]


def test_monthly_spend_is_read_from_a_folder(spark):
    payments = [("C1", DAY, 2.0), ("C1", DAY, 4.0), ("C2", DAY, 1.0)]
    folder = _folders(
        spark,
        staged_transactions=("customer_id string, transaction_dttm timestamp, amount double", payments),
        staged_customers=("customer_id string, first_name string, last_name string", [("C1", "Ann", "Lee")]),
    )
    got = streaming_monthly_spend(spark, folder).select("customer_id", "full_name", "total_monthly_spend", "avg_transaction_amount")
    assert sorted(map(tuple, got.collect())) == [("C1", "Ann Lee", 6.0, 3.0), ("C2", None, 1.0, 1.0)]


def test_reject_counts_are_read_from_a_folder(spark):
    log = [("customers", DAY), ("customers", DAY), ("accounts", DAY)]
    folder = _folders(spark, quarantine_log=("table string, ingestion_ts timestamp", log))
    got = streaming_reject_counts(spark, folder)
    assert sorted(map(tuple, got.collect())) == [("accounts", DAY.date(), 1), ("customers", DAY.date(), 2)]


def test_monthly_spend_of_a_partitioned_table(spark):
    folder = _folders(spark, staged_customers=("customer_id string, first_name string, last_name string", [("C1", "Ann", "Lee")]))
    payments = [("C1", DAY, 2.0), ("C1", DAY, 4.0), ("C2", DAY, 1.0)]
    table = spark.createDataFrame(payments, "customer_id string, transaction_dttm timestamp, amount double")
    table.write.partitionBy("customer_id").parquet(f"{folder}/staged_transactions.parquet")
    got = streaming_monthly_spend(spark, folder).select("customer_id", "full_name", "total_monthly_spend")
    assert sorted(map(tuple, got.collect())) == [("C1", "Ann Lee", 6.0), ("C2", None, 1.0)]


def test_reject_counts_of_a_partitioned_table(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.createDataFrame([("customers", DAY), ("customers", DAY), ("accounts", DAY)], "table string, ingestion_ts timestamp")
    log.write.partitionBy("table").parquet(f"{folder}/quarantine_log.parquet")
    got = streaming_reject_counts(spark, folder)
    assert sorted(map(tuple, got.collect())) == [("accounts", DAY.date(), 1), ("customers", DAY.date(), 2)]
