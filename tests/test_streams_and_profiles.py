"""Streams against their batch twins, estimates against exact answers, and the profile.

The streams read their source split into files that arrive over two runs, the second a
restart from the first run's checkpoint, with the oldest rows arriving last.
"""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from landfall.plans import quality, reports
from landfall.session import CLUSTER_SETTINGS, fresh_dir
from landfall.streaming.monthly_spend import run_monthly_spend_stream
from landfall.streaming.reject_counts import run_reject_count_stream

# Unicode White_Space, written as Python's own notion of space minus the four ASCII
# information separators (U+001C-U+001F) that Python also counts as space.
SEPARATORS = {"\x1c", "\x1d", "\x1e", "\x1f"}


def _is_space(ch: str) -> bool:
    return ch.isspace() and ch not in SEPARATORS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _split_late_last(table: pd.DataFrame, time_column: str, parts: int) -> list[pd.DataFrame]:
    """Newest rows first, oldest last, so the later files carry late data."""
    ordered = table.sort_values(time_column, ascending=False, kind="stable").reset_index(drop=True)
    size = math.ceil(len(ordered) / parts)
    return [ordered.iloc[i * size : (i + 1) * size] for i in range(parts)]


def _arrive(source: str, frames: list[pd.DataFrame], first: int) -> None:
    for i, frame in enumerate(frames):
        frame.to_parquet(f"{source}/part-{first + i:03d}.parquet", index=False)


def _rows(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_monthly_spend_stream_restarts_without_double_counting(spark, folder):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = _split_late_last(pd.read_parquet(f"{folder}/staged_transactions.parquet"), "transaction_dttm", 4)
    customers = spark.read.parquet(f"{folder}/staged_customers.parquet")
    work = fresh_dir(spark, "spend-stream-test")
    _arrive(source, parts[:1], 0)
    run_monthly_spend_stream(spark, source, "part-*.parquet", customers, work).count()
    _arrive(source, parts[1:], 1)
    streamed = run_monthly_spend_stream(spark, source, "part-*.parquet", customers, work)

    keys = ("customer_id", "full_name", "month_date")
    got = _rows(streamed, keys)
    want = _rows(reports.monthly_spend_frame(spark, folder), keys)
    assert set(got) == set(want)
    for k, row in want.items():
        assert got[k]["total_monthly_spend"] == pytest.approx(row["total_monthly_spend"], rel=1e-9, abs=1e-6)
        assert got[k]["avg_transaction_amount"] == pytest.approx(row["avg_transaction_amount"], rel=1e-9, abs=1e-6)


def test_monthly_spend_stream_restarts_on_rocksdb_state(spark, data_root):
    """The state store the cluster settings name keeps the same answer across a restart."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, CLUSTER_SETTINGS[key])
    try:
        test_monthly_spend_stream_restarts_without_double_counting(spark, f"{data_root}/sf0.001")
    finally:
        spark.conf.set(key, before)


def test_reject_count_stream_restarts_without_double_counting(spark, folder):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = pd.read_parquet(f"{folder}/quarantine_log.parquet")
    parts = _split_late_last(log, "ingestion_ts", 3)
    work = fresh_dir(spark, "reject-stream-test")
    _arrive(source, parts[:2], 0)
    run_reject_count_stream(spark, source, "part-*.parquet", work).count()
    _arrive(source, parts[2:], 2)
    streamed = run_reject_count_stream(spark, source, "part-*.parquet", work)

    batch = spark.read.parquet(f"{folder}/quarantine_log.parquet")
    want = batch.groupBy("table", F.to_date("ingestion_ts").alias("day")).count()
    got = {(r["table"], r["day"]): r["rejects"] for r in streamed.collect()}
    assert got == {(r["table"], r["day"]): r["count"] for r in want.collect()}
    assert sum(got.values()) == len(log)


def test_reject_count_stream_restarts_on_rocksdb_state(spark, data_root):
    """The reject counts also survive a restart on the state store the cluster settings name."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, CLUSTER_SETTINGS[key])
    try:
        test_reject_count_stream_restarts_without_double_counting(spark, f"{data_root}/odd")
    finally:
        spark.conf.set(key, before)


def test_approx_ltv_percentiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tx = pd.read_parquet(f"{folder}/staged_transactions.parquet")
    values = sorted(tx.groupby("customer_id")["amount"].sum().tolist())
    n = len(values)
    got = sorted((r["p"], r["value"]) for r in reports.approx_ltv_percentiles(spark, folder).collect())
    assert [p for p, _ in got] == [0.5, 0.9, 0.95, 0.99]
    for p, value in got:
        target = math.ceil(p * n)
        positions = [i + 1 for i, v in enumerate(values) if math.isclose(v, value, rel_tol=1e-9, abs_tol=1e-9)]
        assert positions, (p, value)
        assert min(abs(pos - target) for pos in positions) <= 0.001 * n
    assert [v for _, v in got] == sorted(v for _, v in got)


def test_approx_monthly_active_customers_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tx = pd.read_parquet(f"{folder}/staged_transactions.parquet")
    month = pd.to_datetime(tx["transaction_dttm"], utc=True).dt.tz_localize(None).dt.to_period("M")
    exact = tx.assign(month=month).groupby("month").agg(
        transactions=("customer_id", "size"), active=("customer_id", "nunique")
    )
    got = {
        pd.Period(r["month_date"], "M"): r
        for r in reports.approx_monthly_active_customers(spark, folder).collect()
    }
    assert set(got) == set(exact.index)
    for m, row in exact.iterrows():
        assert got[m]["transactions"] == row["transactions"]
        assert abs(got[m]["active_customers"] - row["active"]) <= 0.05 * row["active"]


def test_column_profile_matches_pandas(spark, folder):
    got = {(r["table"], r["column"]): r.asDict() for r in quality.column_profile(spark, folder).collect()}
    expected = {}
    for table in ("staged_customers", "staged_transactions"):
        frame = pd.read_parquet(f"{folder}/{table}.parquet")
        schema = spark.read.parquet(f"{folder}/{table}.parquet").schema
        for f in schema.fields:
            col = frame[f.name]
            values = col[col.notna()]
            text = f.dataType.simpleString() == "string"
            padded = None
            if text:
                padded = int(sum(1 for v in values if v and (_is_space(v[0]) or _is_space(v[-1]))))
            expected[(table, f.name)] = {
                "table": table,
                "column": f.name,
                "rows": len(frame),
                "nulls": int(col.isna().sum()),
                "distinct_values": int(values.nunique()),
                "padded": padded,
            }
    assert got == expected


def test_column_profile_joins_sums_only(spark):
    """The join deals rows by column, so it takes one row for each column, not one for each value."""
    profile = quality.profile_columns(spark.range(3), "numbers")
    assert profile.collect()[0][:5] == ("numbers", "id", 3, 0, 3)
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_column_profile_of_a_table_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "PAIRS_PER_TASK", 1)
    rows = spark.createDataFrame([("a ", 0.0), ("a ", -0.0), (None, 2.0)] * 20, "name string, amount double").coalesce(1)
    got = {tuple(r) for r in quality.profile_columns(rows, "t").collect()}
    assert got == {("t", "name", 60, 20, 1, 40), ("t", "amount", 60, 0, 2, None)}


def test_scratch_folders_are_fresh(spark):
    first, second = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert first != second and not os.path.exists(first)
