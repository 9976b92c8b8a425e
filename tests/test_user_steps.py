"""User-supplied steps and the full run, against plain-Python versions of the bundled steps."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from landfall.plans import ingest, refresh
from tests.test_writing_jobs import _strip

AS_OF = dt.date(2025, 12, 31)
NEXT_MIDNIGHT = dt.datetime(2026, 1, 1)

CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "date_of_birth", "phone", "city",
    "postcode", "valid_from_dttm", "valid_to_dttm",
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _nulls_first(value):
    return (value is not None, value)


def _gate_counts(rows, id_column, required, future_ts, future_dates):
    ids = Counter(r[id_column] for r in rows)
    counts = {
        "missing_required": sum(1 for r in rows if any(r[c] is None for c in required)),
        "duplicate_ids": sum(1 for n in ids.values() if n > 1),
    }
    for c in future_ts:
        counts[f"future_{c}"] = sum(1 for r in rows if r[c] is not None and r[c] >= NEXT_MIDNIGHT)
    for c in future_dates:
        counts[f"future_{c}"] = sum(1 for r in rows if r[c] is not None and r[c] > AS_OF)
    return counts


def test_custom_clean_step_reports_gates_on_stepped_rows(spark, folder):
    report = {(r["table"], r["check"]): r["failures"] for r in refresh.custom_clean_step(spark, folder, AS_OF).collect()}

    customers = [r.asDict() for r in spark.read.parquet(f"{folder}/staged_customers.parquet").collect()]
    latest = {}
    order = ("valid_from_dttm",) + tuple(c for c in CUSTOMER_COLUMNS if c != "valid_from_dttm")
    for row in customers:
        key = tuple(_nulls_first(row[c]) for c in order)
        best = latest.get(row["customer_id"])
        if best is None or key > best[0]:
            latest[row["customer_id"]] = (key, row)
    stepped = [row for _, row in latest.values()]
    want = _gate_counts(
        stepped, "customer_id",
        ("customer_id", "first_name", "last_name", "date_of_birth", "postcode", "valid_from_dttm", "valid_to_dttm"),
        ("valid_from_dttm",), ("date_of_birth",),
    )
    got = {check: n for (table, check), n in report.items() if table == "customers"}
    assert got == {
        "missing_required": want["missing_required"],
        "duplicate_ids": want["duplicate_ids"],
        "future_valid_from": want["future_valid_from_dttm"],
        "future_birth_date": want["future_date_of_birth"],
    }

    transactions = {tuple(r) for r in spark.read.parquet(f"{folder}/staged_transactions.parquet").collect()}
    names = spark.read.parquet(f"{folder}/staged_transactions.parquet").columns
    distinct = [dict(zip(names, r)) for r in transactions]
    want = _gate_counts(
        distinct, "transaction_id", ("transaction_id", "customer_id", "transaction_dttm", "amount"),
        ("transaction_dttm",), (),
    )
    got = {check: n for (table, check), n in report.items() if table == "transactions"}
    assert got == {
        "missing_required": want["missing_required"],
        "duplicate_ids": want["duplicate_ids"],
        "future_transaction_dttm": want["future_transaction_dttm"],
    }


def test_custom_analysis_step_groups_spend_by_city_and_category(spark, folder):
    got = {
        (r["city"], r["category"]): (r["transactions"], r["total_amount"])
        for r in refresh.custom_analysis_step(spark, folder).collect()
    }
    cities = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/staged_customers.parquet").collect():
        if r["city"] is not None:
            cities[r["customer_id"]].append(r["city"])
    city_of = {k: max(v) for k, v in cities.items()}
    want: dict = defaultdict(lambda: [0, 0.0])
    for r in spark.read.parquet(f"{folder}/staged_transactions.parquet").collect():
        category = _strip(r["category"])
        key = (city_of.get(r["customer_id"]), category.upper() if category is not None else None)
        want[key][0] += 1
        want[key][1] += r["amount"] if r["amount"] is not None else 0.0
    assert set(got) == set(want)
    for key, (n, total) in want.items():
        assert got[key][0] == n
        assert got[key][1] == pytest.approx(total, rel=1e-9, abs=1e-6)


def test_full_refresh_runs_every_step_in_order(spark, folder):
    steps = [r.asDict() for r in refresh.full_refresh(spark, folder, AS_OF).collect()]
    kinds = [s["step"] for s in steps]
    assert kinds == sorted(kinds, key=["ingest", "curate", "analysis"].index)
    assert [s["target"] for s in steps if s["step"] == "curate"] == ["customers", "transactions"]
    assert [s["step"] for s in steps].count("analysis") == 2
    loaded = {r["file_path"]: r["valid_rows"] for r in ingest.ingest_changed_files(spark, folder).collect()}
    ingested = {s["target"]: s["rows"] for s in steps if s["step"] == "ingest"}
    assert ingested.items() <= loaded.items()
    assert {path.split("/")[-1] for path in ingested} == {path.split("/")[-1] for path in loaded}
    for s in steps:
        if s["step"] == "curate":
            assert (s["message"] is None) == s["passed"]
            if not s["passed"]:
                assert s["message"].startswith("Validation failed: ")


def test_steps_leave_no_views_in_the_session(spark):
    rows = refresh.run_analysis_step(spark, "SELECT id FROM IDENTIFIER(:numbers)", {"numbers": spark.range(3)})
    stepped = refresh.apply_clean_step(spark, "numbers", rows, {"numbers": "SELECT id + 1 AS id FROM IDENTIFIER(:staged)"})
    assert not [t.name for t in spark.catalog.listTables() if t.isTemporary and t.name.startswith(("numbers_", "staged_numbers_"))]
    assert sorted(r.id for r in stepped.collect()) == [1, 2, 3]
