"""Erasing customers from a lake. All names, ids and lines are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from landfall.operators.cleaning import CUSTOMER_COLUMNS
from landfall.operators.joins import broadcast_if_bounded
from landfall.plans.erasure import COUNTS, ErasureIncomplete, erase_customers
from landfall.plans.reports import MONTHLY_SPEND_TABLE
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import QUARANTINE_TABLE, Lake

DAY = dt.datetime(2024, 1, 1)
LINES = ["c1,Ann,c2", "C1", "xc1,c12,c1é", "c1_c1", "", "c3", "C1"]


def filled(spark, root):
    lake = Lake(spark, root, suffix=f"_{run_suffix()}")
    lake.create_layers()
    lake.create_layer("landing")
    ids = ["c1", " C1 ", "c2", "c3", "c3", "\u04411"]  # the last begins with a Cyrillic letter
    kinds = ", ".join(f"{c} {'date' if 'birth' in c else 'timestamp' if 'dttm' in c else 'string'}" for c in CUSTOMER_COLUMNS)
    lake.replace("staging", "customers", spark.createDataFrame([(i, "A", "B", None, DAY.date(), None, None, "X", DAY, DAY) for i in ids], kinds))
    spend = [(f"t{n}", i, DAY, 1.0, None, None, None, None) for n, i in enumerate(["c1", "c1", "c4", "C2"])]
    lake.replace("staging", "transactions", spark.createDataFrame(
        spend, "transaction_id string, customer_id string, transaction_dttm timestamp, amount double, transaction_type string, merchant_name string, category string, balance_after double"
    ))
    rows = [("data/x.csv", 1, n, text) for n, text in enumerate(LINES, 1)]
    for table in ("landed_lines", "nested_lines"):
        lake.replace("landing", table, spark.createDataFrame(rows, "file_path string, generation long, line_no long, line string"))
    log = [("customers", "e", "p", text, DAY) for text in ("{'customer_id': 'c2'}", "{'customer_id': 'c2'}", "{'a': 'c9'}")]
    lake.replace("quarantine", QUARANTINE_TABLE, spark.createDataFrame(log, "table string, error string, file_path string, raw_row string, ingestion_ts timestamp"))
    return lake


@pytest.fixture
def lake(spark):
    return filled(spark, fresh_dir(spark, "erasure-test"))


def erased(lake, *ids):
    report = erase_customers(lake, lake.spark.createDataFrame([(i,) for i in ids], "customer_id string"))
    return {r.customer_id: tuple(r[c] for c in COUNTS) for r in report.collect()}


def test_rows_are_removed_everywhere_and_counted_per_id(lake):
    # c1é is a run "c1" with a sign outside ASCII behind it.
    assert erased(lake, "c1", " C2", "C1", "none") == {"C1": (2, 2, 10, 0), "C2": (1, 1, 2, 2), "NONE": (0, 0, 0, 0)}
    assert sorted(r.customer_id for r in lake.read("staging", "customers").collect()) == ["c3", "c3", "\u04411"]
    assert [r.customer_id for r in lake.read("staging", "transactions").collect()] == ["c4"]
    for table in ("landed_lines", "nested_lines"):
        assert sorted(r.line for r in lake.read("landing", table).collect()) == ["", "c3"]
    assert [r.raw_row for r in lake.read("quarantine", QUARANTINE_TABLE).collect()] == ["{'a': 'c9'}"]
    assert {r.customer_id for r in lake.read("analysis", MONTHLY_SPEND_TABLE).collect()} == {"c4"}
    for place in [("staging", "customers"), ("landing", "landed_lines"), ("quarantine", QUARANTINE_TABLE)]:
        assert lake.stored_versions(*place) == {lake.published_folder(*place)}
    assert set(erased(lake, "c1", "c2").values()) == {(0, 0, 0, 0)}


def test_a_failed_write_leaves_tables_readable(lake, monkeypatch):
    def fail(*args, **kwargs):
        raise OSError("made-up failure")

    with monkeypatch.context() as broken:
        broken.setattr(lake, "_write_batch", fail)
        with pytest.raises(OSError):
            erased(lake, "c1")
    assert lake.read("staging", "customers").count() == 6
    assert erased(lake, "c1") == {"C1": (2, 2, 10, 0)}


def test_versions_that_cannot_be_removed_are_named(lake):
    with lake.reading("staging", "customers") as rows:
        with pytest.raises(ErasureIncomplete, match="staging/customers/v="):
            erased(lake, "c1")
        assert rows.count() == 6
    assert erased(lake, "c1") == {"C1": (0, 0, 0, 0)}


def test_many_small_rows_are_not_broadcast(spark):
    """What has more rows than the bound never goes through the driver, however small it looks."""
    joined = spark.range(10).join(broadcast_if_bounded(spark.range(20), max_rows=5), "id", "left_anti")
    assert joined.count() == 0
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
