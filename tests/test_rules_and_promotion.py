"""Value rules, promotion of passing rows, views that follow their tables, and the full run."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.operators.contracts import load_contracts
from landfall.operators.quality import TRANSACTIONS_GATE, gate_report
from landfall.operators.records import check_records
from landfall.plans import ingest, quality, refresh, reports, rules
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import QUARANTINE_TABLE, Lake
from tests.landing_model import model

AS_OF = "2025-12-31"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture
def lake(spark):
    made = Lake(spark, fresh_dir(spark, "lake"), suffix=f"_{run_suffix()}")
    made.create_layers()
    return made


def test_rule_violations_match_a_row_by_row_count(spark, folder):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rules.field_rule_violations(spark, folder).collect()}
    rows = [x for x in model(folder).typed.values() if x["contract"] == x["table"]]
    declared = {(r.contract, r.name): r for r in spark.read.parquet(f"{folder}/field_rules.parquet").collect()}
    seen = set()
    for (contract, name), rule in declared.items():
        values = [x["row"][name] for x in rows if x["contract"] == contract and x["row"][name] is not None]
        if rule.pattern is not None:
            pattern = re.compile(re.sub(r"\$$", r"\\Z", rule.pattern))
            seen.add((contract, name, "pattern"))
            assert got[contract, name, "pattern"] == (len(values), sum(not pattern.search(v) for v in values))
        if rule.allowed is not None:
            seen.add((contract, name, "allowed"))
            assert got[contract, name, "allowed"] == (len(values), sum(v not in rule.allowed for v in values))
        for kind, sign in (("minimum", 1), ("maximum", -1)):
            if rule[kind] is None:
                continue
            seen.add((contract, name, kind))
            assert got[contract, name, kind][0] == len(values)
            if name in ("amount", "balance_after", "account_id"):
                assert got[contract, name, kind][1] == sum(sign * v < sign * float(rule[kind]) for v in values)
    assert seen == set(got)


def test_limits_are_inclusive_and_compare_by_type(spark):
    def broken(text, kind, rule, limit):
        return spark.range(1).select(rules.breaks_rule(F.lit(text), kind, rule, limit)).first()[0]

    assert not broken("2024-01-01", "DATE", "minimum", "2024-01-01")
    assert broken("2024-01-01", "DATE", "maximum", "2023-12-31")
    assert not broken("2024-01-01T01:00:00+01:00", "TIMESTAMP", "maximum", "2024-01-01T00:00:00Z")
    assert broken("10", "INTEGER", "maximum", "9.5") and not broken("10", "FLOAT", "minimum", "9")
    assert broken("a\n", "STRING", "pattern", "^a$") and not broken("$5", None, "pattern", r"^\$[$5]$")


def test_every_distinct_row_is_promoted_or_quarantined(spark, lake, folder):
    staged = spark.read.parquet(f"{folder}/staged_transactions.parquet")
    got = quality.promote_passing(lake, staged, AS_OF)
    distinct = {tuple(r) for r in staged.select(*quality.TRANSACTION_COLUMNS).collect()}
    ids = Counter(r[0] for r in distinct)
    good = {
        r[0] for r in distinct
        if None not in r[:4] and ids[r[0]] == 1 and r[2] < dt.datetime(2026, 1, 1)
    }
    assert sorted(r.transaction_id for r in got.collect()) == sorted(good)
    assert gate_report(got, TRANSACTIONS_GATE, AS_OF).filter("NOT passed").count() == 0
    assert lake.read("quarantine", QUARANTINE_TABLE).count() == len(distinct) - len(good)


def test_logged_rejects_can_be_checked_again(spark, lake, folder):
    lines, manifest, contracts = ingest._landing(spark, folder)
    rejects = ingest.routed_rejects(lines, manifest, contracts)
    checked = check_records(rejects.filter("count_ok").withColumnRenamed("error", "logged"), load_contracts(contracts))
    assert checked.filter("passes OR error != logged").count() == 0


@pytest.mark.parametrize("n", [0, 1, 5, 20, 21, 41, 400])
def test_top_customers_view_follows_its_table(spark, lake, n):
    schema = "customer_id string, amount double"
    lake.replace("curated", "transactions", spark.createDataFrame([("old", 1.0)], schema))
    view = reports.publish_top_customers_view(lake, lake.name("curated", "transactions"))
    assert [tuple(r) for r in view.collect()] == [("old", 1.0)]
    # Made-up amounts with many ties, some of them negative.
    rows = [(f"c{i:03}", float(i * 7 % 5 - 3 + 1000 * (i % 50 == 1))) for i in range(n)]
    lake.replace("curated", "transactions", spark.createDataFrame(rows, schema))
    want = sorted(rows, key=lambda r: (-r[1], r[0]))[: math.ceil(n / 20)]
    assert {tuple(r) for r in lake.read("analysis", reports.TOP_CUSTOMERS_VIEW).collect()} == set(want)


def test_analysis_view_follows_its_table(spark, lake):
    lake.replace("curated", "things", spark.createDataFrame([(1,)], "a int"))
    sql = "SELECT sum(a) AS total FROM IDENTIFIER(:things)"
    view = refresh.publish_analysis_view(lake, sql, {"things": lake.name("curated", "things")}, "totals")
    assert view.first().total == 1
    lake.replace("curated", "things", spark.createDataFrame([(2,), (3,)], "a int"))
    assert lake.read("analysis", "totals").first().total == 5


def test_full_refresh_reports_only_over_tables_that_passed(spark, lake, data_root):
    # Made-up drops: the first passes both gates; a later one repeats a transaction id.
    names = "customer_id,first_name,last_name,date_of_birth,postcode,valid_from_dttm,valid_to_dttm"
    files = {
        ("data/customers.csv", 1): [names, "C1,Ann,Lee,1970-01-02,B2,2020-01-01T00:00:00Z,2099-01-01T00:00:00Z"],
        ("data/d1/transactions.csv", 1): ["transaction_id,customer_id,transaction_dttm,amount", "T1,C1,2024-05-06T07:08:09Z,5"],
    }
    later = {
        ("data/d2/transactions.csv", 2): [
            "transaction_id,customer_id,transaction_dttm,amount", "T2,C1,2024-05-06T07:08:09Z,6", "T2,C1,2024-05-07T07:08:09Z,7",
        ],
    }

    def run(landed):
        tables = fresh_dir(spark, "made-up")
        rows = [(path, g, i + 1, line) for (path, g), lines in landed.items() for i, line in enumerate(lines)]
        schema = "file_path string, generation bigint, line_no bigint, line string"
        spark.createDataFrame(rows, schema).write.parquet(f"{tables}/landed_lines.parquet")
        for name in ("file_mappings", "field_contracts"):
            spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
        steps = refresh.full_refresh(spark, tables, AS_OF, lake).collect()
        top = lake.read("analysis", reports.TOP_CUSTOMERS_VIEW).collect()
        monthly = lake.read("analysis", "customer_monthly_spend").collect()
        passed = {r.target: r.passed for r in steps}
        return passed, [tuple(r) for r in top], [r.total_monthly_spend for r in monthly]

    passed, top, monthly = run(files)
    assert all(passed.values()) and top == [("C1", 5.0)] and monthly == [5.0]
    passed, top, monthly = run(files | later)
    assert "data/d1/transactions.csv" not in passed and passed["customers"]
    assert not passed["transactions"] and not passed["customer_monthly_spend"] and not passed[reports.TOP_CUSTOMERS_VIEW]
    assert top == [("C1", 5.0)] and monthly == [5.0]
