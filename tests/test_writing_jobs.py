"""Jobs that write tables: curation, layers, quarantine appends, incremental refresh, ingest.

Each test checks the job's result against an independent computation and then the steps
it must take around its writes: what fails before writing, what a rerun does, and what it
leaves untouched.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from landfall.operators import spend
from landfall.operators.cleaning import clean_customers, clean_transactions
from landfall.operators.quality import GateFailed
from landfall.plans import ingest, quality, refresh
from landfall.plans.reports import MONTHLY_SPEND_COLUMNS
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import QUARANTINE_TABLE, Lake
from landfall.streaming.arrivals import load_arrivals, run_arrival_stream
from tests.landing_model import model
from tests.test_streams_and_profiles import _is_space

AS_OF = "2025-12-31"
TYPE_CODES = {"deposit": "D", "standing order": "SO", "direct debit": "DD", "debit card": "DC"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _strip(text):
    if text is None:
        return None
    start, end = 0, len(text)
    while start < end and _is_space(text[start]):
        start += 1
    while end > start and _is_space(text[end - 1]):
        end -= 1
    return text[start:end]


def _drop_space_runs(text):
    return None if text is None else "".join(c for c in text if c not in "\t\n\f\r ")


def _multiset(rows):
    return sorted((tuple(map(repr, r)) for r in rows))


def _lake(spark, label):
    lake = Lake(spark, fresh_dir(spark, label), suffix=f"_{run_suffix()}")
    lake.create_layers()
    return lake


def test_curate_customers_cleans_each_row(spark, folder):
    got = quality.curate_customers(spark, folder, AS_OF)
    staged = spark.read.parquet(f"{folder}/staged_customers.parquet")
    want = []
    for r in staged.collect():
        phone = r["phone"]
        if phone is not None:
            phone = _drop_space_runs(_strip(phone.replace("+", "")))
        postcode = _drop_space_runs(_strip(r["postcode"]))
        want.append((
            r["customer_id"], _strip(r["first_name"]), _strip(r["last_name"]), _strip(r["email"]),
            r["date_of_birth"], phone, r["city"], postcode, r["valid_from_dttm"], r["valid_to_dttm"],
        ))
    assert _multiset(got.collect()) == _multiset(want)
    once = clean_customers(staged)
    assert _multiset(clean_customers(once).collect()) == _multiset(once.collect())


def test_curate_transactions_cleans_each_row(spark, folder):
    got = quality.curate_transactions(spark, folder, AS_OF)
    staged = spark.read.parquet(f"{folder}/staged_transactions.parquet")
    want = []
    for r in staged.collect():
        kind = _strip(r["transaction_type"])
        if kind is not None:
            kind = TYPE_CODES.get(kind.lower(), kind)
        merchant = _strip(r["merchant_name"])
        category = _strip(r["category"])
        want.append((
            r["transaction_id"], r["customer_id"], r["transaction_dttm"], r["amount"], kind,
            merchant.upper() if merchant is not None else None,
            category.upper() if category is not None else None,
            r["balance_after"],
        ))
    assert _multiset(got.collect()) == _multiset(want)
    once = clean_transactions(staged)
    assert _multiset(clean_transactions(once).collect()) == _multiset(once.collect())


def test_failed_gate_leaves_curated_as_it_was(spark):
    # Made-up customers: two clean rows, then the same rows plus a repeated id.
    columns = (
        "customer_id string, first_name string, last_name string, email string, date_of_birth date, "
        "phone string, city string, postcode string, valid_from_dttm timestamp, valid_to_dttm timestamp"
    )
    start, end = dt.datetime(2015, 1, 1), dt.datetime(2099, 1, 1)
    good = [
        ("C2", " Bo ", "Ng", None, dt.date(1980, 1, 2), "+44 1", "X", " A1 ", start, end),
        ("C1", "Ann", "Lee", "a@x", dt.date(1970, 1, 2), None, "Y", "B2", start, end),
    ]
    lake = _lake(spark, "gate-test")
    passed = quality.promote_customers(lake, spark.createDataFrame(good, columns), AS_OF)
    assert passed.passed
    first = [tuple(r) for r in lake.read("curated", "customers").collect()]
    assert [r[0] for r in first] == ["C1", "C2"]
    assert first[1][1] == "Bo" and first[1][5] == "441" and first[1][7] == "A1"

    bad = spark.createDataFrame(good + [good[0]], columns)
    with pytest.raises(GateFailed):
        quality.promote_customers(lake, bad, AS_OF)
    assert [tuple(r) for r in lake.read("curated", "customers").collect()] == first


def test_create_layer_tables_maps_types_and_keeps_existing_tables(spark, folder):
    got = {(r["table"], r["position"]): r.asDict() for r in ingest.create_layer_tables(spark, folder).collect()}
    specs = pd.read_parquet(f"{folder}/field_contracts.parquet")
    names = {"STRING": "string", "FLOAT": "double", "INTEGER": "bigint", "BOOLEAN": "boolean",
             "DATE": "date", "TIMESTAMP": "timestamp"}
    want = {
        (r.contract, r.position): {
            "table": r.contract, "position": r.position, "column": r.name,
            "spark_type": names.get(r.type, "string"), "nullable": r.mode != "REQUIRED",
        }
        for r in specs.itertuples()
    }
    assert got == want

    contracts = spark.read.parquet(f"{folder}/field_contracts.parquet")
    lake = _lake(spark, "layers-test")
    ingest.create_layers(lake, contracts)
    table = sorted(specs["contract"].unique())[0]
    empty = lake.read("staging", table)
    assert empty.count() == 0
    row = spark.createDataFrame([tuple([None] * len(empty.columns))], empty.schema)
    lake.replace("staging", table, row)
    ingest.create_layers(lake, contracts)
    assert lake.read("staging", table).count() == 1


def test_append_quarantine_keeps_every_earlier_row(spark, folder):
    log = spark.read.parquet(f"{folder}/quarantine_log.parquet")
    columns = ("table", "error", "file_path", "raw_row", "ingestion_ts")
    after = ingest.append_quarantine(spark, folder)
    new = ingest.quarantine_rejects(spark, folder).count()
    assert after.count() == log.count() + new
    assert log.select(*columns).exceptAll(after).count() == 0
    assert after.select("ingestion_ts").exceptAll(log.select("ingestion_ts")).distinct().count() <= 1


def _newest_generation(folder):
    lines = pd.read_parquet(f"{folder}/landed_lines.parquet", columns=["file_path", "generation"])
    return lines.groupby("file_path")["generation"].max().to_dict()


def test_months_touched_by_new_files(spark, folder):
    expected = model(folder)
    newest = _newest_generation(folder)
    months: dict = {}
    for (path, gen, _), v in expected.typed.items():
        if v["contract"] != "transactions" or v["table"] != "transactions" or newest[path] != gen:
            continue
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=v["row"]["transaction_dttm"])
        entry = months.setdefault(dt.date(ts.year, ts.month, 1), [0, set()])
        entry[0] += 1
        entry[1].add(path)
    got = {r["month_date"]: (r["new_rows"], r["files"]) for r in ingest.months_touched_by_new_files(spark, folder).collect()}
    assert got == {m: (n, len(files)) for m, (n, files) in months.items()}


def test_refresh_equals_a_full_recompute_and_keeps_other_months(spark, folder):
    got = refresh.refresh_monthly_spend_for_changed_months(spark, folder)
    staged = spark.read.parquet(f"{folder}/staged_transactions.parquet")
    customers = spark.read.parquet(f"{folder}/staged_customers.parquet")
    lines, manifest, contracts = ingest._landing(spark, folder)
    new_rows = ingest.newest_transaction_rows(lines, manifest, contracts)
    whole = staged.select(*refresh.TRANSACTION_COLUMNS).unionByName(new_rows.select(*refresh.TRANSACTION_COLUMNS))
    want = spend.monthly_spend(whole, customers).select(*MONTHLY_SPEND_COLUMNS)
    keys = ("customer_id", "full_name", "month_date")
    g = {tuple(r[k] for k in keys): r for r in got.collect()}
    w = {tuple(r[k] for k in keys): r for r in want.collect()}
    assert set(g) == set(w)
    for k, row in w.items():
        assert g[k]["total_monthly_spend"] == pytest.approx(row["total_monthly_spend"], rel=1e-9, abs=1e-6)
        assert g[k]["avg_transaction_amount"] == pytest.approx(row["avg_transaction_amount"], rel=1e-9, abs=1e-6)

    path = fresh_dir(spark, "refresh-test")
    refresh.write_report(spend.monthly_spend(staged, customers).select(*MONTHLY_SPEND_COLUMNS), path)
    before = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("month_date=")}
    months = {f"month_date={m}" for m in refresh.refresh_months(path, staged, new_rows, customers)}
    after = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("month_date=")}
    for d, files in before.items():
        if d not in months:
            assert after[d] == files, d


def test_ingest_fails_before_writing_and_reruns_alike(spark, folder):
    lines, manifest, contracts = ingest._landing(spark, folder)
    paths = [r["file_path"] for r in ingest.loadable_paths(lines, manifest, contracts).collect()]
    routes = ingest.route_landed_files_job(spark, folder).collect()
    unmapped = [r["file_path"] for r in routes if not r["mapped"]]
    lake = Lake(spark, fresh_dir(spark, "ingest-test"), suffix=f"_{run_suffix()}")
    if unmapped:
        with pytest.raises(ingest.IngestError, match="no manifest entry"):
            ingest.ingest(lake, lines, manifest, contracts, paths + unmapped[:1])
        assert not os.path.exists(lake.root)
    with pytest.raises(ingest.IngestError):
        ingest.ingest(lake, lines, manifest, contracts, paths + ["data/never-landed/nowhere.csv"])
    assert not os.path.exists(lake.root)

    first = {r["file_path"]: r.asDict() for r in ingest.ingest(lake, lines, manifest, contracts, paths).collect()}
    tables = sorted({r["table"] for r in first.values()})
    staged = {t: _multiset(lake.read("staging", t).collect()) for t in tables}
    log_once = lake.read("quarantine", QUARANTINE_TABLE).count()
    assert log_once == sum(r["rejected_rows"] for r in first.values())
    for r in first.values():
        assert r["valid_rows"] + r["rejected_rows"] == r["data_lines"]

    second = {r["file_path"]: r.asDict() for r in ingest.ingest(lake, lines, manifest, contracts, paths).collect()}
    assert second == first
    assert lake.read("quarantine", QUARANTINE_TABLE).count() == 2 * log_once
    assert {t: _multiset(lake.read("staging", t).collect()) for t in tables} == staged


def test_arrival_stream_ingests_each_version_once_across_a_restart(spark, folder):
    events = pd.read_parquet(f"{folder}/arrival_events.parquet").sort_values("event_ts", kind="stable", ascending=False)
    half = len(events) // 2
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = ingest._landing(spark, folder)
    lake, work = _lake(spark, "arrivals-test"), fresh_dir(spark, "arrivals-test")
    # Late events come last, with earlier times than those already seen.
    events.iloc[:half].to_parquet(f"{source}/part-000.parquet", index=False)
    run_arrival_stream(lake, source, "part-*.parquet", *tables, work).count()
    # The second delivery repeats every event of the first, as an at-least-once bus may.
    events.iloc[half:].to_parquet(f"{source}/part-001.parquet", index=False)
    events.iloc[:half].to_parquet(f"{source}/part-002.parquet", index=False)
    ledger = {(r["file_path"], r["generation"]): r for r in run_arrival_stream(lake, source, "part-*.parquet", *tables, work).collect()}

    wanted = events[
        (events["event_type"] == "OBJECT_FINALIZE") & (events["bucket"] == "landing-a1")
        & events["name"].str.startswith("data/") & events["name"].str.endswith(".csv")
    ]
    first = wanted.groupby(["name", "generation"])["event_ts"].min()
    assert {k: pd.Timestamp(r["first_event_ts"], tz="UTC") for k, r in ledger.items()} == {
        k: pd.Timestamp(t).tz_localize("UTC") if pd.Timestamp(t).tzinfo is None else pd.Timestamp(t) for k, t in first.items()
    }
    # Staging and the shared log hold each version's lines once, as a look at every line finds them.
    expected, staged, rejected = model(folder), {}, {}
    for (path, generation, _), row in expected.typed.items():
        if (path, generation) in ledger and row["table"]:
            staged[row["table"]] = staged.get(row["table"], 0) + 1
    for path, generation, _ in expected.rejected:
        if expected.routes[path]["mapped"]:
            rejected[path, generation] = rejected.get((path, generation), 0) + 1
    assert {t: lake.read("staging", t).count() for t in staged} == staged
    assert lake.read("quarantine", QUARANTINE_TABLE).count() == sum(rejected.get(k, 0) for k in ledger)
    for k, r in ledger.items():
        usable = expected.headers.get(k, {}).get("usable") and expected.routes[k[0]]["mapped"]
        assert r["rejected_rows"] == (rejected.get(k, 0) if usable else None), k


def test_a_repeated_batch_of_arrivals_changes_nothing(spark, folder):
    lines, manifest, contracts = ingest._landing(spark, folder)
    lake = _lake(spark, "repeat-test")
    load = load_arrivals(lake, lines, manifest, contracts, fresh_dir(spark, "repeat-test"))
    arrived = lines.select("file_path", "generation").distinct()

    def counts():
        staged = spark.catalog.listTables(lake.database("staging"))
        return {t.name: lake.read("staging", t.name).count() for t in staged} | {"log": lake.read("quarantine", QUARANTINE_TABLE).count()}

    load(arrived, 0)
    once = counts()
    assert len(once) > 1 and once["log"]
    load(arrived, 0)
    assert counts() == once
