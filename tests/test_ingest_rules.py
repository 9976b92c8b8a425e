"""The ingest jobs against a hand-written model of the same rules, line by line.

Runs on the smallest table set and on the odd set (nulls, repeated rows and keys, BOMs,
quoted fields, bad values), where a loop over every line is cheap.
"""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from landfall.plans import ingest
from landfall.plans.logs import LANDING_BUCKET
from tests.landing_model import model

LOADS = {
    "transactions": ingest.load_transaction_lines,
    "customers": ingest.load_customer_lines,
    "accounts": ingest.load_account_lines,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, model(folder)


def _plain(df):
    """Timestamps as epoch microseconds, so no local time zone enters the comparison."""
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name)
        for f in df.schema.fields
    ]
    return [r.asDict(recursive=True) for r in df.select(*cols).collect()]


def test_file_headers(spark, tables):
    folder, expected = tables
    got = {(r["file_path"], r["generation"]): r for r in _plain(ingest.file_headers(spark, folder))}
    assert set(got) == set(expected.headers)
    for key, want in expected.headers.items():
        row = got[key]
        assert row["header"] == want["header"]
        assert sorted(row["undeclared"]) == want["undeclared"]
        assert sorted(row["repeated"]) == want["repeated"]
        assert row["missing"] == want["missing"]
        assert row["usable"] == want["usable"]


def test_bind_fields(spark, tables):
    folder, expected = tables
    got = {
        (r["file_path"], r["generation"], r["line_no"]): r
        for r in _plain(ingest.bind_fields(spark, folder))
    }
    assert set(got) == set(expected.bound)
    for key, want in expected.bound.items():
        assert got[key]["field_count"] == want["field_count"], key
        assert got[key]["fields"] == want["fields"], key
        assert got[key]["count_ok"] == want["count_ok"], key


@pytest.mark.parametrize("table", sorted(LOADS))
def test_typed_loads(spark, tables, table):
    folder, expected = tables
    got = {
        (r.pop("file_path"), r.pop("generation"), r.pop("line_no")): r
        for r in _plain(LOADS[table](spark, folder))
    }
    want = {
        key: v["row"]
        for key, v in expected.typed.items()
        if v["contract"] == table and v["table"] == table
    }
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key] == row, key


def test_rejects_complement_valid_rows(spark, tables):
    folder, expected = tables
    rejects = _plain(ingest.quarantine_rejects(spark, folder))
    got = {(r["file_path"], r["generation"], r["line_no"]): r for r in rejects}
    assert len(got) == len(rejects)
    mapped = {
        key
        for key in expected.rejected
        if expected.routes[key[0]]["mapped"]
    }
    assert set(got) == mapped
    for key in mapped:
        want = expected.rejected[key]
        row = got[key]
        assert row["table"] == want["table"]
        assert row["raw_line"] == want["raw_line"]
        position = 0
        for name, reason in want["failures"]:
            if name is None:
                assert reason in row["error"]
                continue
            found = row["error"].find(name, position)
            assert found >= position, (key, row["error"], name)
            assert reason in row["error"][found:]
            position = found + len(name)
    assert len({r["ingestion_ts"] for r in rejects}) <= 1


def test_validation_error_counts(spark, tables):
    folder, expected = tables
    counts: dict = {}
    for key, rejected in expected.rejected.items():
        if not expected.routes[key[0]]["mapped"]:
            continue
        for name, reason in rejected["failures"]:
            group = counts.setdefault((rejected["table"], name, reason), set())
            group.add(key)
    got = {
        (r["table"], r["field"], r["reason"]): (r["failures"], r["lines"])
        for r in _plain(ingest.validation_error_counts(spark, folder))
    }
    assert got == {k: (len(v), len(v)) for k, v in counts.items()}


def test_file_reject_rates(spark, tables):
    folder, expected = tables
    got = {(r["file_path"], r["generation"]): r for r in _plain(ingest.file_reject_rates(spark, folder))}
    assert set(got) == set(expected.headers)
    for key, head in expected.headers.items():
        row = got[key]
        lines = expected.data_lines[key]
        assert row["data_lines"] == lines
        assert row["usable"] == head["usable"]
        if not head["usable"]:
            assert row["valid_rows"] is None and row["rejected_rows"] is None
            assert row["reject_rate"] is None
            continue
        rejected = sum(1 for k in expected.rejected if k[:2] == key)
        assert row["rejected_rows"] == rejected
        assert row["valid_rows"] == lines - rejected
        if lines:
            assert row["reject_rate"] == pytest.approx(rejected / lines)
        else:
            assert row["reject_rate"] is None


def test_load_metrics_daily(spark, tables):
    folder, expected = tables
    events = pd.read_parquet(f"{folder}/arrival_events.parquet")
    finals = events[(events["event_type"] == "OBJECT_FINALIZE") & (events["bucket"] == LANDING_BUCKET)]
    first = finals.groupby(["name", "generation"])["object_ts"].min()
    days = {k: ts.tz_convert("UTC").date() for k, ts in first.items()}
    want: dict = {}
    for key, head in expected.headers.items():
        route = expected.routes[key[0]]
        if not route["mapped"]:
            continue
        group = (days.get(key), route["table"])
        m = want.setdefault(group, [0, 0, 0, 0, 0])
        m[0] += 1
        m[2] += expected.data_lines[key]
        if head["usable"]:
            rejected = sum(1 for k in expected.rejected if k[:2] == key)
            m[3] += expected.data_lines[key] - rejected
            m[4] += rejected
        else:
            m[1] += 1
    got = {
        (r["day"], r["table"]): r
        for r in ingest.load_metrics_daily(spark, folder).collect()
    }
    assert set(got) == set(want)
    for group, (files, unusable, lines, valid, rejected) in want.items():
        r = got[group]
        assert (r["files"], r["unusable_files"], r["lines_read"], r["valid_lines"], r["rejected_lines"]) == (
            files, unusable, lines, valid, rejected
        ), group
        share = rejected / (valid + rejected) if valid + rejected else None
        assert r["reject_share"] == (pytest.approx(share) if share is not None else None)
