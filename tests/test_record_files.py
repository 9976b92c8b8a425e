"""Loading JSON and Parquet objects; all files here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.plans.record_files import load_record_files
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import QUARANTINE_TABLE, Lake


@pytest.fixture
def setup(spark):
    lake = Lake(spark, fresh_dir(spark, "record-lake"), suffix=f"_{run_suffix()}")
    manifest = spark.createDataFrame(
        [("data/things.csv", "staging", "things", 1), ("data/other.csv", "staging", "other", 2)],
        "csv_path string, dataset string, table string, position int",
    )
    contracts = spark.createDataFrame(
        [("things", 1, "id", "INTEGER", "REQUIRED"), ("things", 2, "made", "DATE", None), ("things", 3, "name", "STRING", None)],
        "contract string, position int, name string, type string, mode string",
    )
    return lake, manifest, contracts


def _path(root, path):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    return root / path


JSON = """{"name": "a, \\"b\\"", "id": "1"}

{"id": 2, "made": "2024-02-30"}
{"id": 3, "made": "2024-02-29", "name": null, "extra": null}
{"id": 4, "extra": "?"}
PAR1 is no record
{"made": "2024-02-29", "name": "é"}
"""


def test_formats_are_told_from_the_bytes(spark, setup, tmp_path):
    _path(tmp_path, "data/things.csv").write_text("﻿" + JSON, encoding="utf-8")
    rows = {"id": [5, None, 6], "made": [dt.date(2024, 1, 2)] * 3, "name": ["x", "y", ""]}
    pq.write_table(pa.table(rows), _path(tmp_path, "data/drop/things.csv"))
    pq.write_table(pa.table({"id": pa.array([], pa.int64())}), _path(tmp_path, "data/none/things.csv"))
    whole = (tmp_path / "data/drop/things.csv").read_bytes()
    _path(tmp_path, "data/cut/things.csv").write_bytes(whole[:-9])
    _path(tmp_path, "data/other.csv").write_text('{"id": 1}\n')
    lake, manifest, contracts = setup
    loaded = load_record_files(lake, [str(tmp_path)], manifest, contracts)
    assert {tuple(r) for r in loaded.collect()} == {
        ("data/things.csv", "json", 6, 2, 4),
        ("data/drop/things.csv", "parquet", 3, 2, 1),
        ("data/none/things.csv", "parquet", 0, 0, 0),
        ("data/cut/things.csv", None, None, None, None),
        ("data/other.csv", "json", None, None, None),
    }
    staged = lake.read("staging", "things")
    assert staged.dtypes == [("id", "bigint"), ("made", "date"), ("name", "string")]
    day = dt.date(2024, 1, 2)
    assert {tuple(r) for r in staged.collect()} == {
        (1, None, 'a, "b"'), (3, dt.date(2024, 2, 29), None), (5, day, "x"), (6, day, None),
    }
    log = lake.read("quarantine", QUARANTINE_TABLE).select("error", "raw_row").collect()
    assert {tuple(r) for r in log} == {
        ("made: bad_type", "{'id': '2', 'made': '2024-02-30'}"),
        ("extra: undeclared", "{'id': '4', 'extra': '?'}"),
        ("record: unreadable", "PAR1 is no record"),
        ("id: missing", "{'made': '2024-02-29', 'name': 'é'}"),
        ("id: missing", "{'made': '2024-01-02', 'name': 'y'}"),
    }


def test_a_folder_of_json_alone(spark, setup, tmp_path):
    _path(tmp_path, "data/things.csv").write_text('PAR1?\n{"id": 1}\n{"id": "x"}')
    lake, manifest, contracts = setup
    loaded = load_record_files(lake, [str(tmp_path)], manifest, contracts)
    assert [r["format"] for r in loaded.collect()] == [None]  # begins as a Parquet file does
    _path(tmp_path, "data/things.csv").write_text('{"id": 1}\nPAR1\n{"id": "x"}')
    loaded = load_record_files(lake, [str(tmp_path)], manifest, contracts)
    assert [tuple(r) for r in loaded.collect()] == [("data/things.csv", "json", 3, 1, 2)]
