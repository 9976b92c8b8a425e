"""Routing at any folder depth, contract versions and proposed contracts, against plain loops."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest

from landfall.operators.routing import ROUTE_COLUMNS, route_landed_files, route_nested_paths
from landfall.plans import nested
from landfall.plans.contract_proposals import infer_contracts, propose_contracts
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import QUARANTINE_TABLE, Lake
from landfall.sources.tables import read_table
from tests.landing_model import BOM, parse, split_line

MANIFEST = [
    ("data/customers.csv", "staging", "customers", 2), ("data/archive/customers.csv", "old", "customers", 5),
    ("data/archive/customers.csv", "late", "customers", 6), ("data/a/b/customers.csv", "ab", "customers", 7),
    ("data/b/a/customers.csv", "ba", "customers", 3), ("other/customers.csv", "other", "customers", 1),
]


@pytest.fixture
def lake(spark):
    return Lake(spark, fresh_dir(spark, "nested-test"), suffix=f"_{run_suffix()}")


def test_most_folders_win_then_the_lowest_position(spark):
    manifest = spark.createDataFrame(MANIFEST, "csv_path string, dataset string, table string, position int")
    contracts = spark.createDataFrame([("customers", 1, "id", "STRING", None)], "contract string, position int, name string, type string, mode string")
    want = {
        "data/customers.csv": "staging", "data/x/customers.csv": "staging", "data/2022/archive/03/customers.csv": "old",
        "data/Archive/1/customers.csv": "staging", "data/x/a/y/b/customers.csv": "ab", "data/a/b/a/customers.csv": "ba",
        "other/customers.csv": "other", "other/x/customers.csv": None, "raw/data/x/customers.csv": None,
        "data/archive/1/Customers.csv": None, "data/customers.csv/x.csv": None,
    }
    routes = route_nested_paths(spark.createDataFrame([(p,) for p in want], "file_path string"), manifest, contracts)
    assert {r.file_path: r.dataset for r in routes.collect()} == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_flat_paths_route_as_before(spark, data_root, name):
    lines, manifest, contracts = (read_table(spark, f"{data_root}/{name}", t) for t in ("landed_lines", "file_mappings", "field_contracts"))
    flat = lines.filter("file_path not rlike '^data/[^/]+/[^/]+/.*'")
    got = route_nested_paths(flat.select("file_path").distinct(), manifest, contracts).select(*ROUTE_COLUMNS).collect()
    assert sorted(got) == sorted(route_landed_files(flat, manifest, contracts).collect())


def checked(text, header, fields):
    """Whether a line is valid under ``fields``, tuples of name, type and mode."""
    values = split_line(text)
    if len(values) != len(header):
        return False
    for name, kind, mode in fields:
        value = values[header.index(name)] if name in header else ""
        if (mode == "REQUIRED") if value == "" else parse(value, kind) is None:
            return False
    return True


def files_of(folder, table="nested_lines"):
    lines = pd.read_parquet(f"{folder}/{table}.parquet")
    for (path, generation), group in lines.groupby(["file_path", "generation"]):
        text = dict(zip(group["line_no"], group["line"]))
        header = text.get(1, "").removeprefix(BOM)
        yield path, generation, header.split(","), [t for n, t in text.items() if n > 1 and t != header]


def fields_of(folder):
    out = defaultdict(list)
    for r in pd.read_parquet(f"{folder}/field_contracts.parquet").drop_duplicates().sort_values("position").itertuples():
        out[r.contract].append((r.name, r.type, r.mode))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_newest_versions_of_nested_files_are_loaded(spark, data_root, lake, name):
    folder = f"{data_root}/{name}"
    tables = [read_table(spark, folder, t) for t in ("nested_lines", "file_mappings", "field_contracts")]
    got = {r.file_path: r for r in nested.load_nested_folders(lake, *tables).collect()}
    newest = {path: (generation, header, lines) for path, generation, header, lines in files_of(folder)}
    assert set(got) == set(newest)
    contracts, staged = fields_of(folder), defaultdict(int)
    for path, (generation, header, lines) in newest.items():
        r, fields = got[path], contracts.get(path.split("/")[-1].replace(".csv", ""))
        usable = fields and set(header) <= {f[0] for f in fields} and len(set(header)) == len(header)
        counts = (None, None)
        if r.table and usable:
            valid = sum(checked(t, header, fields) for t in lines)
            counts = valid, len(lines) - valid
            staged[r.dataset, r.table] += valid
        assert (r.generation, r.valid_rows, r.rejected_rows) == (generation, *counts), path
    assert staged and {t: lake.read(*t).count() for t in staged} == staged
    assert lake.read("quarantine", QUARANTINE_TABLE).count() == sum(r.rejected_rows or 0 for r in got.values())


def test_each_file_is_loaded_by_the_lowest_version_that_fits(spark, lake):
    fields = [(1, "id", "INTEGER", "REQUIRED", 1), (1, "id", "INTEGER", "REQUIRED", 2), (2, "city", "STRING", None, 2), (1, "id", "INTEGER", None, 3), (2, "notes", "STRING", None, 3)]
    versions = spark.createDataFrame([("customers", *f) for f in fields], "contract string, position int, name string, type string, mode string, version int")
    manifest = spark.createDataFrame(MANIFEST[:1], "csv_path string, dataset string, table string, position int")
    # Made-up files by path: lines of their first version, then of a newer one.
    files = {
        "data/1/customers.csv": [["id", "1", "x"]], "data/2/customers.csv": [["id", "8"], [BOM + "city,id", "Rome,2", ",3"]],
        "data/3/customers.csv": [["notes,id", "n,", "n"]], "data/4/customers.csv": [["id,id", "1,1"]], "data/5/customers.csv": [["ID", "1"]],
        "data/6/people.csv": [["id", "1"]],
    }
    rows = [(p, g, n, t) for p, gens in files.items() for g, texts in enumerate(gens) for n, t in enumerate(texts, 1)]
    lines = spark.createDataFrame(rows, "file_path string, generation long, line_no long, line string")
    got = {r.file_path[5]: tuple(r)[1:] for r in nested.load_by_contract_version(lake, lines, manifest, versions).collect()}
    assert got == {
        "1": (0, "customers", 1, 1, 1), "2": (1, "customers", 2, 2, 0), "3": (0, "customers", 3, 1, 1),
        "4": (0, "customers", None, None, None), "5": (0, "customers", None, None, None),
    }
    staged = lake.read("staging", "customers").select("id", "city", "notes").collect()
    assert sorted(map(tuple, staged), key=str) == [(1, None, None), (2, "Rome", None), (3, None, None), (None, None, "n")]
    assert lake.read("quarantine", QUARANTINE_TABLE).count() == 2


def expected_contracts(files):
    seen, named = defaultdict(list), set()
    for path, header, lines in files:
        stem = path.split("/")[-1].replace(".csv", "")
        if len(set(header)) < len(header):
            continue
        named |= {(stem, name) for name in header}
        for values in filter(lambda v: len(v) == len(header), map(split_line, lines)):
            for name, value in zip(header, values):
                seen[stem, name].append(value)
    out = set()
    for key in named:
        filled = [x for x in seen[key] if x]
        share = lambda test: filled and 100 * sum(map(test, filled)) >= 99 * len(filled)
        kinds = [k for k in ("INTEGER", "FLOAT", "DATE", "TIMESTAMP") if share(lambda x: parse(x, k) is not None)]
        kinds += ["BOOLEAN"] * bool(share(lambda x: x.lower() in ("true", "false"))) + ["STRING"]
        required = seen[key] and 100 * len(filled) >= 99 * len(seen[key])
        out.add((*key, kinds[0], "REQUIRED" if required else "NULLABLE", len(seen[key]), len(filled)))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_contracts_proposed_for_landed_files(spark, data_root, name):
    folder = f"{data_root}/{name}"
    files = [(p, h, t) for table in ("landed_lines", "nested_lines") for p, _, h, t in files_of(folder, table) if p.endswith(".csv")]
    assert set(map(tuple, infer_contracts(spark, folder).collect())) == expected_contracts(files)


def test_shares_are_exact(spark):
    # Made-up files at the edge of 99 in 100, one without lines and one that repeats a name.
    edge = [f"{i}" for i in range(99)]
    files = [
        ("a/x.csv", ["n", "flag"], [f"{i},TRUE" for i in edge] + ["x,false"]), ("a/y.csv", ["n"], edge + ["x", "y"]),
        ("a/z.csv", ["n", "m"], [f"{i}," for i in edge] + [",", "1"]), ("a/none.csv", ["a", ""], []), ("b/x.csv", ["n", "n"], ["1,2"]),
    ]
    rows = [(p, 1, n, t) for p, header, lines in files for n, t in enumerate([",".join(header), *lines], 1)]
    lines = spark.createDataFrame(rows, "file_path string, generation long, line_no long, line string")
    assert set(map(tuple, propose_contracts(lines).collect())) == expected_contracts(files)
