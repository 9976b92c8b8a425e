"""The outcome of every landed line, against plain loops and the counts of a load."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from landfall.operators.routing import route_nested_paths
from landfall.plans import nested, trace
from landfall.sources.tables import read_table
from tests.landing_model import BOM, parse, split_line
from tests.test_nested_folders import checked, fields_of

AS_OF = dt.date(2025, 12, 31)
MIDNIGHT = parse("2026-01-01T00:00:00Z", "TIMESTAMP")


def late(row, contract):
    if contract == "customers":
        return parse(row["valid_from_dttm"], "TIMESTAMP") >= MIDNIGHT or parse(row["date_of_birth"], "DATE") > AS_OF
    return parse(row["transaction_dttm"], "TIMESTAMP") >= MIDNIGHT


def expected(folder, routes):
    lines = pd.concat([pd.read_parquet(f"{folder}/{t}.parquet") for t in ("landed_lines", "nested_lines")])
    newest, contracts = lines.groupby("file_path")["generation"].max(), fields_of(folder)
    out, valid = {}, []
    for (path, generation), group in lines.groupby(["file_path", "generation"]):
        text = dict(zip(group["line_no"], group["line"]))
        first = text.get(1, "").removeprefix(BOM)
        header, contract = first.split(","), path.split("/")[-1].replace(".csv", "")
        fields = contracts.get(contract)
        usable = 1 in text and fields and set(header) <= {f[0] for f in fields} and len(set(header)) == len(header)
        target = routes[path]
        for n, line in text.items():
            key = path, generation, n
            if not target[1]:
                out[key] = "unmapped"
            elif generation < newest[path]:
                out[key] = "superseded"
            elif not usable:
                out[key] = "skipped"
            elif n == 1 or line == first:
                out[key] = "header"
            elif not checked(line, header, fields):
                out[key] = "rejected"
            else:
                out[key] = "staged"
                if contract != "accounts":
                    row = dict(zip(header, split_line(line)))
                    valid.append((key, contract, (*target, row[f"{contract[:-1]}_id"]), row))
    ids = Counter(name for _, _, name, _ in valid)
    for key, contract, name, row in valid:
        if ids[name] > 1 or late(row, contract):
            out[key] = "blocking"
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_line_has_its_outcome(spark, data_root, name):
    folder = f"{data_root}/{name}"
    flat, deep, manifest, contracts = (
        read_table(spark, folder, t) for t in ("landed_lines", "nested_lines", "file_mappings", "field_contracts")
    )
    paths = flat.union(deep).select("file_path").distinct()
    routes = {r.file_path: (r.dataset, r.table) for r in route_nested_paths(paths, manifest, contracts).collect()}
    got = trace.trace_landed_lines(spark, folder, AS_OF).collect()
    want = expected(folder, routes)
    assert len(got) == len(want) == flat.count() + deep.count()
    assert {(r.file_path, r.generation, r.line_no): r.outcome for r in got} == want
    assert all((r.dataset, r.table) == routes[r.file_path] for r in got)
    assert set(want.values()) >= {"unmapped", "skipped", "header", "rejected", "blocking", "staged"}


def test_outcomes_add_up_to_the_counts_of_a_load(spark, sf0001):
    counts = {r.file_path: r for r in nested.ingest_nested_folders(spark, sf0001).collect() if r.valid_rows is not None}
    found = trace.trace_landed_lines(spark, sf0001).groupBy("file_path", "generation").agg(
        F.count_if(F.col("outcome").isin("staged", "blocking")).alias("valid"), F.count_if(F.col("outcome") == "rejected").alias("rejected")
    )
    sums = {(r.file_path, r.generation): (r.valid, r.rejected) for r in found.collect()}
    assert counts
    for path, r in counts.items():
        assert sums[path, r.generation] == (r.valid_rows, r.rejected_rows)
