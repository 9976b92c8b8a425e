"""Customer versions merged into a history, against a walk over each customer's rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from landfall.operators.cleaning import CUSTOMER_COLUMNS, clean_customers
from landfall.plans import history
from landfall.plans.ingest import newest_rows
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import Lake
from landfall.sources.tables import read_table


def expected(rows):
    """``rows`` are tuples in the order of CUSTOMER_COLUMNS: id first, start and end last."""
    ends, starts = {}, defaultdict(lambda: defaultdict(int))
    for *version, end in rows:
        ends[tuple(version)] = min(end, ends.get(tuple(version), end))
    for version in ends:
        starts[version[0]][version[-1]] += 1
    out = []
    for version, end in ends.items():
        later = [s for s in starts[version[0]] if s > version[-1]]
        out.append((*version, min([end, *later]), starts[version[0]][version[-1]] > 1))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_of_staged_and_landed_customers(spark, data_root, name):
    folder = f"{data_root}/{name}"
    lines, manifest, contracts = (read_table(spark, folder, t) for t in ("landed_lines", "file_mappings", "field_contracts"))
    landed = newest_rows(lines, manifest, contracts, "customers").select(*CUSTOMER_COLUMNS)
    rows = clean_customers(read_table(spark, folder, "staged_customers").union(landed)).collect()
    got = sorted((tuple(r) for r in history.customer_history(spark, folder).collect()), key=repr)
    assert got == expected([tuple(r) for r in rows])


def test_loading_again_or_in_parts_gives_the_same_history(spark):
    # Made-up customers, one of them with very many versions.
    rng = random.Random(4)
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    rows = []
    for i in range(600):
        start = rng.randint(0, 400)
        customer = "C1" if i % 3 else f"C{rng.randint(2, 40)}"
        rows.append((customer, "Ann", "Lee", None, dt.date(1990, 1, 1), None, rng.choice("XY"), "A1", day(start), day(start + rng.choice([0, 5, 9999]))))
    schema = read_schema(spark)
    lake = Lake(spark, fresh_dir(spark, "history-test"), suffix=f"_{run_suffix()}")
    want = expected(rows)
    for part in (rows[:200], rows[100:], rows[:50]):
        table = history.update_customer_history(lake, spark.createDataFrame(part, schema))
    got = table.collect()
    assert sorted((tuple(r) for r in got), key=repr) == want
    by_customer = defaultdict(list)
    for r in got:
        if not r.conflict:
            by_customer[r.customer_id].append((r.valid_from_dttm, r.valid_to_dttm))
    for spans in by_customer.values():
        spans.sort()
        assert all(end <= start for (_, end), (start, _) in zip(spans, spans[1:]))


def read_schema(spark):
    names = {"date_of_birth": "date", "valid_from_dttm": "timestamp", "valid_to_dttm": "timestamp"}
    return ", ".join(f"{c} {names.get(c, 'string')}" for c in CUSTOMER_COLUMNS)
