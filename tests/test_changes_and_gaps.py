"""Changed records and gaps in validity agree with plain searches over small random tables."""

from __future__ import annotations

import datetime as dt
import random

from landfall.operators.changes import changed_records
from landfall.plans.history import outside_validity

SCHEMA = "id string, name string, amount double"


def _expected(old, new):
    found = {}
    for key in {r[0] for r in old + new}:
        a, b = ({r for r in rows if r[0] == key} for rows in (old, new))
        if a != b:
            fields = [c for i, c in enumerate(("id", "name", "amount")) if {r[i] for r in a} != {r[i] for r in b}]
            found[key] = ("changed", fields) if a and b else ("added" if b else "removed", [])
    return found


def test_changed_records(spark):
    luck = random.Random(3)

    def rows():
        return [
            (luck.choice([None, *"abcdefgh"]), luck.choice([None, "", "x"]), luck.choice([None, 0.0, -0.0, 1.5])) for _ in range(14)
        ]

    cases = [(rows(), rows()) for _ in range(4)]
    cases.append(([("a", "x", 1.0), ("a", "y", 2.0)], [("a", "x", 2.0), ("a", "y", 1.0)]))  # the same values, combined otherwise
    for old, new in cases:
        for a, b in ((old, new), (old, old), ([], new)):
            found = changed_records(spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA), "id")
            assert {r["id"]: (r["change"], r["fields"]) for r in found.collect()} == _expected(a, b)


def test_transactions_outside_validity(spark):
    luck = random.Random(5)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    versions = [(f"c{luck.randrange(12)}", day(luck.randrange(30)), day(luck.randrange(40))) for _ in range(30)]
    versions.append(("c1", day(35), None))
    paid = [(str(i), f"c{luck.randrange(14)}", day(luck.randrange(-3, 45)), 1.0) for i in range(300)]
    expected = set()
    for row in paid:
        own, time = [v for v in versions if v[0] == row[1]], row[2]
        if own and not any(start <= time and (end is None or time < end) for _, start, end in own):
            last = max((end for _, _, end in own if end and end <= time), default=None)
            expected.add((*row, last, min((start for _, start, _ in own if start > time), default=None)))
    history = spark.createDataFrame(versions, "customer_id string, valid_from_dttm timestamp, valid_to_dttm timestamp")
    transactions = spark.createDataFrame(paid, "transaction_id string, customer_id string, transaction_dttm timestamp, amount double")
    found = [tuple(r) for r in outside_validity(transactions, history).collect()]
    assert len(found) == len(expected) and set(found) == expected
