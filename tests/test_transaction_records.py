"""The stream of transaction records: each message counts once, across repeats, delays and restarts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import QUARANTINE_TABLE, Lake
from landfall.sources.tables import read_table
from landfall.streaming.transaction_records import load_records, run_record_stream

MESSAGE = "file_path string, generation long, line_no long, fields map<string, string>"


def made_up_messages():
    """Messages made up for the test; every ninth is invalid, and some have equal fields."""
    rng = random.Random(8)
    out = []
    for n in range(120):
        at = dt.datetime(2024, 1 + rng.randint(0, 1), 1, rng.randint(0, 3), rng.randint(0, 59))
        fields = {"transaction_id": f"T{n // 2}", "customer_id": "C1", "transaction_dttm": f"{at}Z", "amount": str(rng.randint(-9, 99))}
        if n % 9 == 0:
            fields |= rng.choice([{"amount": "abc"}, {"customer_id": ""}, {"colour": "red"}])
        out.append(("in", 1, n, fields))
    return [*out, ("in", 2, 0, None)]


def is_valid(fields):
    return fields is not None and fields["amount"] != "abc" and fields["customer_id"] != "" and "colour" not in fields


def test_each_message_counts_once(spark, data_root):
    contracts = read_table(spark, f"{data_root}/sf0.001", "field_contracts")
    messages = made_up_messages()
    lake = Lake(spark, fresh_dir(spark, "records-test"), suffix=f"_{run_suffix()}")
    folder, work = fresh_dir(spark, "messages"), fresh_dir(spark, "records")
    deliver = lambda some: spark.createDataFrame(some, MESSAGE).coalesce(1).write.mode("append").parquet(folder)
    deliver(messages[40:] + messages[90:])
    run_record_stream(lake, folder, "*.parquet", contracts, work)
    deliver(messages[30:60])
    deliver(messages[:50] + messages[70:])
    got = {r[0]: tuple(r)[1:] for r in run_record_stream(lake, folder, "*.parquet", contracts, work, files_per_batch=1).collect()}

    valid = [m[3] for m in messages if is_valid(m[3])]
    want = defaultdict(lambda: (0, 0.0))
    for fields in valid:
        hour = dt.datetime.fromisoformat(fields["transaction_dttm"][:-1]).replace(minute=0)
        want[hour] = want[hour][0] + 1, want[hour][1] + float(fields["amount"])
    assert got == want
    assert Counter(r.transaction_id for r in lake.read("staging", "transactions").collect()) == Counter(f["transaction_id"] for f in valid)
    log = lake.read("quarantine", QUARANTINE_TABLE).collect()
    assert len(log) == len(messages) - len(valid)
    assert {r.table for r in log} == {"transactions"} and all(r.raw_row and r.error for r in log)


@pytest.mark.parametrize("times", [1, 3])
def test_a_repeated_batch_changes_nothing(spark, data_root, times):
    contracts = read_table(spark, f"{data_root}/sf0.001", "field_contracts")
    lake = Lake(spark, fresh_dir(spark, "records-repeat"), suffix=f"_{run_suffix()}")
    load = load_records(lake, contracts, fresh_dir(spark, "records-repeat"))
    messages = made_up_messages()
    for _ in range(times):
        load(spark.createDataFrame(messages, MESSAGE), 4)
    valid = sum(is_valid(m[3]) for m in messages)
    assert lake.read("staging", "transactions").count() == valid
    assert lake.read("quarantine", QUARANTINE_TABLE).count() == len(messages) - valid
