"""Re-checking quarantined records against the contracts, compared with a plain Python check.

The model reads each record with ``ast.literal_eval`` and applies the contract field by
field with the value parsers of the line-by-line ingest model.
"""

from __future__ import annotations

import ast

import pandas as pd
import pytest

from landfall.operators.contracts import load_contracts
from landfall.operators.records import check_records
from landfall.plans.logs import quarantine_reload
from tests.landing_model import parse

CHECKED_TYPES = {"FLOAT", "INTEGER", "DATE", "TIMESTAMP"}


def _contracts(folder: str) -> dict[str, list]:
    specs = pd.read_parquet(f"{folder}/field_contracts.parquet").drop_duplicates()
    return {
        name: list(group.sort_values("position").itertuples())
        for name, group in specs.groupby("contract")
    }


def expected_error(table: str, record: str, contracts: dict[str, list]):
    """(passes, error) of one record, or (None, None) when its table has no contract."""
    if table not in contracts:
        return None, None
    try:
        fields = ast.literal_eval(record)
    except (ValueError, SyntaxError):
        return False, "record: unreadable"
    if not isinstance(fields, dict):
        return False, "record: unreadable"
    spec = contracts[table]
    failures = []
    for s in spec:
        raw = fields.get(s.name, "")
        value = None if raw == "" else raw
        if value is None and s.mode == "REQUIRED":
            failures.append(f"{s.name}: missing")
        elif value is not None and s.type in CHECKED_TYPES and parse(value, s.type) is None:
            failures.append(f"{s.name}: bad_type")
    declared = {s.name for s in spec}
    failures += [f"{name}: undeclared" for name in fields if name not in declared]
    error = "; ".join(failures)
    return error == "", error


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_reload_matches_a_record_by_record_check(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    log = pd.read_parquet(f"{folder}/quarantine_log.parquet")
    contracts = _contracts(folder)
    expected = {}
    for (table, path, record), group in log.groupby(["table", "file_path", "raw_row"]):
        passes, error = expected_error(table, record, contracts)
        last = group.sort_values("ingestion_ts", kind="stable").iloc[-1]
        expected[(table, path, record)] = (len(group), passes, error, last["ingestion_ts"])
    got = {
        (r["table"], r["file_path"], r["raw_row"]): r
        for r in quarantine_reload(spark, folder).collect()
    }
    assert got.keys() == expected.keys()
    for key, (copies, passes, error, last_ts) in expected.items():
        row = got[key]
        assert (row["copies"], row["passes"], row["error"]) == (copies, passes, error), key
        assert pd.Timestamp(row["last_ts"]).tz_localize(None) == pd.Timestamp(last_ts).tz_convert(None)


def test_reload_reads_quotes_escapes_and_odd_records(spark, data_root):
    contracts = load_contracts(spark.read.parquet(f"{data_root}/sf0.001/field_contracts.parquet"))
    # Made-up records for the test, covering both quote styles, escapes and broken text.
    rows = [
        ("customers", "{'customer_id': 'C1', 'first_name': \"O'Brien\", 'last_name': 'Ng', "
         "'date_of_birth': '1980-01-01', 'postcode': 'AB1', "
         "'valid_from_dttm': '2020-01-01T00:00:00Z', 'valid_to_dttm': '2999-12-31T00:00:00Z'}"),
        ("customers", "{'customer_id': 'C2', 'first_name': 'it\\'s', 'last_name': 'a\\\\b', "
         "'date_of_birth': '1980-02-30', 'postcode': '', "
         "'valid_from_dttm': '2020-01-01T00:00:00Z', 'valid_to_dttm': 'soon', 'nickname': 'x'}"),
        ("transactions", "{}"),
        ("transactions", "not a record"),
        ("transactions", "{'transaction_id': 'T1', 'customer_id': 'C1', "
         "'transaction_dttm': '2021-01-01 10:00:00', 'amount': '1e3', 'balance_after': 'inf'}"),
        ("ledger", "{'anything': 'goes'}"),
    ]
    df = spark.createDataFrame(rows, "table string, raw_row string")
    got = [(r["table"], r["raw_row"], r["passes"], r["error"]) for r in check_records(df, contracts).collect()]
    folder = f"{data_root}/sf0.001"
    model = _contracts(folder)
    for table, record, passes, error in got:
        assert (passes, error) == expected_error(table, record, model), record
    by_record = {record: error for _, record, _, error in got}
    assert by_record[rows[0][1]] == ""
    assert by_record[rows[1][1]] == (
        "date_of_birth: bad_type; postcode: missing; valid_to_dttm: bad_type; nickname: undeclared"
    )
    assert by_record["not a record"] == "record: unreadable"
    assert by_record[rows[4][1]] == "balance_after: bad_type"
    assert by_record[rows[5][1]] is None
