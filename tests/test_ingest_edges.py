"""Ingest rules on a tiny landing area made up for the test, full of edge cases.

Byte-order marks, unusable headers, quoted fields with commas and doubled quotes, broken
quotes, blank lines, copies of the header inside the data, and the boundary values of every
contract type. The jobs must agree with the plain-Python model line by line.
"""

from __future__ import annotations

import tempfile

import pandas as pd
import pytest

from tests.landing_model import model
from tests.test_ingest_rules import (
    test_bind_fields,
    test_file_headers,
    test_file_reject_rates,
    test_rejects_complement_valid_rows,
    test_typed_loads,
    test_validation_error_counts,
)

TX_HEADER = "transaction_id,customer_id,transaction_dttm,amount,transaction_type,merchant_name,category,balance_after"
CU_HEADER = (
    "customer_id,first_name,last_name,email,date_of_birth,phone,city,postcode,"
    "valid_from_dttm,valid_to_dttm"
)
AC_HEADER = "account_id,active,opened_on,branch_code"

# All values below are made up for the test.
TRANSACTION_LINES = [
    "﻿" + TX_HEADER,
    "T1,C1,2024-01-02 10:11:12,10.,debit,Shop,food,1.5",
    "T2,C1,2024-01-02T10:11:12.123456Z,.5,debit,\"Shop, Inc\",food,",
    "T3,C2,2024-01-02T10:11:12+02:00,1.2e3,,\"He said \"\"hi\"\"\",,",
    "T4,C2,2024-01-02T10:11:12-05:30, 7 ,x,y,z,1E-2",
    "T5,C3,2024-02-30 00:00:00,1,a,b,c,2",
    "T6,C3,2024-01-02 10:11:12.1234567,1,a,b,c,2",
    "T7,C3,2024-01-02 10:11,1,a,b,c,2",
    "T8,C3,2024-01-02 10:11:12,1_000,a,b,c,2",
    "T9,C3,2024-01-02 10:11:12,nan,a,b,c,inf",
    "T10,C3,2024-01-02 10:11:12,0x10,a,b,c,1d",
    "T11,,2024-01-02 10:11:12,1,a,b,c,2",
    ",C4,2024-01-02 10:11:12,,a,b,c,2",
    "T12,C4,2024-01-02 10:11:12,1,a,b,c",
    "T13,C4,2024-01-02 10:11:12,1,a,b,c,2,extra",
    "",
    TX_HEADER,
    "T14,C5,2024-01-02 10:11:12,1e400,a,b,c,2",
    "T15,C5,\"2024-01-02 10:11:12\",\"3.25\",a,\"broken \"quote,c,2",
    "T16,C5,2024-01-02 10:11:12Z,-0.0,a,\"\",c,+4.",
    "T16,C5,2024-01-02 10:11:12Z,-0.0,a,\"\",c,+4.",
]

CUSTOMER_LINES = [
    CU_HEADER,
    "C1,Ann,Lee,a@x.org,1980-05-17,1,City,PC1,2015-05-05T00:00:00Z,5999-12-31T23:59:59Z",
    "C2,Bo,Ng,,1980-5-7,,City,PC2,2015-05-05T00:00:00Z,5999-12-31T23:59:59Z",
    "C3,Cy,Oz,,17/05/1980,,City,PC3,2015-05-05T00:00:00Z,5999-12-31T23:59:59Z",
    "C4,Di,Po,,1980-02-30,,City,PC4,2015-05-05T00:00:00Z,5999-12-31T23:59:59Z",
    "C5,   ,Qu,,2000-02-29,,City,PC5,2015-05-05T00:00:00Z,5999-12-31T23:59:59Z",
    "C6,Ed,Ru,,2000-02-29,,City,,2015-05-05T00:00:00Z,5999-12-31T23:59:59Z",
]

# A header without the email and phone columns: both are optional, so lines still load.
SHORT_CUSTOMER_LINES = [
    "customer_id,first_name,last_name,date_of_birth,city,postcode,valid_from_dttm,valid_to_dttm",
    "C7,Fa,Su,1990-01-01,Town,PC7,2015-05-05 00:00:00,5999-12-31 23:59:59",
]

ACCOUNT_LINES = [
    AC_HEADER,
    "7,TRUE,2010-01-01,115",
    "+7,true ,2010-01-01,abc",
    "7.0,yes,2010-01-01,",
    "1_000,,,",
    "9223372036854775807,True,,",
    "9223372036854775808,false,,",
    " -3 ,False,2010-13-01,",
    ",true,,",
]

UNUSABLE_LINES = [
    "customer_id,first_name,customer_id,nickname",
    "C9,Gi,C9,G",
]


def _lines(path, generation, texts):
    return [
        {"file_path": path, "generation": generation, "line_no": i + 1, "line": t}
        for i, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def tables():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = (
        _lines("data/drop-1/transactions.csv", 1, TRANSACTION_LINES)
        + _lines("data/drop-1/transactions.csv", 2, TRANSACTION_LINES[:3])
        + _lines("data/customers.csv", 5, CUSTOMER_LINES)
        + _lines("data/drop-2/customers.csv", 6, SHORT_CUSTOMER_LINES)
        + _lines("data/a/b/customers.csv", 7, CUSTOMER_LINES[:2])
        + _lines("data/drop-3/accounts.csv", 8, ACCOUNT_LINES)
        + _lines("data/drop-4/customers.csv", 9, UNUSABLE_LINES)
        + _lines("data/drop-5/transactions.CSV", 10, TRANSACTION_LINES[:2])
        + _lines("other/accounts.csv", 11, ACCOUNT_LINES[:2])
    )
    pd.DataFrame(rows).to_parquet(f"{folder}/landed_lines.parquet", index=False)
    pd.DataFrame(
        [
            {"csv_path": "data/transactions.csv", "dataset": "staging", "table": "transactions", "position": 2},
            {"csv_path": "data/customers.csv", "dataset": "staging", "table": "customers", "position": 1},
            {"csv_path": "data/customers.csv", "dataset": "staging", "table": "customer_copy", "position": 4},
            {"csv_path": "data/accounts.csv", "dataset": "staging", "table": "accounts", "position": 3},
        ]
    ).to_parquet(f"{folder}/file_mappings.parquet", index=False)
    specs = [
        ("transactions", 1, "transaction_id", "STRING", "REQUIRED"),
        ("transactions", 2, "customer_id", "STRING", "REQUIRED"),
        ("transactions", 3, "transaction_dttm", "TIMESTAMP", "REQUIRED"),
        ("transactions", 4, "amount", "FLOAT", "REQUIRED"),
        ("transactions", 5, "transaction_type", "STRING", "NULLABLE"),
        ("transactions", 6, "merchant_name", "STRING", "NULLABLE"),
        ("transactions", 7, "category", "STRING", "NULLABLE"),
        ("transactions", 8, "balance_after", "FLOAT", "NULLABLE"),
        ("customers", 1, "customer_id", "STRING", "REQUIRED"),
        ("customers", 2, "first_name", "STRING", "REQUIRED"),
        ("customers", 3, "last_name", "STRING", "REQUIRED"),
        ("customers", 4, "email", "STRING", "NULLABLE"),
        ("customers", 5, "date_of_birth", "DATE", "REQUIRED"),
        ("customers", 6, "phone", "STRING", "NULLABLE"),
        ("customers", 7, "city", "STRING", "NULLABLE"),
        ("customers", 8, "postcode", "STRING", "REQUIRED"),
        ("customers", 9, "valid_from_dttm", "TIMESTAMP", "REQUIRED"),
        ("customers", 10, "valid_to_dttm", "TIMESTAMP", "REQUIRED"),
        ("accounts", 1, "account_id", "INTEGER", "REQUIRED"),
        ("accounts", 2, "active", "BOOLEAN", "NULLABLE"),
        ("accounts", 3, "opened_on", "DATE", None),
        ("accounts", 4, "branch_code", "NUMERIC", "nullable"),
    ]
    pd.DataFrame(specs, columns=["contract", "position", "name", "type", "mode"]).to_parquet(
        f"{folder}/field_contracts.parquet", index=False
    )
    return folder, model(folder)


def test_model_sees_the_edges(tables):
    _, expected = tables
    assert any(not h["usable"] for h in expected.headers.values())
    reasons = {r for v in expected.rejected.values() for _, r in v["failures"]}
    assert reasons == {"missing", "bad_type", "field_count"}
    assert expected.headers[("data/drop-1/transactions.csv", 1)]["header"][0] == "transaction_id"

