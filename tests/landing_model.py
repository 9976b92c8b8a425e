"""A plain-Python model of routing, header checks, binding and validation.

It reads the small landing tables with pandas and walks every line by hand, one character
at a time, so the Spark jobs can be checked against an independent, obviously-correct
version on table sets small enough for a loop.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field

import pandas as pd

BOM = "﻿"
DIGITS = set("0123456789")


def route(path: str, manifest: pd.DataFrame, contract_names: set[str]) -> dict:
    entries = {}
    for row in manifest.sort_values("position").itertuples():
        entries.setdefault(row.csv_path, row)
    key = path
    if key not in entries:
        parts = path.split("/")
        if len(parts) == 3 and parts[0] == "data":
            key = f"data/{parts[2]}"
    hit = entries.get(key)
    stem = path.split("/")[-1].replace(".csv", "")
    return {
        "file_path": path,
        "dataset": hit.dataset if hit is not None else None,
        "table": hit.table if hit is not None else None,
        "mapped": hit is not None,
        "stem": stem,
        "contract": stem if stem in contract_names else None,
    }


def split_line(line: str) -> list[str]:
    """Fields of a CSV line: quoted fields may hold commas and doubled quotes.

    A field opening with a quote that is not closed right before a comma or the line end
    is read as plain text up to the next comma.
    """
    fields: list[str] = []
    i = 0
    n = len(line)
    while True:
        if i < n and line[i] == '"':
            j = i + 1
            text = []
            closed_at = None
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        text.append('"')
                        j += 2
                        continue
                    if j + 1 == n or line[j + 1] == ",":
                        closed_at = j
                    break
                text.append(line[j])
                j += 1
            if closed_at is not None:
                fields.append("".join(text))
                i = closed_at + 1
                if i == n:
                    return fields
                i += 1
                continue
        end = line.find(",", i)
        if end < 0:
            fields.append(line[i:])
            return fields
        fields.append(line[i:end])
        i = end + 1


def _all_digits(text: str) -> bool:
    return len(text) > 0 and all(c in DIGITS for c in text)


def parse_float(text: str):
    body = text.strip(" ")
    if not body or any(c not in "0123456789+-.eE" for c in body):
        return None
    try:
        value = float(body)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def parse_integer(text: str):
    body = text.strip(" ")
    digits = body[1:] if body[:1] in ("+", "-") else body
    if not _all_digits(digits):
        return None
    value = int(body)
    return value if -(2**63) <= value < 2**63 else None


def parse_date(text: str):
    if len(text) != 10 or text[4] != "-" or text[7] != "-":
        return None
    y, m, d = text[:4], text[5:7], text[8:]
    if not (_all_digits(y) and _all_digits(m) and _all_digits(d)):
        return None
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def parse_timestamp(text: str):
    """Microseconds since the epoch, UTC, or None."""
    day = parse_date(text[:10])
    if day is None or len(text) < 19 or text[10] not in "T ":
        return None
    clock = text[11:19]
    if clock[2] != ":" or clock[5] != ":":
        return None
    hh, mm, ss = clock[:2], clock[3:5], clock[6:8]
    if not (_all_digits(hh) and _all_digits(mm) and _all_digits(ss)):
        return None
    rest = text[19:]
    micros = 0
    if rest.startswith("."):
        k = 1
        while k < len(rest) and rest[k] in DIGITS:
            k += 1
        frac = rest[1:k]
        if not 1 <= len(frac) <= 6:
            return None
        micros = int(frac.ljust(6, "0"))
        rest = rest[k:]
    offset = dt.timedelta(0)
    if rest == "Z" or rest == "":
        pass
    elif len(rest) == 6 and rest[0] in "+-" and rest[3] == ":":
        oh, om = rest[1:3], rest[4:6]
        if not (_all_digits(oh) and _all_digits(om)):
            return None
        offset = dt.timedelta(hours=int(oh), minutes=int(om))
        if rest[0] == "-":
            offset = -offset
    else:
        return None
    try:
        local = dt.datetime(day.year, day.month, day.day, int(hh), int(mm), int(ss), micros)
    except ValueError:
        return None
    epoch = dt.datetime(1970, 1, 1)
    return (local - offset - epoch) // dt.timedelta(microseconds=1)


def parse(text: str, type_name):
    if type_name == "FLOAT":
        return parse_float(text)
    if type_name == "INTEGER":
        return parse_integer(text)
    if type_name == "DATE":
        return parse_date(text)
    if type_name == "TIMESTAMP":
        return parse_timestamp(text)
    if type_name == "BOOLEAN":
        return text.lower() == "true"
    return text


@dataclass
class Landing:
    routes: dict = field(default_factory=dict)
    headers: dict = field(default_factory=dict)
    bound: dict = field(default_factory=dict)
    typed: dict = field(default_factory=dict)
    rejected: dict = field(default_factory=dict)
    data_lines: dict = field(default_factory=dict)


def model(tables_dir: str) -> Landing:
    lines = pd.read_parquet(f"{tables_dir}/landed_lines.parquet")
    manifest = pd.read_parquet(f"{tables_dir}/file_mappings.parquet")
    specs = pd.read_parquet(f"{tables_dir}/field_contracts.parquet").drop_duplicates()
    contracts = {
        name: list(group.sort_values("position").itertuples())
        for name, group in specs.groupby("contract")
    }
    out = Landing()
    for path in sorted(lines["file_path"].unique()):
        out.routes[path] = route(path, manifest, set(contracts))
    for (path, gen), group in lines.groupby(["file_path", "generation"]):
        r = out.routes[path]
        if r["contract"] is None:
            continue
        spec = contracts[r["contract"]]
        names = [s.name for s in spec]
        by_no = {int(x.line_no): x.line for x in group.itertuples()}
        header_line = by_no.get(1)
        if header_line is None:
            continue
        if header_line.startswith(BOM):
            header_line = header_line[1:]
        header = header_line.split(",")
        undeclared = sorted({h for h in header if h not in names})
        repeated = sorted({h for h in header if header.count(h) > 1})
        usable = not undeclared and not repeated
        out.headers[(path, gen)] = {
            "header": header,
            "undeclared": undeclared,
            "repeated": repeated,
            "missing": [n for n in names if n not in header],
            "usable": usable,
        }
        data = [(no, text) for no, text in sorted(by_no.items()) if no > 1 and text != header_line]
        out.data_lines[(path, gen)] = len(data)
        if not usable:
            continue
        for no, text in data:
            key = (path, int(gen), no)
            values = split_line(text)
            both = min(len(values), len(header))
            out.bound[key] = {
                "field_count": len(values),
                "fields": dict(zip(header[:both], values[:both])),
                "count_ok": len(values) == len(header),
            }
            failures = []
            row = {}
            if len(values) != len(header):
                failures.append((None, "field_count"))
            else:
                for s in spec:
                    raw = values[header.index(s.name)] if s.name in header else ""
                    value = None if raw == "" else raw
                    typed = None if value is None else parse(value, s.type)
                    if value is None and s.mode == "REQUIRED":
                        failures.append((s.name, "missing"))
                    elif value is not None and typed is None:
                        failures.append((s.name, "bad_type"))
                    row[s.name] = typed
            if failures:
                out.rejected[key] = {"table": r["stem"], "raw_line": text, "failures": failures}
            else:
                out.typed[key] = {"contract": r["contract"], "table": r["table"], "row": row}
    return out
