"""Reading quarantined records and checking them against the current contracts.

The quarantine log keeps each rejected row as the text of a record of field names and
values, ``{'name': 'value', ...}``: every name and value is a quoted text, in single quotes
or, when it holds a single quote, in double quotes, with backslash escapes inside. Names and
values are pulled out with built-in regular-expression functions, so a record is read where
its row sits, by whatever task holds it.

A record is checked by the same per-slot contract checks as a bound CSV line: the record's
names play the part of the header, so a field absent from the record is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators import validation as v
from landfall.operators.contracts import Contract

# One quoted text: single-quoted or double-quoted, a backslash escaping the next character.
QUOTED_TEXT = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""

# One "name: value" pair of a record.
PAIR = f"{QUOTED_TEXT}: {QUOTED_TEXT}"
PAIR_PATTERN = f"({QUOTED_TEXT}): ({QUOTED_TEXT})"

# A whole record: braces around zero or more pairs separated by ", ".
RECORD_PATTERN = rf"^\{{(?:{PAIR}(?:, {PAIR})*+)?\}}$"

# Failure reasons only a record can have.
UNREADABLE = "unreadable"
UNDECLARED = "undeclared"


def unquote_text(quoted: Column) -> Column:
    """The text inside a quoted name or value; a backslash keeps the character after it."""
    inner = F.regexp_extract(quoted, r"(?s)^.(.*).$", 1)
    return F.regexp_replace(inner, r"\\(.)", "$1")


def record_names(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(record, F.lit(PAIR_PATTERN), 1), unquote_text)


def record_values(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(record, F.lit(PAIR_PATTERN), 2), unquote_text)


def bound_records(records: DataFrame, contracts: dict[str, Contract]) -> DataFrame:
    """Bind the fields of each record to its ``contract`` by name and check them.

    ``records`` has the arrays ``header`` and ``fields``, names and values in one order. Adds the
    value of each contract slot and ``error``: the failures in contract field order, then names
    that the contract does not declare, as ``name: reason`` joined by ``; `` (empty when the
    record passes).
    """
    width = max((len(c.fields) for c in contracts.values()), default=0)
    rows = records.select("*", *v.slot_positions(contracts))
    values = [F.get(F.col("fields"), F.col(v.slot_position(j))) for j in range(width)]
    rows = rows.select("*", *[F.nullif(c, F.lit("")).alias(v.slot_value(j)) for j, c in enumerate(values)])
    declared = F.lit(None).cast("array<string>")
    for name in sorted(contracts):
        names = F.array(*[F.lit(n) for n in contracts[name].names])
        declared = F.when(F.col("contract") == F.lit(name), names).otherwise(declared)
    undeclared = F.transform(
        F.array_distinct(F.filter(F.col("header"), lambda x: ~F.array_contains(declared, x))),
        lambda x: F.concat(x, F.lit(f": {UNDECLARED}")),
    )
    failures = [f for f in (v.slot_failure(contracts, j) for j in range(width)) if f is not None]
    return rows.withColumn("error", F.concat_ws(v.ERROR_SEPARATOR, *failures, undeclared)).drop(
        *[v.slot_position(j) for j in range(width)]
    )


def check_records(rows: DataFrame, contracts: dict[str, Contract], record: str = "raw_row") -> DataFrame:
    """Check the record text of each row against the contract named by its ``table``.

    Adds ``passes`` (null when the table has no contract) and ``error``, as ``bound_records``
    gives it. A text that is not a record fails as ``record: unreadable``.
    """
    known = F.col("table").isin(*sorted(contracts)) if contracts else F.lit(False)
    bound = bound_records(
        rows.select(
            "*",
            F.when(known, F.col("table")).alias("contract"),
            record_names(F.col(record)).alias("header"),
            record_values(F.col(record)).alias("fields"),
        ),
        contracts,
    )
    error = F.when(
        F.col("contract").isNotNull(),
        F.when(F.col(record).rlike(RECORD_PATTERN), F.col("error")).otherwise(F.lit(f"record: {UNREADABLE}")),
    )
    return bound.select(*rows.columns, error.alias("error")).withColumn("passes", F.col("error") == F.lit(""))
