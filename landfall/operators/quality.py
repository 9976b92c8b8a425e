"""Quality gates that guard promotion of a staged table.

A gate is a list of checks counted over the staged rows: required columns not null, the id
unique, and a time column not in the future. All counts come from one aggregate grouped by
the id (partial aggregation folds a hot id on the map side); the few report rows are the
only thing the driver reads before it decides to raise.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.dates import as_of_date, next_midnight
from landfall.operators.joins import broadcast_if_bounded

REPORT_COLUMNS = ("position", "check", "failures", "passed", "message")


@dataclass(frozen=True)
class Gate:
    """The checks of one table, in the order their failures are raised."""

    id_column: str
    required: tuple[str, ...]
    future_timestamps: tuple[str, ...] = ()
    future_dates: tuple[str, ...] = ()
    # check name -> text after "Validation failed: N "
    messages: dict[str, str] = field(default_factory=dict)
    # check names in position order
    order: tuple[str, ...] = ()


CUSTOMERS_GATE = Gate(
    id_column="customer_id",
    required=(
        "customer_id",
        "first_name",
        "last_name",
        "date_of_birth",
        "postcode",
        "valid_from_dttm",
        "valid_to_dttm",
    ),
    future_timestamps=("valid_from_dttm",),
    future_dates=("date_of_birth",),
    messages={
        "missing_required": "missing required fields",
        "duplicate_ids": "duplicate customer_ids",
        "future_valid_from": "rows have future valid_from dates",
        "future_birth_date": "rows have invalid future date_of_birth values",
    },
    order=("missing_required", "duplicate_ids", "future_valid_from", "future_birth_date"),
)

TRANSACTIONS_GATE = Gate(
    id_column="transaction_id",
    required=("transaction_id", "customer_id", "transaction_dttm", "amount"),
    future_timestamps=("transaction_dttm",),
    messages={
        "missing_required": "missing required fields",
        "duplicate_ids": "duplicate transaction_ids",
        "future_transaction_dttm": "rows have future transaction_dttm dates",
    },
    order=("missing_required", "duplicate_ids", "future_transaction_dttm"),
)


class GateFailed(RuntimeError):
    """A staged table failed its quality gate; the curated table was left unchanged."""


def _row_checks(gate: Gate, as_of) -> dict[str, Column]:
    """Per-row predicates of the gate, by check name (the duplicate check is per id)."""
    checks: dict[str, Column] = {}
    missing = None
    for c in gate.required:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    checks["missing_required"] = missing
    future_names = [n for n in gate.order if n not in ("missing_required", "duplicate_ids")]
    predicates = [F.col(c) >= next_midnight(as_of) for c in gate.future_timestamps] + [
        F.col(c) > as_of_date(as_of) for c in gate.future_dates
    ]
    for name, predicate in zip(future_names, predicates):
        checks[name] = F.coalesce(predicate, F.lit(False))
    return checks


def gate_counts(staged: DataFrame, gate: Gate, as_of: str | dt.date | None = None) -> DataFrame:
    """One row holding every check's failure count; 0 on empty input."""
    checks = _row_checks(gate, as_of)
    per_id = staged.groupBy(gate.id_column).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(pred).alias(name) for name, pred in checks.items()],
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in checks
    ]
    totals.append(F.count_if(F.col("_rows") > 1).cast("bigint").alias("duplicate_ids"))
    return per_id.agg(*totals)


def gate_report(staged: DataFrame, gate: Gate, as_of: str | dt.date | None = None) -> DataFrame:
    """One row per check in position order: failures, passed and the message it raises."""
    counts = gate_counts(staged, gate, as_of)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(name).alias("check"),
                F.col(name).alias("failures"),
            )
            for i, name in enumerate(gate.order)
        ]
    )
    messages = F.create_map(
        *[x for name in gate.order for x in (F.lit(name), F.lit(gate.messages[name]))]
    )
    return counts.select(F.inline(entries)).select(
        "position",
        "check",
        "failures",
        (F.col("failures") == 0).alias("passed"),
        F.when(
            F.col("failures") > 0,
            F.format_string("Validation failed: %d %s", F.col("failures"), messages[F.col("check")]),
        ).alias("message"),
    )


def first_failure(report: DataFrame) -> str | None:
    """The message of the first failing check, read from the small report; None if all pass."""
    rows = report.filter(~F.col("passed")).orderBy("position").limit(1).collect()
    return rows[0]["message"] if rows else None


def enforce(report: DataFrame) -> None:
    """Raise the first failing check's message."""
    message = first_failure(report)
    if message is not None:
        raise GateFailed(message)


def failing_rows(
    staged: DataFrame,
    gate: Gate,
    keep: list[str],
    flag_names: dict[str, str],
    as_of: str | dt.date | None = None,
) -> DataFrame:
    """Rows failing at least one check, with one boolean per check.

    Duplicate ids are found by a grouped count (map-side combined, so a hot id costs one
    partial row per task) and joined back; no window gathers an id's rows into one task.
    """
    checks = _row_checks(gate, as_of)
    dup_ids = (
        staged.groupBy(gate.id_column)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 1)
        .select(gate.id_column, F.lit(True).alias("_dup"))
    )
    flagged = staged.join(broadcast_if_bounded(dup_ids), gate.id_column, "left")
    columns = {}
    for name in gate.order:
        pred = F.coalesce(F.col("_dup"), F.lit(False)) if name == "duplicate_ids" else checks[name]
        columns[flag_names.get(name, name)] = pred
    with_flags = flagged.select(*keep, *[p.alias(n) for n, p in columns.items()])
    any_failure = None
    for name in columns:
        any_failure = F.col(name) if any_failure is None else any_failure | F.col(name)
    return with_flags.filter(any_failure)


def with_failed_checks(rows: DataFrame, gate: Gate, as_of: str | dt.date | None = None) -> DataFrame:
    """``rows`` with ``failed``: the names of the gate's checks that each row breaks.

    Every row of a repeated id breaks the check on duplicates.
    """
    repeated = rows.groupBy(gate.id_column).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    checks = _row_checks(gate, as_of) | {"duplicate_ids": F.col("_rows").isNotNull()}
    failed = F.array_compact(F.array(*[F.when(checks[name], F.lit(name)) for name in gate.order]))
    return rows.join(repeated, gate.id_column, "left").select(*rows.columns, failed.alias("failed"))


def future_rows(
    df: DataFrame, column: str, as_of: str | dt.date | None = None
) -> DataFrame:
    """Rows whose timestamp is at or after midnight starting the day after the run date."""
    return df.filter(F.col(column) >= next_midnight(as_of))
