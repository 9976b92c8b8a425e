"""Strict text-to-type parsers for contract validation.

Each parser takes a non-empty text column and returns the typed value, or null when the
text is not a valid value of the type. A pattern guard runs before every Spark cast,
because Spark's casts accept more than the contracts allow (``1d`` and ``0x1p3`` as
doubles, ``2020`` as a date, a bare time as a timestamp today).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

# A finite ASCII decimal: optional sign, digits with an optional point and fraction (or a
# point and fraction alone), optional exponent; spaces allowed around it.
FLOAT_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# An optional sign and ASCII digits, spaces allowed around them.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"

# Exactly yyyy-MM-dd in ASCII digits.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# yyyy-MM-dd, 'T' or one space, HH:mm:ss, up to six fraction digits, then nothing (UTC),
# 'Z' or a +HH:MM / -HH:MM offset.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# Contract type names and the Spark type each becomes. Any other name is kept as text.
CONTRACT_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "FLOAT": DoubleType(),
    "INTEGER": LongType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
}


def spark_type_for(contract_type: str | None) -> DataType:
    """Spark type for a contract type name; unknown names (and null) are text."""
    return CONTRACT_TYPES.get(contract_type or "", StringType())


def parse_float(text: Column) -> Column:
    value = F.when(text.rlike(FLOAT_PATTERN), F.trim(text).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("bigint"))


def parse_boolean(text: Column) -> Column:
    """True only for 'true' in any case with no padding; any other text is false."""
    return F.when(text.isNotNull(), F.lower(text) == F.lit("true"))


def parse_date(text: Column) -> Column:
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """An instant; a value without an offset is read in UTC (the session time zone)."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_as(text: Column, contract_type: str | None) -> Column:
    """Typed value of ``text`` under a contract type; null when it does not parse."""
    parsers = {
        "FLOAT": parse_float,
        "INTEGER": parse_integer,
        "BOOLEAN": parse_boolean,
        "DATE": parse_date,
        "TIMESTAMP": parse_timestamp,
    }
    parser = parsers.get(contract_type or "")
    return parser(text) if parser else text


def can_fail(contract_type: str | None) -> bool:
    """Whether a non-null value of this type can fail its type check."""
    return (contract_type or "") in {"FLOAT", "INTEGER", "DATE", "TIMESTAMP"}
