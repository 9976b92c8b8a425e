"""Cleaning rules applied when staged rows are promoted to the curated layer.

Every rule is idempotent: cleaning a cleaned table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import remove_space_runs, trim_unicode

CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "date_of_birth",
    "phone",
    "city",
    "postcode",
    "valid_from_dttm",
    "valid_to_dttm",
)

TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_dttm",
    "amount",
    "transaction_type",
    "merchant_name",
    "category",
    "balance_after",
)

# Transaction type codes: the lower-cased, trimmed type name and the code it becomes.
TRANSACTION_TYPE_CODES = {
    "deposit": "D",
    "standing order": "SO",
    "direct debit": "DD",
    "debit card": "DC",
}


def clean_phone(col: Column) -> Column:
    """Drop every '+', then outer white space, then every run of ASCII white space."""
    return remove_space_runs(trim_unicode(F.replace(col, F.lit("+"), F.lit(""))))


def clean_postcode(col: Column) -> Column:
    return remove_space_runs(trim_unicode(col))


def transaction_type_code(col: Column | str) -> Column:
    """Recode a raw transaction type.

    Ignoring case and outer white space, the four known names become their codes; any other
    value is trimmed and keeps its case (inner spaces count); null stays null.
    """
    raw = F.col(col) if isinstance(col, str) else col
    trimmed = trim_unicode(raw)
    key = F.lower(trimmed)
    out = None
    for name, code in TRANSACTION_TYPE_CODES.items():
        out = (F.when if out is None else out.when)(key == F.lit(name), F.lit(code))
    return out.otherwise(trimmed)


def clean_label(col: Column | str) -> Column:
    """Merchant and category labels: trimmed, then upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(trim_unicode(c))


def clean_customers(df: DataFrame) -> DataFrame:
    """Trim names and email; strip '+' and white space from phone, white space from postcode.

    customer_id, dates, city and validity times are unchanged, and case never changes.
    """
    return df.select(
        "customer_id",
        trim_unicode("first_name").alias("first_name"),
        trim_unicode("last_name").alias("last_name"),
        trim_unicode("email").alias("email"),
        "date_of_birth",
        clean_phone(F.col("phone")).alias("phone"),
        "city",
        clean_postcode(F.col("postcode")).alias("postcode"),
        "valid_from_dttm",
        "valid_to_dttm",
    )


def clean_transactions(df: DataFrame) -> DataFrame:
    """Recode the type; trim and upper-case merchant and category; the rest is unchanged."""
    return df.select(
        "transaction_id",
        "customer_id",
        "transaction_dttm",
        "amount",
        transaction_type_code("transaction_type").alias("transaction_type"),
        clean_label("merchant_name").alias("merchant_name"),
        clean_label("category").alias("category"),
        "balance_after",
    )
