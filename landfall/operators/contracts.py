"""Field contracts: the declared fields of each table, read from a contracts table.

A contract lists fields as (position, name, type, mode). ``mode`` means required only when
it is exactly ``REQUIRED``; every other value, null included, means optional. Types outside
the contract vocabulary are kept as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from landfall.functions.casting import spark_type_for

# A contracts table is configuration; more fields than this means the wrong table was given.
MAX_CONTRACT_FIELDS = 100_000


@dataclass(frozen=True)
class FieldSpec:
    position: int
    name: str
    type: str | None
    mode: str | None

    @property
    def required(self) -> bool:
        return self.mode == "REQUIRED"

    @property
    def spark_type(self):
        return spark_type_for(self.type)


@dataclass(frozen=True)
class Contract:
    name: str
    fields: tuple[FieldSpec, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def schema(self) -> StructType:
        return StructType(
            [StructField(f.name, f.spark_type, nullable=not f.required) for f in self.fields]
        )


def load_contracts(field_contracts: DataFrame) -> dict[str, Contract]:
    """Read the (small) contracts table on the driver, where expressions are built."""
    rows = (
        field_contracts.select("contract", "position", "name", "type", "mode")
        .limit(MAX_CONTRACT_FIELDS + 1)
        .collect()
    )
    if len(rows) > MAX_CONTRACT_FIELDS:
        raise ValueError("field contracts table is larger than any set of contracts")
    by_name: dict[str, list[FieldSpec]] = {}
    for r in rows:
        by_name.setdefault(r["contract"], []).append(
            FieldSpec(int(r["position"]), r["name"], r["type"], r["mode"])
        )
    return {
        name: Contract(name, tuple(sorted(set(specs), key=lambda s: s.position)))
        for name, specs in by_name.items()
    }


SPECS_SCHEMA = (
    "contract string, contract_fields array<string>, "
    "specs array<struct<position: bigint, name: string, type: string, required: boolean>>"
)


def contract_specs(field_contracts: DataFrame) -> DataFrame:
    """One row per contract: its field names and field specs, in position order.

    Built from the contracts as loaded on the driver (their size is checked there), so the
    table is a local relation that joins may broadcast without another pass.
    """
    spark = field_contracts.sparkSession
    rows = [
        (
            c.name,
            c.names,
            [(f.position, f.name, f.type, f.required) for f in c.fields],
        )
        for c in load_contracts(field_contracts).values()
    ]
    return spark.createDataFrame(rows, SPECS_SCHEMA)


def contract_names(field_contracts: DataFrame) -> DataFrame:
    """The contract names, one row each, as a local relation."""
    names = sorted(load_contracts(field_contracts))
    return field_contracts.sparkSession.createDataFrame([(n,) for n in names], "contract string")


def layer_columns(field_contracts: DataFrame) -> DataFrame:
    """Each contract field with the Spark type and nullability of its table column."""
    spark_type = F.col("type")
    mapped = (
        F.when(spark_type == "STRING", "string")
        .when(spark_type == "FLOAT", "double")
        .when(spark_type == "INTEGER", "bigint")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "DATE", "date")
        .when(spark_type == "TIMESTAMP", "timestamp")
        .otherwise("string")
    )
    return field_contracts.select(
        F.col("contract").alias("table"),
        "position",
        F.col("name").alias("column"),
        mapped.alias("spark_type"),
        F.coalesce(F.col("mode") != F.lit("REQUIRED"), F.lit(True)).alias("nullable"),
    )
