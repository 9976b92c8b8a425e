"""Count the loaded values that break the declared rules of their fields."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.casting import CONTRACT_TYPES, parse_as
from landfall.operators import validation as v
from landfall.operators.contracts import load_contracts
from landfall.plans.ingest import headers_of
from landfall.sources.tables import read_table

RULES = ("pattern", "allowed", "minimum", "maximum")


def whole_text_anchors(pattern: str) -> str:
    """``pattern`` with every ``$`` that is an anchor meaning the very end of the text."""
    parts = re.findall(r"\\.|\[(?:\\.|[^\]\\])*\]|.", pattern, re.DOTALL)
    return "".join(r"\z" if part == "$" else part for part in parts)


def breaks_rule(text: Column, kind: str | None, rule: str, limit) -> Column:
    """Whether a field's text, loaded as the contract type ``kind``, breaks one rule.

    Patterns and allowed values are rules for texts, limits for numbers, days and times; a rule
    that isn't for the field's type is never broken.
    """
    is_text = kind not in CONTRACT_TYPES or kind == "STRING"
    if rule in ("pattern", "allowed"):
        if not is_text:
            return F.lit(False)
        return ~text.rlike(whole_text_anchors(limit)) if rule == "pattern" else ~text.isin(list(limit))
    if is_text or kind == "BOOLEAN":
        return F.lit(False)
    whole = kind == "INTEGER" and re.fullmatch(r"[+-]?[0-9]+", limit)
    bound = parse_as(F.lit(limit), "FLOAT" if kind == "INTEGER" and not whole else kind)
    value = parse_as(text, kind)
    return value < bound if rule == "minimum" else value > bound


def count_violations(annotated: DataFrame, contracts: dict, rules: DataFrame) -> DataFrame:
    """Per declared rule, the valid lines with a value for its field and those that break it.

    All rules are counted in one pass; each task sends one row of counts.
    """
    declared = sorted(
        {
            (r["contract"], r["name"], rule, tuple(r[rule]) if rule == "allowed" else r[rule])
            for r in rules.select("contract", "name", *RULES).collect()  # configuration, like the contracts
            for rule in RULES
            if r[rule] is not None
        },
        key=repr,
    )
    counts, rows = [], []
    for i, (contract, name, rule, limit) in enumerate(declared):
        slot, field = next((j, f) for j, f in enumerate(contracts[contract].fields) if f.name == name)
        text = F.col(v.slot_value(slot))
        checked = F.col("valid") & (F.col("contract") == contract) & text.isNotNull()
        broken = F.when(checked, breaks_rule(text, field.type, rule, limit))
        counts += [F.count_if(checked).alias(f"_checked{i}"), F.count_if(broken).alias(f"_broken{i}")]
        rows.append(
            F.struct(
                F.lit(contract).alias("contract"), F.lit(name).alias("field"), F.lit(rule).alias("rule"),
                F.col(f"_checked{i}").alias("checked"), F.col(f"_broken{i}").alias("violations"),
            )
        )
    if not rows:
        schema = "contract string, field string, rule string, checked bigint, violations bigint"
        return annotated.sparkSession.createDataFrame([], schema)
    return annotated.agg(*counts).select(F.inline(F.array(*rows)))


def field_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations among the valid landed lines of each contract's own table."""
    lines, manifest, field_contracts, rules = (
        read_table(spark, tables_dir, n) for n in ("landed_lines", "file_mappings", "field_contracts", "field_rules")
    )
    heads = headers_of(lines, manifest, field_contracts).filter("usable AND table = contract")
    contracts = load_contracts(field_contracts)
    return count_violations(v.annotate(lines, heads, contracts), contracts, rules)
