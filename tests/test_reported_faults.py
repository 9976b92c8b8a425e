"""Edge cases of parsing, sums, profiles and the lake's tables, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from landfall.functions.casting import parse_as
from landfall.operators.spend import lifetime_value
from landfall.operators.validation import split_fields
from landfall.plans.quality import profile_columns
from landfall.plans.refresh import in_months
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import Lake


def test_a_final_carriage_return_is_part_of_the_value(spark):
    row = spark.createDataFrame([("1\r", "2024-01-02\r", "2024-01-02T03:04:05Z\r", '"a"\r')], "n string, d string, t string, q string")
    got = row.select(
        parse_as(F.col("n"), "FLOAT"), parse_as(F.col("n"), "INTEGER"), parse_as(F.col("d"), "DATE"),
        parse_as(F.col("t"), "TIMESTAMP"), split_fields(F.col("q"))[0],
    ).first()
    assert tuple(got)[:4] == (None, None, None, None)
    assert got[4].endswith("\r")


def test_amounts_of_any_size_are_summed(spark):
    rows = [("a", 1e30), ("a", 1.0), ("b", 1e-11), ("b", 2e-11), ("c", 0.1), ("c", 0.2), ("d", None)]
    table = spark.createDataFrame(rows, "customer_id string, amount double")
    got = {r.customer_id: r.lifetime_value for r in lifetime_value(table).collect()}
    assert got["a"] == 1e30 and abs(got["b"] - 3e-11) < 1e-20 and got["c"] == 0.3 and got["d"] is None


def test_profile_of_an_empty_table(spark):
    got = profile_columns(spark.createDataFrame([], "a string, b int"), "t").collect()
    assert sorted(map(tuple, got), key=str) == [("t", "a", 0, 0, 0, 0), ("t", "b", 0, 0, 0, None)]


def test_the_last_month_of_the_calendar(spark):
    rows = spark.createDataFrame([(dt.datetime(9999, 12, 31, 5),), (dt.datetime(2024, 1, 1),)], "t timestamp")
    assert rows.filter(in_months("t", [dt.date(9999, 12, 1)])).count() == 1


def test_append_replace_append(spark):
    lake = Lake(spark, fresh_dir(spark, "lake"), suffix=f"_{run_suffix()}")
    lake.create_layers()
    one = spark.createDataFrame([(1, "x")], "a int, b string")
    lake.append("quarantine", "error_log", one)
    lake.append("quarantine", "error_log", one)
    assert lake.read("quarantine", "error_log").count() == 2
    lake.replace("quarantine", "error_log", lake.read("quarantine", "error_log").distinct())
    lake.append("quarantine", "error_log", one)
    assert lake.read("quarantine", "error_log").count() == 2


def test_appends_reach_tables_whose_names_look_like_secrets(spark):
    lake = Lake(spark, fresh_dir(spark, "password-url"), suffix=f"_{run_suffix()}")
    lake.create_layers()
    for n in range(3):
        lake.append("analysis", "hourly_tokens", spark.createDataFrame([(n,)], "n int"), batch=f"b{n % 2}")
    assert sorted(r.n for r in lake.read("analysis", "hourly_tokens").collect()) == [1, 2]
