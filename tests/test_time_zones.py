"""Month bounds hold whatever time zone the machine that runs the job is in."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from landfall.plans.refresh import in_months


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_all_rows_of_a_month_are_kept(spark, monkeypatch, zone):
    times = ["2024-02-29 23:59:59", "2024-03-01 00:00:00", "2024-03-15 12:00:00", "2024-03-31 23:59:59", "2024-04-01 00:00:00"]
    table = spark.createDataFrame([(t,) for t in times], "text string").select("text", F.col("text").cast("timestamp").alias("at"))
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        kept = table.filter(in_months("at", [dt.date(2024, 3, 1)])).select("text").collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert sorted(r.text for r in kept) == times[1:4]
