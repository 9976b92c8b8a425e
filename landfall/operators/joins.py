"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join may broadcast after counting it.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only after proving it holds at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check costs at most one bounded scan.
    Beyond the bound the join sorts and merges, and adaptive execution splits its skewed
    partitions. Spark isn't left to choose: it judges by compressed size, and would send millions
    of rows that look alike through the driver.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df.hint("merge")
