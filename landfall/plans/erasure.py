"""Erase customers from every layer of a lake: typed tables, landed lines and the reject log."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import trim_unicode
from landfall.operators import spend
from landfall.operators.joins import broadcast_if_bounded
from landfall.plans import archive, reports
from landfall.plans.history import HISTORY_TABLE
from landfall.session import fresh_dir
from landfall.sources.lake import QUARANTINE_TABLE, Lake

MAX_BROADCAST_PLACES = 20_000  # each names its file, and so takes several times the memory of an id

LANDED_TABLES = ("landed_lines", "nested_lines")  # lines kept as they came, in the landing layer

# What the report counts, and the tables that each count adds up, with the column to search. Tables
# without a count hold copies of staged rows.
_BY_ID = {
    "customer_rows": [("staging", "customers")],
    "transaction_rows": [("staging", "transactions")],
    None: [("curated", "customers"), ("curated", "transactions"), ("curated", HISTORY_TABLE)],
}
_BY_TEXT = {
    "landed_rows": [(archive.LAYER, table, "line") for table in (*LANDED_TABLES, *archive.AREAS)],
    "reject_rows": [("quarantine", QUARANTINE_TABLE, "raw_row")],
}
COUNTS = ("customer_rows", "transaction_rows", "landed_rows", "reject_rows")


class ErasureIncomplete(RuntimeError):
    """The tables are clean, but older versions in storage still hold erased rows."""


def plain_id(column: Column | str) -> Column:
    """A customer id without outer white space and in upper case; only a-z change their case."""
    return F.translate(trim_unicode(column), ascii_lowercase, ascii_uppercase)


def _ids_in_text(column: str) -> Column:
    runs = F.regexp_extract_all(F.col(column), F.lit("[A-Za-z0-9]+"), F.lit(0))
    return F.array_distinct(F.transform(runs, F.upper))


def _searched_tables(lake: Lake) -> list[tuple[str | None, str, str, Column]]:
    """Count, layer, table and the ids that a row may belong to, for each table that exists."""
    by_id = [(n, layer, table, F.array(plain_id("customer_id"))) for n, places in _BY_ID.items() for layer, table in places]
    by_text = [(n, layer, table, _ids_in_text(c)) for n, places in _BY_TEXT.items() for layer, table, c in places]
    return [t for t in by_id + by_text if lake.exists(t[1], t[2])]


def erase_customers(lake: Lake, ids: DataFrame) -> DataFrame:
    """Remove every row that belongs to one of the customers, and rebuild the reports.

    ``ids`` has a column ``customer_id``. A typed row belongs to the id that it names, whatever its
    case and outer white space. A landed line or a rejected record belongs to every id that stands
    in it as a whole run of ASCII letters and digits, in any field. Returns one row per id with the
    number of rows removed from the staged tables, the landed lines and the reject log; a row with
    two ids counts for both. Erasing the same ids again removes nothing.

    The lake has the two staged tables; other tables are searched if they exist. Reports that users
    added aren't: run their steps again.

    Each table is replaced as a whole, so that a failed write leaves the previous one readable, and
    the erasure can be repeated. At the end all older versions of the tables are removed. Those that
    another ``Lake`` object wrote, or that a reader has open, can't be: ``ErasureIncomplete`` then
    names their folders.
    """
    spark = lake.spark
    work = fresh_dir(spark, "erasure")
    ids.select(plain_id("customer_id").alias("customer_id")).dropna().distinct().write.parquet(f"{work}/ids")
    wanted = spark.read.parquet(f"{work}/ids")
    near = broadcast_if_bounded(wanted)
    counted = [wanted.select("customer_id", F.lit(None).cast("string").alias("count"), F.lit(0).alias("rows"))]
    tables = _searched_tables(lake)
    for n, (count, layer, table, held) in enumerate(tables):
        # Rows are told apart by their place in storage, as equal rows are allowed.
        columns = lake.read(layer, table).columns
        stored = spark.read.parquet(lake.published_folder(layer, table))
        rows = stored.select(*columns, F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
        found = rows.select("_place", F.explode(held).alias("customer_id")).join(near, "customer_id")
        found.write.parquet(f"{work}/found-{n}")
        found = spark.read.parquet(f"{work}/found-{n}")
        counted.append(found.groupBy("customer_id").agg(F.lit(count).alias("count"), F.count("*").alias("rows")))
        places = found.select("_place").distinct()
        gone = broadcast_if_bounded(places, MAX_BROADCAST_PLACES)
        lake.replace(layer, table, rows.join(gone, "_place", "left_anti").select(*columns))
    sums = [F.coalesce(F.sum(F.when(F.col("count") == c, F.col("rows"))), F.lit(0)).alias(c) for c in COUNTS]
    reduce(DataFrame.union, counted).groupBy("customer_id").agg(*sums).write.parquet(f"{work}/report")
    _rebuild_reports(lake)
    lake.expire_versions(spare_previous=False)
    places = [(layer, table) for _, layer, table, _ in tables] + [("analysis", reports.MONTHLY_SPEND_TABLE)]
    if left := sorted(f for p in places for f in lake.stored_versions(*p) - {lake.published_folder(*p)}):
        raise ErasureIncomplete(f"older versions still hold erased rows: {', '.join(left)}")
    return spark.read.parquet(f"{work}/report")


def _rebuild_reports(lake: Lake) -> None:
    transactions, customers = lake.read("staging", "transactions"), lake.read("staging", "customers")
    lake.create_layers()
    reports.write_monthly_spend(lake, spend.monthly_spend(transactions, customers))
    reports.publish_top_customers_view(lake, lake.name("staging", "transactions"))
