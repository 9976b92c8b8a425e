"""Ingest each CSV object once, as its arrival notification streams in.

Notifications are filtered to finalised CSV objects under data/ in the landing bucket. One stream
keeps the identity of every object version seen in its state and loads the new ones, with the
routing and checks of the batch load: valid rows are added to the routed staging tables, rejects to
the shared quarantine log. Another one keeps the time of each version's earliest notification,
which may come late. Each batch is written under its own name, so one that is repeated after a stop
leaves tables and log as they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.routing import route_paths
from landfall.plans.ingest import load_usable_files
from landfall.plans.logs import LANDING_BUCKET, is_load_trigger
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import Lake
from landfall.sources.tables import read_table
from landfall.streaming.common import batch_name, current_groups, file_stream, keep_updates, run_until_drained

VERSION = ["file_path", "generation"]


def load_arrivals(lake: Lake, lines: DataFrame, manifest: DataFrame, field_contracts: DataFrame, work_dir: str):
    """The foreachBatch function that loads the new object versions of one micro-batch."""

    def load(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(work_dir, batch_id)
        path = f"{work_dir}/arrived/{name}"
        batch.select(*VERSION).write.mode("overwrite").parquet(path)
        arrived = lake.spark.read.parquet(path)
        # Files that arrive together have similar paths, so their range spares most of the scan.
        first, last = arrived.agg(F.min("file_path"), F.max("file_path")).first()
        if first is None:
            return
        near = lines.filter(F.col("file_path").between(first, last))
        routes = route_paths(arrived.select("file_path").distinct(), manifest, field_contracts)
        heads = near.filter("line_no = 1").join(arrived, VERSION)
        loaded = load_usable_files(lake, near, heads, routes, field_contracts, batch=name)
        loaded.select(*VERSION, "valid_rows", "rejected_rows").write.mode("overwrite").parquet(f"{work_dir}/loaded/batch={batch_id}")

    return load


def run_arrival_stream(
    lake: Lake,
    events_folder: str,
    events_glob: str,
    lines: DataFrame,
    manifest: DataFrame,
    field_contracts: DataFrame,
    work_dir: str,
    bucket: str = LANDING_BUCKET,
) -> DataFrame:
    """Load what has arrived since the last run with this ``work_dir``; returns all versions so far.

    One row per object version: ``first_event_ts``, its earliest notification, and ``valid_rows``
    and ``rejected_rows``, null for a file that was skipped.
    """
    spark = lake.spark
    lake.create_layers()
    schema = spark.read.parquet(f"{events_folder}/{events_glob}").schema

    def arrivals() -> DataFrame:
        events = file_stream(spark, events_folder, schema, events_glob)
        return events.filter(is_load_trigger(bucket)).select(F.col("name").alias("file_path"), "generation", "event_ts")

    new = arrivals().dropDuplicates(VERSION).writeStream
    run_until_drained(new.foreachBatch(load_arrivals(lake, lines, manifest, field_contracts, work_dir)), f"{work_dir}/checkpoint")
    earliest = arrivals().groupBy(*VERSION).agg(F.min("event_ts").alias("first_event_ts")).writeStream.outputMode("update")
    run_until_drained(earliest.foreachBatch(keep_updates(f"{work_dir}/seen")), f"{work_dir}/seen-checkpoint")
    seen = current_groups(spark, f"{work_dir}/seen", VERSION, ["first_event_ts"])
    try:
        loaded = spark.read.parquet(f"{work_dir}/loaded").drop("batch")
    except AnalysisException:  # nothing that could be loaded has arrived
        none = F.lit(None).cast("bigint")
        return seen.select("*", none.alias("valid_rows"), none.alias("rejected_rows"))
    return seen.join(loaded, VERSION, "left")


def arrival_ingest_stream(spark: SparkSession, tables_dir: str, bucket: str = LANDING_BUCKET) -> DataFrame:
    lines, manifest, contracts = (read_table(spark, tables_dir, n) for n in ("landed_lines", "file_mappings", "field_contracts"))
    lake = Lake(spark, fresh_dir(spark, "arrivals-lake"), suffix=f"_{run_suffix()}")
    return run_arrival_stream(
        lake, tables_dir, "arrival_events.parquet", lines, manifest, contracts, fresh_dir(spark, "arrivals"), bucket
    )
