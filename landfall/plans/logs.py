"""Jobs over the quarantine log and the bucket's arrival notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.contracts import load_contracts
from landfall.operators.records import check_records
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import QUARANTINE_TABLE, Lake
from landfall.sources.tables import read_table

REJECT_KEY = ("table", "error", "file_path", "raw_row")

LANDING_BUCKET = "landing-a1"


def quarantine_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects appended more than once (equal table, error, path and raw row)."""
    log = read_table(spark, tables_dir, "quarantine_log")
    return (
        log.groupBy(*REJECT_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("ingestion_ts").alias("first_ts"),
            F.max("ingestion_ts").alias("last_ts"),
        )
        .filter(F.col("copies") >= 2)
    )


def deduplicated(log: DataFrame) -> DataFrame:
    """One row per distinct reject, stamped with the first time it was recorded."""
    return log.groupBy(*REJECT_KEY).agg(F.min("ingestion_ts").alias("ingestion_ts"))


def dedupe_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the log without replayed copies.

    The new log is written in full as a new version before the stable name points to it, so
    readers see either the old log or the complete new one.
    """
    lake = Lake(spark, fresh_dir(spark, "dedupe-quarantine"), suffix=f"_{run_suffix()}")
    lake.create_layers()
    log = read_table(spark, tables_dir, "quarantine_log")
    lake.replace("quarantine", QUARANTINE_TABLE, deduplicated(log))
    return lake.read("quarantine", QUARANTINE_TABLE).select(*REJECT_KEY, "ingestion_ts")


def quarantine_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct quarantined record re-checked against the current contracts.

    After a contract is fixed, ``passes`` splits the log into records that would load now
    and records that still fail, with today's reasons in ``error`` beside the reason that
    was logged last. Replayed copies are folded first (a map-side partial aggregate, so a
    record replayed many times costs one row per task), so each record is checked once.
    """
    log = read_table(spark, tables_dir, "quarantine_log")
    records = log.groupBy("table", "file_path", "raw_row").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingestion_ts").alias("first_ts"),
        F.max("ingestion_ts").alias("last_ts"),
        F.max_by("error", "ingestion_ts").alias("last_error"),
    )
    contracts = load_contracts(read_table(spark, tables_dir, "field_contracts"))
    return check_records(records, contracts).select(
        "table", "file_path", "raw_row", "copies", "first_ts", "last_ts", "last_error",
        "passes", "error",
    )


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reject counts per table and file."""
    log = read_table(spark, tables_dir, "quarantine_log")
    return log.groupBy("table", "file_path", F.to_date("ingestion_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rejects"),
        F.countDistinct("raw_row").alias("distinct_rows"),
        F.countDistinct("error").alias("errors"),
    )


def is_load_trigger(bucket: str = LANDING_BUCKET):
    """Finalised objects in the landing bucket under data/ whose name ends in .csv."""
    return (
        (F.col("event_type") == F.lit("OBJECT_FINALIZE"))
        & (F.col("bucket") == F.lit(bucket))
        & F.col("name").startswith("data/")
        & F.col("name").endswith(".csv")
    )


def arrival_filter(spark: SparkSession, tables_dir: str, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Notifications that start a load, one row per message."""
    events = read_table(spark, tables_dir, "arrival_events")
    return (
        events.filter(is_load_trigger(bucket))
        .groupBy("event_id")
        .agg(
            F.first("name").alias("name"),
            F.first("generation").alias("generation"),
            F.first("event_ts").alias("event_ts"),
        )
    )


def dedupe_arrival_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message with its delivery count and publication delay in seconds."""
    events = read_table(spark, tables_dir, "arrival_events")
    delay = F.unix_micros("event_ts") - F.unix_micros("object_ts")
    return events.groupBy("event_id").agg(
        F.first("event_type").alias("event_type"),
        F.first("bucket").alias("bucket"),
        F.first("name").alias("name"),
        F.first("generation").alias("generation"),
        F.first("object_ts").alias("object_ts"),
        F.first("event_ts").alias("event_ts"),
        F.count(F.lit(1)).alias("deliveries"),
        (F.first(delay) / F.lit(1_000_000.0)).alias("delay_seconds"),
    )
