"""Running reject counts per table and day while the quarantine log grows.

No watermark: a reject stamped on an earlier day still counts in that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import fresh_dir
from landfall.streaming.common import current_groups, file_stream, keep_updates, run_until_drained

KEYS = ("table", "day")
VALUES = ("rejects",)


def reject_count_updates(log: DataFrame) -> DataFrame:
    return log.groupBy("table", F.to_date("ingestion_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rejects")
    )


def run_reject_count_stream(spark: SparkSession, source_folder: str, file_glob: str, work_dir: str) -> DataFrame:
    schema = spark.read.parquet(f"{source_folder}/{file_glob}").schema
    stream = file_stream(spark, source_folder, schema, file_glob)
    writer = (
        reject_count_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(keep_updates(f"{work_dir}/updates"))
    )
    run_until_drained(writer, f"{work_dir}/checkpoint")
    return current_groups(spark, f"{work_dir}/updates", KEYS, VALUES)


def streaming_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_reject_count_stream(
        spark, tables_dir, "quarantine_log.parquet", fresh_dir(spark, "reject-stream")
    )
