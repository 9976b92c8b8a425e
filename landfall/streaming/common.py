"""Shared pieces of the streaming jobs.

Streams read Parquet files as they appear in a folder. Stateful results are kept current
with an update-mode aggregation whose state lives in the checkpoint; each micro-batch
writes the groups it changed into its own batch folder, overwriting it, so a replayed batch
rewrites the same folder instead of adding rows twice. The current table is the newest
version of every group across the batch folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_BYTES = 256 << 20  # Parquet files of one micro-batch, unless a single file is larger


def file_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files landing in ``folder``.

    ``file_glob`` names the files, or folders that hold the files, as larger tables have them. A
    batch takes ``files_per_batch`` files, or else as many as ``BATCH_BYTES`` allows, so that a
    table in many small files needs few batches.
    """
    # The base path makes Spark read the columns that partitioned tables keep in their folders' names.
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    # The braces make any name a pattern: Spark takes a plain path for a folder, never for a file.
    return reader.parquet(f"{folder}/{{{file_glob}}}")


def keep_updates(updates_path: str):
    """A foreachBatch function writing each batch's changed groups to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode(
            "overwrite"
        ).parquet(f"{updates_path}/batch={batch_id}")

    return write


def current_groups(spark: SparkSession, updates_path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest version of every group written by ``keep_updates``.

    max_by combines on the map side, so a group updated in many batches costs one partial
    row per task.
    """
    updates = spark.read.parquet(updates_path)
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "_batch").alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def batch_name(work_dir: str, batch_id: int) -> str:
    """A name for one batch of the stream that keeps its state in ``work_dir``, the same when repeated."""
    return f"{work_dir.rstrip('/').rsplit('/', 1)[-1]}-{batch_id}"


def run_until_drained(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a later run resumes from the checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
