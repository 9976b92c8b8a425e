"""Session helpers: time zone, shared work folders and checkpoint locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every date derived from a timestamp (month of a transaction, day of a reject, the
    midnight cut-off of the gates) is defined in UTC, so jobs set it before planning.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, versioned tables and stream state must live where every executor and a
    restarted driver can read them, so the folder comes from the session and is never a
    machine-local temporary path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def run_suffix() -> str:
    """A short unique token for naming the catalog objects of one run."""
    return uuid.uuid4().hex[:10]


# Settings the jobs are planned around on a large cluster. Adaptive execution coalesces the
# many small shuffle partitions of small stages and splits skewed ones (a customer or file
# holding a large share of rows); stream state goes to RocksDB so it is not bounded by the
# executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def with_cluster_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``CLUSTER_SETTINGS`` to a session builder; settings given later still win."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
