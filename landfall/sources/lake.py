"""The four table layers (staging, quarantine, curated, analysis) in Spark's catalog.

Each layer is a database whose files live under one root folder shared by the cluster.
Replaced tables are versioned: a new version is written to its own folder, and a stable
view is repointed to it only after the write succeeded, so a failed write leaves the
previous version readable and readers never see a half-written table.

A version's folder holds one subfolder per batch of rows. An append writes its own, so it never
rewrites old rows, and a batch that is written again under its own name replaces only itself.

Versions that nobody needs any more are removed by ``expire_versions``.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAYERS = ("staging", "quarantine", "curated", "analysis")

QUARANTINE_TABLE = "error_log"

BATCH_COLUMN = "_lake_batch"  # names the subfolders of a version; no view shows it

VERSION_PROPERTY = "version"  # the view's property that names the version it reads


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Lake:
    """Catalog names and storage locations of the layers under ``root``.

    ``suffix`` is appended to every database name, so several independent lakes can share
    one session (for instance one per test).
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._lock = threading.Lock()  # held while versions are published, opened or expired
        self._versions: dict[tuple[str, str], dict[str, bool]] = {}  # folders written here: published?
        self._readers = Counter()

    # names -------------------------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{layer}{self.suffix}"

    def name(self, layer: str, table: str) -> str:
        return f"{_quote(self.database(layer))}.{_quote(table)}"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    # layers ------------------------------------------------------------------------------
    def create_layers(self) -> None:
        """Create the four layer databases if absent; existing ones are left untouched."""
        for layer in LAYERS:
            self.create_layer(layer)

    def create_layer(self, layer: str) -> None:
        """Create one database if absent: a layer, or a dataset that the manifest names."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(self.database(layer))} "
            f"LOCATION '{self.root}/{layer}'"
        )

    def create_empty(self, layer: str, table: str, schema: StructType) -> bool:
        """Create an empty versioned table if the name is free; return whether it was made."""
        if self.exists(layer, table):
            return False
        empty = self.spark.createDataFrame([], schema)
        self.replace(layer, table, empty)
        return True

    # writes ------------------------------------------------------------------------------
    def replace(self, layer: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version and repoint the stable view to it.

        Returns the version's folder. Until the write has committed, readers of the view keep
        seeing the previous version.
        """
        return self._write_version(layer, table, df, partition_by, "first")

    def append(
        self, layer: str, table: str, df: DataFrame, partition_by: list[str] | None = None, batch: str | None = None
    ) -> None:
        """Add rows to the version that the view reads, creating the table on first use.

        Rows written twice under one ``batch`` name count once, so a stream can repeat a batch
        after a failure. Without a name every call adds its rows. Columns of the table that
        ``df`` lacks are null.
        """
        batch = batch or uuid.uuid4().hex
        if self.exists(layer, table):
            columns = self.read(layer, table).columns
            if unknown := set(df.columns) - set(columns):
                raise ValueError(f"{layer}.{table} has no columns {sorted(unknown)}")
            held = self.read(layer, table).limit(0).unionByName(df, allowMissingColumns=True)
            self._write_batch(held, self.published_folder(layer, table), partition_by, batch)
        else:
            self._write_version(layer, table, df, partition_by, batch)

    def published_folder(self, layer: str, table: str) -> str:
        """The folder of the version that readers of the table see now."""
        # Only the version is kept: Spark hides property values in which it sees a secret or an
        # address, and a folder's name may look like one.
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, table)} ('{VERSION_PROPERTY}')")
        return self._folder(layer, table, found.first()["value"])

    def _folder(self, layer: str, table: str, version: str) -> str:
        return f"{self.location(layer, table)}/v={version}"

    def publish(self, layer: str, view: str, sql: str) -> None:
        """Create or replace a view of a query, which every read of the view runs anew."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {sql}")

    def _write_version(
        self, layer: str, table: str, df: DataFrame, partition_by: list[str] | None, batch: str
    ) -> str:
        version = f"{int(time.time() * 1000):013d}_{uuid.uuid4().hex[:6]}"
        folder = self._folder(layer, table, version)
        columns = ", ".join(_quote(c) for c in df.columns)
        published = False
        try:
            self._write_batch(df, folder, partition_by, batch)
            with self._lock:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self.name(layer, table)} "
                    f"TBLPROPERTIES ('{VERSION_PROPERTY}' = '{version}') "
                    f"AS SELECT {columns} FROM parquet.{_quote(folder)}"
                )
            published = True
        finally:
            self._versions.setdefault((layer, table), {})[folder] = published
        return folder

    def _write_batch(self, df: DataFrame, folder: str, partition_by: list[str] | None, batch: str) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{folder}/{BATCH_COLUMN}={batch}")

    # old versions ------------------------------------------------------------------------
    @contextmanager
    def reading(self, layer: str, table: str) -> Iterator[DataFrame]:
        """The rows that the table has now; their version stays stored until the block ends."""
        with self._lock:
            folder = self.published_folder(layer, table)
            rows = self.read(layer, table)
            self._readers[folder] += 1
        try:
            yield rows
        finally:
            with self._lock:
                self._readers[folder] -= 1

    def expire_versions(self, spare_previous: bool = True) -> list[str]:
        """Remove the versions that nobody needs any more, and what failed writes left behind.

        Each table keeps its published version, all that ``reading`` holds open and, unless told
        otherwise, the version before the published one, for readers that have just opened the
        table. Only folders that this object wrote are removed; they are returned.
        """
        expired = []
        with self._lock:
            for (layer, table), written in self._versions.items():
                current = self.published_folder(layer, table) if self.exists(layer, table) else None
                before = [folder for folder, published in written.items() if published and folder != current]
                spared = {current, *(before[-1:] if spare_previous else ())}
                for folder in [f for f in written if f not in spared and not self._readers[f]]:
                    files, path = self._storage(folder)
                    files.delete(path, True)
                    del written[folder]
                    expired.append(folder)
        return expired

    def stored_versions(self, layer: str, table: str) -> set[str]:
        """The folders of all versions of a table that are in storage."""
        files, path = self._storage(self.location(layer, table))
        return {f"{self.location(layer, table)}/{found.getPath().getName()}" for found in files.listStatus(path)}

    def _storage(self, folder: str):
        """The Hadoop file system that holds ``folder``, and its path there."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
