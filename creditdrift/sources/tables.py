"""Reading the warehouse and landing tables, and publishing written tables.

Inputs are Parquet tables in one folder, one `<name>.parquet` per table.
Outputs go to a warehouse root on shared storage. Every write lands in a new
version folder and becomes visible only when a `_PUBLISHED` marker is
created after the write committed, so readers never see a half-written
table, and a job stopped midway leaves only an unpublished folder that no
reader picks up. The root defaults to a folder under the session's
`spark.checkpoint.dir`, the shared folder the cluster names for lineage cuts.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from creditdrift import schemas

WAREHOUSE_CONF = "spark.creditdrift.warehouse"
_MARKER = "_PUBLISHED"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table `name` from `folder` with its declared schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return schemas.conform(df, name)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (`spark.checkpoint.dir` or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh folder of its
    own; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="creditdrift-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of written tables: the session setting, else under the shared folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = shared_dir(spark).rstrip("/") + "/warehouse"
        spark.conf.set(WAREHOUSE_CONF, root)
    return root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version() -> str:
    """A version name that sorts by creation time."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Versioned Parquet tables under one root, published by marker."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    def path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{version}"

    def write(self, df: DataFrame, name: str, version: str | None = None) -> str:
        """Write `df` as a new, unpublished version of table `name`; returns its path."""
        path = self.path(name, version or new_version())
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish(self, path: str) -> None:
        """Make a written version visible to readers."""
        marker, fs = _fs(self.spark, f"{path}/{_MARKER}")
        fs.create(marker, True).close()

    def write_published(self, df: DataFrame, name: str, version: str | None = None) -> DataFrame:
        """Write, publish and read back a table (a lineage cut with one writer)."""
        path = self.write(df, name, version)
        self.publish(path)
        return self.spark.read.parquet(path)

    def versions(self, name: str) -> Iterator[tuple[str, bool]]:
        """Names of the versions of `name`, newest first, and whether each is published."""
        folder, fs = _fs(self.spark, f"{self.root}/{name}")
        if fs.exists(folder):
            found = (s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory())
            for version in sorted(found, reverse=True):
                marker, _ = _fs(self.spark, f"{self.path(name, version)}/{_MARKER}")
                yield version, fs.exists(marker)

    def latest_path(self, name: str) -> str | None:
        """Path of the newest published version of `name`, or None."""
        return next((self.path(name, version) for version, published in self.versions(name) if published), None)

    def write_set(self, tables: dict[str, DataFrame], name: str, version: str | None = None) -> dict[str, DataFrame]:
        """Write several tables as one version of `name` and publish them with one marker.

        Readers see all of the old tables or all of the new ones, never a mix.
        """
        path = self.path(name, version or new_version())
        for table, df in tables.items():
            df.write.parquet(f"{path}/{table}")
        self.publish(path)
        return {table: self.spark.read.parquet(f"{path}/{table}") for table in tables}

    def read_set(self, name: str, *tables: str) -> dict[str, DataFrame] | None:
        """Tables of the newest published version of `name` that holds them all, or None when there is none."""
        for version, published in self.versions(name):
            paths = {table: f"{self.path(name, version)}/{table}" for table in tables}
            if published and all(fs.exists(p) for p, fs in (_fs(self.spark, path) for path in paths.values())):
                return {table: self.spark.read.parquet(path) for table, path in paths.items()}
        return None

    def read(self, name: str) -> DataFrame | None:
        """The newest published version of `name`, or None when there is none."""
        path = self.latest_path(name)
        return None if path is None else self.spark.read.parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, name: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace table `name` as a whole: write a new version, publish it, read it back.

    Readers of `name` switch to the new version only once it is complete.
    """
    return (warehouse or Warehouse(spark)).write_published(df, name)
