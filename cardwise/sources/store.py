"""Tables that jobs write: snapshots, keyed upserts and run-keyed outputs.

A :class:`Store` is a folder on the cluster's shared file system (by default under the session's
``spark.checkpoint.dir``). Jobs never overwrite a table they read in the same step: a replaced table
gets a new version beside the old one, and a run's outputs live under its run key, so a retried run
rewrites the same folders with the same rows.

A snapshot at ``path`` is a list of folders, ``path/version-000001`` and so on. Spark writes the marker
``_SUCCESS`` into a folder last, so the newest folder with that marker is the table. While a new version is
written, or after such a write failed, readers get the version before. Old versions are kept, and jobs that
still read one are not disturbed; whoever runs the store decides when to delete them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Folder names of a snapshot's versions start with this.
VERSION = "version-"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return d.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Folder names of all versions of a snapshot, oldest first, complete or not."""
    names = [c for c in list_children(spark, path) if c.startswith(VERSION)]
    return sorted(names, key=lambda name: int(name[len(VERSION) :]))


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the snapshot at ``path``, if it has one."""
    for name in reversed(_versions(spark, path)):
        if path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot at ``path``; a folder without versions is read as plain Parquet."""
    return spark.read.parquet(current_version(spark, path) or path)


def write_snapshot(
    df: DataFrame, path: str, replace: bool = False, partition_by: list[str] | None = None
) -> DataFrame:
    """Save a table snapshot and return it as stored; fails if there is one unless ``replace`` is set.

    The new version takes effect as a whole once it is written. Of two jobs that write at the same time,
    the second fails.
    """
    spark = df.sparkSession
    versions = _versions(spark, path)
    if not replace and current_version(spark, path):
        raise FileExistsError(f"there is a snapshot at {path}")
    number = int(versions[-1][len(VERSION) :]) + 1 if versions else 1
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/{VERSION}{number:06d}")
    return read_snapshot(spark, path)


def upsert(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed update: insert new keys; for existing keys replace only the columns ``updates`` carries.

    A null supplied in an update overwrites the stored value (a match marker decides, not
    ``coalesce``); columns the update lacks keep their stored values. ``updates`` must hold one
    row per key: reduce duplicates by an explicit order first. Applying the same update twice
    gives the same table.
    """
    marker = "__upd"
    upd = updates.withColumn(marker, F.lit(True))
    joined = current.alias("cur").join(upd.alias("upd"), on=keys, how="full_outer")
    out = [F.col(k) for k in keys]
    for c in current.columns:
        if c in keys:
            continue
        if c in updates.columns:
            out.append(F.when(F.col(f"upd.{marker}"), F.col(f"upd.`{c}`")).otherwise(F.col(f"cur.`{c}`")).alias(c))
        else:
            out.append(F.col(f"cur.`{c}`").alias(c))
    for c in updates.columns:
        if c not in current.columns and c not in keys:
            out.append(F.col(f"upd.`{c}`").alias(c))
    return joined.select(*out)


class Store:
    """A folder of job outputs on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "cardwise") -> "Store":
        """A new, empty store under the session's checkpoint folder."""
        return cls(spark, f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, rel: str) -> str:
        return f"{self.root}/{rel.strip('/')}"

    def has(self, rel: str) -> bool:
        """True when there is a complete table at ``rel``."""
        path = self.path(rel)
        return path_exists(self.spark, f"{path}/_SUCCESS") or current_version(self.spark, path) is not None

    def read(self, rel: str) -> DataFrame:
        return read_snapshot(self.spark, self.path(rel))

    def replace(self, df: DataFrame, rel: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version of the table at ``rel``; until it is complete, readers get the old one."""
        return write_snapshot(df, self.path(rel), replace=True, partition_by=partition_by)

    def write_run(self, df: DataFrame, rel: str) -> DataFrame:
        """Write one run's share of a table at ``rel``, in place of what a failed attempt left there.

        Nobody may read it before the run is marked complete.
        """
        df.write.mode("overwrite").parquet(self.path(rel))
        return self.read(rel)

    def write_once(self, df: DataFrame, rel: str) -> DataFrame:
        """Write ``df`` at ``rel`` unless a complete copy is already there; return the stored copy.

        Storing a result once and reading it back makes every later step of a retried run use
        exactly the same rows.
        """
        return self.read(rel) if self.has(rel) else self.write_run(df, rel)

    def children(self, rel: str) -> list[str]:
        return list_children(self.spark, self.path(rel))

    def append(self, df: DataFrame, rel: str) -> None:
        """Add rows to the table at ``rel``, which need not exist yet."""
        df.write.mode("append").parquet(self.path(rel))
