"""Tables that are replaced or appended to in one visible step.

A table is a folder of version folders, ``version=<millis>-<id>``. A write
always goes to a new version; Spark's job commit writes ``_SUCCESS`` last,
and readers only ever look at versions that carry it. So a reader sees the
old table or the new one, never half of a write, and a failed or repeated
job leaves no partial state behind. Nothing is ever deleted.

* Snapshot tables (a store, a saved baseline, an ingested table) read the
  newest committed version.
* Keyed tables that change often (a store fed by a live job) add small change folders,
  ``change=<millis>-<id>``, to the newest version; a later version takes them in.
* Record logs (published lists) read every committed version and keep, per
  record key, the row from the newest version, so rerunning a job on the same
  input replaces its records instead of duplicating them.

Listing uses Hadoop's FileSystem API, so the same code works on HDFS, object
stores and local disks.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION_PREFIX = "version="
CHANGE_PREFIX = "change="
SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if it does not exist yet."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        fs.mkdirs(jpath)


def new_version_name(prefix: str = VERSION_PREFIX) -> str:
    return f"{prefix}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:10]}"


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = (), prefix: str = VERSION_PREFIX) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns the version path."""
    path = f"{root.rstrip('/')}/{new_version_name(prefix)}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_change(df: DataFrame, root: str) -> str:
    """Add ``df`` to the changes made since the newest version of the table at ``root``."""
    return write_version(df, root, prefix=CHANGE_PREFIX)


def changes_since(spark: SparkSession, root: str) -> list[str]:
    """Paths of the committed changes that the newest version doesn't hold yet, oldest first."""
    stamp = lambda path: path.rsplit("=", 1)[-1]
    versions = committed_versions(spark, root)
    changes = committed_versions(spark, root, CHANGE_PREFIX)
    return [path for path in changes if not versions or stamp(path) > stamp(versions[-1])]


def committed_versions(spark: SparkSession, root: str, prefix: str = VERSION_PREFIX) -> list[str]:
    """Paths of the committed versions (or changes) at ``root``, oldest first."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            if fs.exists(marker):
                found.append(status.getPath().toString())
    return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest committed version of a snapshot table (empty with ``schema`` if none)."""
    versions = committed_versions(spark, root)
    if not versions:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", versions[-1]).parquet(versions[-1])


def read_log(spark: SparkSession, root: str, key: tuple[str, ...], schema=None) -> DataFrame:
    """Every record of a record log, the newest version's row winning per ``key``."""
    versions = committed_versions(spark, root)
    if not versions:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    parts = [
        reader.parquet(path).withColumn("__version", F.lit(path.rsplit("/", 1)[-1])) for path in versions
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    w = Window.partitionBy(*key).orderBy(F.col("__version").desc())
    return rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn", "__version")
