"""Versioned snapshots of the location dimension.

A lazy plan cannot overwrite its own input, so every change is written as a
new snapshot folder ``<root>/v=<n>``.  Spark marks a folder with ``_SUCCESS``
only when its write job committed, and readers take the highest committed
version, so they switch to a new snapshot only after it is complete.  One
writer per dimension is assumed, as two would hand out the same keys.

Tables that must change together share a version folder, which counts only once
its mark ``_PUBLISHED`` stands beside them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.sources.tables import DIM_LOCALIDADE


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _mark(spark: SparkSession, path: str) -> None:
    """Leave an empty file."""
    fs, p = _hadoop_path(spark, path)
    fs.create(p).close()


def committed_versions(spark: SparkSession, root: str, mark: str = "_SUCCESS") -> list[int]:
    """Snapshot versions under ``root`` whose write committed, ascending."""
    fs, pattern = _hadoop_path(spark, f"{root}/v=*/{mark}")
    found = fs.globStatus(pattern) or []
    versions = []
    for status in found:
        m = re.search(rf"/v=(\d+)/{mark}$", str(status.getPath().toString()))
        if m:
            versions.append(int(m.group(1)))
    return sorted(versions)


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int, schema=DIM_LOCALIDADE) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root}/v={version}")


def read_current(spark: SparkSession, root: str, schema=DIM_LOCALIDADE) -> DataFrame | None:
    """The current snapshot under ``root``, or None when none was committed."""
    v = current_version(spark, root)
    return None if v is None else read_version(spark, root, v, schema)


def write_snapshot(df: DataFrame, root: str, sort_cols: tuple[str, ...] = ("estado", "cidade"),
                   partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the next snapshot version and return it read back.

    Callers see exactly the keys that were stored.  A failed write leaves no
    ``_SUCCESS`` marker, so the previous version stays current and the next
    attempt rewrites the same version folder.
    """
    spark = df.sparkSession
    v = (current_version(spark, root) or 0) + 1
    path = f"{root}/v={v}"
    writer = df.sortWithinPartitions(*sort_cols).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_snapshots(rows: DataFrame, root: str, versions: int, first: str) -> None:
    """Write snapshots 1 to ``versions`` in one job; a row belongs to all from its ``first`` on.

    ``root`` is a new folder.  Each version is a snapshot of its own, as ``write_snapshot`` leaves it.
    """
    held = rows.withColumn("v", F.explode(F.sequence(F.greatest(F.col(first), F.lit(1)), F.lit(versions)))).drop(first)
    (held.repartitionByRange("v", "estado", "cidade").sortWithinPartitions("v", "estado", "cidade")
     .write.partitionBy("v").parquet(root))
    for v in range(1, versions + 1):
        _mark(rows.sparkSession, f"{root}/v={v}/_SUCCESS")


def publish_together(changed: dict[str, DataFrame], root: str) -> int:
    """Write several tables as one new version, which appears as a whole or not at all."""
    spark = next(iter(changed.values())).sparkSession
    version = max(committed_versions(spark, root, "_PUBLISHED"), default=0) + 1
    for name, df in changed.items():
        df.write.mode("overwrite").parquet(f"{root}/v={version}/{name}")
    _mark(spark, f"{root}/v={version}/_PUBLISHED")
    return version


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table's newest published version, or None before the first."""
    versions = committed_versions(spark, root, "_PUBLISHED")
    return spark.read.parquet(f"{root}/v={versions[-1]}/{name}") if versions else None
