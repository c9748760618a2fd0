"""Session settings the jobs rely on, and where they write.

Jobs write under an output root: the session setting ``spark.gridstar.outputDir``
when present, else the session's warehouse directory.  Lineage is cut with
reliable checkpoints in the cluster's ``spark.checkpoint.dir``; only when the
session names none does a folder under the output root take its place.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.gridstar.outputDir"

# Settings a session for these jobs should carry (shuffle count is per cluster).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "gridstar", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above, for local runs and tests."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """Folder of one job under the output root.

    Each run gets a folder of its own, so that results of earlier runs stay readable;
    with ``fresh`` off it is the job's lasting folder.
    """
    base = f"{output_root(spark)}/{job}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base


def store_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Lasting folder of a job that adds to what earlier runs over the same source left."""
    return f"{job_dir(spark, job, fresh=False)}/{source_key(source_dir)}"


def source_key(source_dir: str) -> str:
    """Short name of a source folder, the same in every session."""
    return f"{zlib.crc32(source_dir.rstrip('/').encode('utf-8')):08x}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the output root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage with a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
