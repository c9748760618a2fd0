"""Incremental reading loads: a high-water-mark append and a keyed merge.

Without a transactional table format, both keep their own small commit
records next to the data: the append stores its mark only after a
successful write, and the merge rewrites only the hash buckets a batch
touches, through dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstar.functions.dates import parse_date_text
from gridstar.operators.dedup import latest_per_key
from gridstar.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small
from gridstar.plans.conform import READING_COLUMNS, clean_readings
from gridstar.plans.readings import VERSION_ORDER
from gridstar.session import job_dir, materialize, store_dir
from gridstar.sources import tables

MARK_SCHEMA = T.StructType([T.StructField("marca", T.TimestampType()), T.StructField("linhas", T.LongType())])

# Hash buckets of the merged readings table; a batch rewrites only its buckets.
MERGE_BUCKETS = 16


def stored_mark(spark: SparkSession, marks_path: str):
    """Largest receipt time of the last successful run, or None before the first."""
    if not tables.path_exists(spark, marks_path):
        return None
    return spark.read.schema(MARK_SCHEMA).parquet(marks_path).agg(F.max("marca")).first()[0]


def incremental_load(readings: DataFrame, target: str, marks_path: str) -> int:
    """Append readings received after the stored mark, conformed; then store the new mark.

    Rows identical to rows already loaded after the mark (left by a run that
    failed before storing it) are dropped, so a failed run can be re-run.
    Returns the number of rows appended.
    """
    spark = readings.sparkSession
    mark = stored_mark(spark, marks_path)
    taken = readings if mark is None else readings.where(F.col("recebido_em") > F.lit(mark))
    batch = clean_readings(taken)
    if tables.path_exists(spark, target):
        loaded = spark.read.schema(batch.schema).parquet(target)
        if mark is not None:
            loaded = loaded.where(F.col("recebido_em") > F.lit(mark))
        batch = batch.subtract(loaded)
    batch = materialize(batch)
    rows = batch.count()
    if rows:
        batch.write.mode("append").parquet(target)
    # The mark covers all rows taken, those dropped as already loaded included.
    new_mark = taken.agg(F.max("recebido_em")).first()[0]
    if new_mark is not None:
        spark.createDataFrame([(new_mark, rows)], MARK_SCHEMA).write.mode("append").parquet(marks_path)
    return rows


def incremental_load_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load readings received since the last successful run into the cleaned readings table.

    The table and its mark last from run to run, one pair for each source folder.
    """
    out = store_dir(spark, "incremental_load_readings", source_dir)
    incremental_load(tables.medicoes(spark, source_dir), f"{out}/medicoes_energia", f"{out}/_marca")
    return spark.read.parquet(f"{out}/medicoes_energia").select(*READING_COLUMNS)


def _bucket(col: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _merged(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Latest version of each id; stored rows whose id doesn't come again stay where they are, unshuffled."""
    same = F.col("id_medicao").eqNullSafe(F.col("_id"))
    sent = broadcast_if_small(incoming.select(F.col("id_medicao").alias("_id")))
    again = materialize(current.select("id_medicao").join(sent, same, "left_semi")).withColumnRenamed("id_medicao", "_id")
    rows = again.count()
    if rows > BROADCAST_MAX_ROWS:
        return latest_per_key(current.unionByName(incoming), "id_medicao", list(VERSION_ORDER))
    again = broadcast_if_small(again, rows=rows)
    rivals = current.join(again, same, "left_semi").unionByName(incoming)
    return current.join(again, same, "left_anti").unionByName(latest_per_key(rivals, "id_medicao", list(VERSION_ORDER)))


def merge_batch(batch: DataFrame, target: str, buckets: int = MERGE_BUCKETS) -> None:
    """Upsert a batch of raw readings into the keyed target.

    A row replaces the stored row of its id only when it is the later version
    (receipt time, then the tie-break order); rows are never deleted.  Only
    the buckets the batch touches are read, merged and overwritten.
    """
    spark = batch.sparkSession
    incoming = batch.select(*READING_COLUMNS).withColumn("_bucket", _bucket("id_medicao", buckets))
    if tables.path_exists(spark, target):
        touched = [r[0] for r in incoming.select("_bucket").distinct().collect()]
        current = spark.read.schema(incoming.schema).parquet(target).where(F.col("_bucket").isin(touched))
        merged = _merged(current, incoming)
    else:
        merged = latest_per_key(incoming, "id_medicao", list(VERSION_ORDER))
    # A dynamic overwrite replaces a bucket only once all its new rows are written, so they may
    # come from that bucket.  Every task writes its share of each; no bucket is written by one task.
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy("_bucket").parquet(target))


def merge_reading_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge readings into a keyed table in receipt-year batches; return the current rows."""
    out = job_dir(spark, "merge_reading_corrections")
    raw = tables.medicoes(spark, source_dir)
    years = [r[0] for r in raw.select(F.year("recebido_em")).distinct().orderBy(1).collect()]
    for y in years:
        merge_batch(raw.where(F.year("recebido_em") == y), f"{out}/medicoes_energia")
    merged = spark.read.parquet(f"{out}/medicoes_energia")
    return merged.withColumn("data_medicao", parse_date_text("data_medicao")).select(*READING_COLUMNS)
