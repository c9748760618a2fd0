"""Streaming versions of the conform, count, dimension and ingest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridstar.functions.dates import parse_date_text
from gridstar.functions.text import normalize_state
from gridstar.operators.dimension import DIM_COLUMNS
from gridstar.plans.conform import (
    READING_COLUMNS,
    clean_incidents,
    extended_dimension,
    incident_arrivals,
    key_incidents,
)
from gridstar.plans.landing import ingest_lines
from gridstar.sources.snapshots import current_version, read_current, read_version, write_snapshot

# Keeps what a stream remembers on local disk with copies in the checkpoint, so
# that it may outgrow memory: repeats can arrive however far apart.  A batch stores only
# what it changed, and rows aren't looked up once more just to count them.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def source_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest first."""
    for name, value in STATE_STORE_CONF.items():
        spark.conf.set(name, value)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def conform_readings_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append conformed readings; exact repeats are dropped however far apart they arrive."""
    distinct = stream.dropDuplicates(list(READING_COLUMNS))
    cleaned = distinct.withColumn("data_medicao", parse_date_text("data_medicao")).select(*READING_COLUMNS)
    return _start(cleaned.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint, available_now)


def incident_counts_stream(stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running incident counts and repair hours per state and day, late rows included.

    The aggregate state is one row per (state, day); each micro-batch writes
    the complete result as a new committed version of the results table.
    """
    distinct = stream.dropDuplicates()
    rows = distinct.select(
        normalize_state("estado").alias("estado"), parse_date_text("data_ocorrencia").alias("dia"), "tempo_reparo_h"
    ).where(F.col("estado").isNotNull() & F.col("dia").isNotNull())
    counts = rows.groupBy("estado", "dia").agg(
        F.count(F.lit(1)).alias("ocorrencias"), F.sum("tempo_reparo_h").alias("horas")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, out_root, sort_cols=("estado", "dia"))

    return _start(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def extend_dimension_stream(stream: DataFrame, stored: DataFrame, dim_root: str, incidents_out: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Extend the dimension from each micro-batch of incidents and stamp their keys.

    Batches arrive in receipt order, and new members are numbered after the
    maxima the previous batch left, so keys do not depend on batch size.  A
    snapshot is written per batch with new places; the batch's keyed
    incidents go to a folder named by the batch id, so a retried batch
    replaces its own output.  One writer per dimension is assumed.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dim = read_current(spark, dim_root)
        if dim is None:
            dim = write_snapshot(stored.select(*DIM_COLUMNS), dim_root)
        dim = extended_dimension(dim, incident_arrivals(batch), dim_root)
        keyed = key_incidents(clean_incidents(batch), dim)
        keyed.write.mode("overwrite").parquet(f"{incidents_out}/lote={batch_id}")

    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def ingest_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest landed CSV lines batch by batch into raw tables, quarantine and a per-file report."""
    def process(batch: DataFrame, batch_id: int) -> None:
        target = f"{out}/lote={batch_id}"
        ingest_lines(batch, target).write.mode("overwrite").parquet(f"{target}/relatorio")

    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def monthly_consumption_stream(stream: DataFrame, out: str, checkpoint: str, lateness: str = "31 days",
                               available_now: bool = True) -> StreamingQuery:
    """Monthly consumption per customer, each month closed after a lateness allowance.

    Event time is the reading month.  A (customer, month) row is emitted once
    the watermark, the newest reading month seen minus ``lateness``, passes it;
    readings for a month already closed are dropped as late.  Of rows that
    repeat a reading's id, corrections included, the first to arrive counts.
    """
    rows = stream.dropDuplicates(["id_medicao"]).withColumn("data", parse_date_text("data_medicao")).where(
        F.col("id_cliente").isNotNull() & F.col("data").isNotNull() & F.col("consumo_kwh").isNotNull()
    ).withColumn("mes_inicio", F.to_timestamp(F.trunc("data", "month")))
    monthly = rows.withWatermark("mes_inicio", lateness).groupBy("id_cliente", "mes_inicio").agg(
        F.count(F.lit(1)).alias("leituras"), F.sum("consumo_kwh").alias("consumo")
    ).select("id_cliente", F.date_format("mes_inicio", "yyyy-MM").alias("mes"), "leituras", "consumo")
    return _start(monthly.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint,
                  available_now)


def read_results(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """Latest committed version of a results table written by ``incident_counts_stream``."""
    v = current_version(spark, root)
    return None if v is None else read_version(spark, root, v, schema)
