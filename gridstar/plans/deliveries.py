"""Readings stored delivery after delivery, each checked for keys that are held already.

A delivery is a calendar month of receipt.  The store is divided by ranges of reading
ids, and a check reads only those ranges that the incoming ids fall into.  Several
deliveries can be checked in one call: the result is that of one call for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstar.functions.dates import utc_date, year_month
from gridstar.operators.dedup import drop_exact_duplicates
from gridstar.operators.sizing import broadcast_if_small, enough_tasks, tasks_for
from gridstar.session import job_dir, materialize
from gridstar.sources import tables

# Reading ids that share a range, a folder of the store.
RANGE_IDS = 10_000_000


def stored_keys(incoming: DataFrame, store: str) -> DataFrame:
    """Deliveries ``(id_medicao, entrega)`` that hold an incoming id, read from its range alone."""
    spark = incoming.sparkSession
    if not tables.path_exists(spark, store):
        return incoming.select("id_medicao", "entrega").where("false")
    ranges = [r[0] for r in incoming.select("faixa").distinct().collect()]
    held = spark.read.schema("id_medicao long, faixa long, entrega string").parquet(store).where(F.col("faixa").isin(ranges)).select("id_medicao", "entrega")
    return held.join(broadcast_if_small(incoming.select("id_medicao").distinct()), "id_medicao", "left_semi").distinct()


def check_and_store(readings: DataFrame, store: str, range_ids: int = RANGE_IDS) -> DataFrame:
    """Report keys that deliveries repeat or that earlier ones hold; then store the deliveries whole.

    A delivery that is sent again replaces its stored rows in the ranges it touches, so a call that
    stopped halfway can be repeated.
    """
    with enough_tasks(readings):
        return _check_and_store(readings, store, range_ids)


def _check_and_store(readings: DataFrame, store: str, range_ids: int) -> DataFrame:
    incoming = materialize(drop_exact_duplicates(readings).withColumns({
        "entrega": year_month(utc_date("recebido_em")), "faixa": F.floor(F.col("id_medicao") / range_ids)}))
    rows = incoming.select("id_medicao", "entrega", F.lit(1).cast("long").alias("linhas"))
    # A delivery that is on both sides keeps its incoming count.
    known = stored_keys(incoming, store).withColumn("linhas", F.lit(None).cast("long"))
    # These rows are so narrow that a task sized by its bytes would hold many millions of them.
    by_id = rows.unionByName(known).repartition(tasks_for(incoming.count()), "id_medicao")
    every = by_id.groupBy("id_medicao", "entrega").agg(F.sum("linhas").alias("linhas"))
    earlier = F.lag("entrega").over(Window.partitionBy("id_medicao").orderBy("entrega"))
    found = materialize(every.withColumn("entrega_anterior", earlier).where(
        F.col("linhas").isNotNull() & ((F.col("linhas") > 1) | F.col("entrega_anterior").isNotNull())).select(
        "entrega", "id_medicao", "linhas", "entrega_anterior"))
    (incoming.repartitionByRange("faixa", "entrega", "id_medicao").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("faixa", "entrega").parquet(store))
    return found


def check_keys_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading ids that each monthly delivery repeats or that earlier deliveries hold."""
    return check_and_store(tables.medicoes(spark, source_dir), f"{job_dir(spark, 'check_keys_by_delivery')}/medicoes_energia")


# Reference SQL (DuckDB over the raw tables as views).
CHECK_KEYS_BY_DELIVERY_SQL = (
    "WITH d AS (SELECT strftime(CAST(recebido_em AS TIMESTAMP), '%Y-%m') AS entrega, id_medicao, count(*) AS linhas "
    "FROM (SELECT DISTINCT * FROM medicoes_energia) GROUP BY 1, 2) SELECT * FROM (SELECT entrega, id_medicao, linhas, "
    "lag(entrega) OVER (PARTITION BY id_medicao ORDER BY entrega) AS entrega_anterior FROM d) "
    "WHERE linhas > 1 OR entrega_anterior IS NOT NULL"
)
