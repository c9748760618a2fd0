"""Heavy keys joined apart, and deliveries checked against the ranges they touch."""

import statistics

from pyspark.sql import functions as F

from gridstar.operators import sizing
from gridstar.operators.skew import heavy_keys, join_lookup
from gridstar.plans import deliveries
from gridstar.sources import tables


def test_heavy_keys_stay_spread(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        customer = F.when(F.col("id") % 10 == 0, 1).when(F.col("id") % 10 == 1, None).otherwise(F.col("id") % 5000)
        facts = spark.range(0, 80_000, 1, 8).withColumn("k", customer)
        lookup = spark.range(4000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
        assert heavy_keys(facts, "k", 0.01) == [1]
        joined = join_lookup(facts, lookup, "k", max_rows=10, share=0.01)
        assert joined.where(F.col("v") != F.col("k") * 2).count() == 0
        assert joined.where("v is null").count() == facts.where("k is null or k >= 4000").count()
        assert joined.count() == facts.count()
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 1.5 * statistics.median(s for s in sizes if s > 5000)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_deliveries_in_several_calls(spark, sf001, tmp_path):
    readings = tables.medicoes(spark, sf001)
    whole = deliveries.check_and_store(readings, str(tmp_path / "a"), 1000)
    parts = [readings.where(c) for c in ("recebido_em < '2022-01-01'", "recebido_em between '2022-01-01' and '2023-12-31 23:59:59.999'",
                                         "recebido_em >= '2024-01-01'")]
    found = [deliveries.check_and_store(p, str(tmp_path / "b"), 1000).collect() for p in parts]
    assert sorted(map(str, sum(found, []))) == sorted(map(str, whole.collect())) and whole.count() > 10
    # Sent again, a delivery neither finds itself nor is stored twice.
    again = deliveries.check_and_store(parts[2], str(tmp_path / "b"), 1000).collect()
    assert sorted(map(str, again)) == sorted(map(str, found[2]))
    assert spark.read.parquet(str(tmp_path / "b")).count() == readings.distinct().count()


def test_check_reads_only_touched_ranges(spark, tmp_path):
    first = spark.range(0, 10_000).selectExpr("id as id_medicao", "1L as id_cliente", "timestamp'2024-01-05' as recebido_em")
    deliveries.check_and_store(first, str(tmp_path), 1000)
    late = spark.sql("select 4321L as id_medicao, 2L as id_cliente, timestamp'2024-02-05' as recebido_em").withColumns(
        {"entrega": F.lit("2024-02"), "faixa": F.lit(4)})
    held = deliveries.stored_keys(late, str(tmp_path))
    assert [tuple(r) for r in held.collect()] == [(4321, "2024-01")]
    assert "PartitionFilters: [isnotnull(faixa" in held._jdf.queryExecution().toString()


def test_shuffles_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 50)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with sizing.enough_tasks(spark.range(1001)):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "21"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
