"""Incremental append and keyed merge of readings over arrival slices the test builds."""

import datetime as dt

from pyspark.sql import functions as F

from gridstar.jobs import JOBS
from gridstar.plans.conform import clean_readings
from gridstar.operators.dedup import latest_per_key
from gridstar.plans import increments
from gridstar.plans.increments import incremental_load, merge_batch
from gridstar.plans.readings import VERSION_ORDER
from gridstar.sources import tables


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_runs_cover_the_table(spark, odd, tmp_path):
    raw = tables.medicoes(spark, odd)
    target, marks = f"{tmp_path}/t", f"{tmp_path}/m"
    for cutoff in (dt.datetime(2022, 1, 1), dt.datetime(2024, 6, 1), dt.datetime(2030, 1, 1)):
        incremental_load(raw.where(F.col("recebido_em") <= F.lit(cutoff)), target, marks)
    assert same_rows(spark.read.parquet(target), clean_readings(raw))
    assert incremental_load(raw, target, marks) == 0


def test_rerun_after_failure_adds_no_duplicates(spark, odd, tmp_path):
    raw = tables.medicoes(spark, odd)
    target, marks = f"{tmp_path}/t", f"{tmp_path}/m"
    incremental_load(raw.where(F.year("recebido_em") <= 2022), target, marks)
    # A run that appended its rows but failed before storing its mark.
    clean_readings(raw.where(F.year("recebido_em") == 2023)).write.mode("append").parquet(target)
    incremental_load(raw, target, marks)
    assert same_rows(spark.read.parquet(target), clean_readings(raw))


def test_merge_equals_latest_and_replay_is_noop(spark, odd, tmp_path):
    raw = tables.medicoes(spark, odd)
    target = f"{tmp_path}/merged"
    for y in range(2019, 2028):
        merge_batch(raw.where(F.year("recebido_em") == y), target, buckets=4)
    first = spark.read.parquet(target).drop("_bucket")
    latest = JOBS["latest_reading_per_id"](spark, odd)
    assert same_rows(first, latest)
    merge_batch(raw.where(F.year("recebido_em") == 2024), target, buckets=4)
    assert same_rows(spark.read.parquet(target).drop("_bucket"), latest)


def test_only_rows_sent_again_are_compared(spark, odd, monkeypatch):
    raw = tables.medicoes(spark, odd)
    want = latest_per_key(raw, "id_medicao", list(VERSION_ORDER))
    stored = latest_per_key(raw.where("recebido_em < '2024-01-01'"), "id_medicao", list(VERSION_ORDER))
    sent, compared = raw.where("recebido_em >= '2024-01-01'"), []
    monkeypatch.setattr(increments, "latest_per_key", lambda df, *a: compared.append(df.count()) or latest_per_key(df, *a))
    assert same_rows(increments._merged(stored, sent), want)
    assert compared == [sent.count() + stored.join(sent, "id_medicao", "left_semi").count()]
    monkeypatch.setattr(increments, "BROADCAST_MAX_ROWS", -1)
    assert same_rows(increments._merged(stored, sent), want)
