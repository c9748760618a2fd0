"""Streams read file by file, with receipt times that overlap between files, against the batch jobs."""

from pyspark.sql import functions as F

from gridstar.functions.dates import parse_date_text
from gridstar.plans.conform import clean_readings
from gridstar.sources import tables
from gridstar.streaming import jobs


def land(df, folder, files):
    """Rows dealt out by a hash, so that each file spans all receipt times and repeats fall into several files."""
    for i in files:
        df.where(F.pmod(F.hash(*df.columns, F.rand(7)), F.lit(4)) == i).coalesce(1).write.mode("append").parquet(folder)


def in_two_runs(spark, df, tmp_path, start):
    """One file per batch, stopped after half of them and resumed from the checkpoint."""
    landing = str(tmp_path / "landing")
    for files in ((0, 1), (2, 3)):
        land(df, landing, files)
        start(jobs.source_stream(spark, landing, df.schema, files_per_batch=1)).awaitTermination()


def test_no_reading_is_lost(spark, sf001, tmp_path):
    raw = tables.medicoes(spark, sf001)
    out = str(tmp_path / "out")
    in_two_runs(spark, raw, tmp_path, lambda s: jobs.conform_readings_stream(s, out, str(tmp_path / "check")))
    got, want = spark.read.parquet(out), clean_readings(raw)
    assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()


def test_incident_counts_include_late_rows(spark, sf001, tmp_path):
    raw = tables.ocorrencias(spark, sf001)
    out = str(tmp_path / "out")
    in_two_runs(spark, raw, tmp_path, lambda s: jobs.incident_counts_stream(s, out, str(tmp_path / "check")))
    got = jobs.read_results(spark, out, "estado string, dia date, ocorrencias long, horas double")
    distinct = raw.dropDuplicates().where(parse_date_text("data_ocorrencia").isNotNull()
                                          & F.trim("estado").isNotNull() & (F.trim("estado") != ""))
    assert got.agg(F.sum("ocorrencias")).first()[0] == distinct.count()
