"""Batch folders appended run after run to text tables that last.

Each folder is one run.  The first accepted file of a dataset fixes its table's
columns; later files are matched by column name, and one with a column that the
table lacks is refused as a whole.  The store keeps, under one root:

- ``linhas``: the appended rows, each with a map of its columns, by table and run;
- ``execucoes``: one row per file that any run has seen, with its outcome.

A run's rows replace whatever an earlier attempt at the same run left, and its
record is written last.  So a run that stopped halfway can be repeated, and folders
that are on record are not taken again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstar.operators.numbering import number_rows
from gridstar.operators.sizing import broadcast_if_small
from gridstar.plans.landed_star import landed_records
from gridstar.plans.landing import dataset_of
from gridstar.session import job_dir, materialize
from gridstar.sources import landing, tables

RECORD_SCHEMA = ("arquivo string, pasta string, execucao int, tabela string, status string, motivo string, "
                 "colunas array<string>, linhas long, total long")


def past_runs(spark: SparkSession, root: str) -> DataFrame:
    """What earlier runs recorded under ``root``."""
    path = f"{root}/execucoes"
    if not tables.path_exists(spark, path):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One appended table with its own columns, as text."""
    columns = past_runs(spark, root).where((F.col("tabela") == name) & (F.col("status") == "ok")).orderBy(
        "execucao", "arquivo").select("colunas").first()
    if columns is None:
        raise ValueError(f"no file has created the table {name}")
    rows = spark.read.parquet(f"{root}/linhas").where(F.col("tabela") == name)
    return rows.select(*(F.col("campos")[c].alias(c) for c in columns[0]))


def judge_files(files: DataFrame, past: DataFrame) -> DataFrame:
    """Which of ``files(arquivo, execucao, tabela, colunas)`` are accepted, and why others are not.

    A table's columns are those of its first file on record, else of the first new file whose
    names are all different.
    """
    alike = F.size(F.array_distinct("colunas")) < F.size("colunas")
    created = (past.where("status = 'ok'").select("tabela", "execucao", "arquivo", "colunas")
               .unionByName(files.where(~alike).select("tabela", "execucao", "arquivo", "colunas"))
               .groupBy("tabela").agg(F.min_by("colunas", F.struct("execucao", "arquivo")).alias("_tabela")))
    lacking = F.array_except("colunas", F.coalesce("_tabela", F.col("colunas")))
    reason = (F.when(alike, F.lit("column names repeat"))
              .when(F.size(lacking) > 0, F.concat(F.lit("the table has no column "), F.array_join(lacking, ", "))))
    return files.join(broadcast_if_small(created), "tabela", "left").withColumn("motivo", reason).drop("_tabela")


def append_runs(lines: DataFrame, root: str) -> DataFrame:
    """Append every folder of landed lines that is not on record yet; returns the new files' records.

    ``total`` is the table's number of rows right after the file.
    """
    spark = lines.sparkSession
    past = materialize(past_runs(spark, root))
    dialects = landing.file_dialects(lines).join(past.select("pasta").distinct(), "pasta", "left_anti")
    dialects = materialize(dialects)
    last = past.agg(F.max("execucao")).first()[0] or 0
    runs, _ = number_rows(dialects.select("pasta").distinct(), ["pasta"], name="execucao", start=last + 1)
    names = F.transform(F.coalesce("cabecalho", F.array().cast("array<string>")), landing.normalize_header)
    files = dialects.join(broadcast_if_small(runs), "pasta").select(
        "arquivo", "pasta", F.col("execucao").cast("int").alias("execucao"),
        dataset_of(F.col("papel"), F.col("nome")).alias("tabela"), names.alias("colunas"))
    judged = materialize(judge_files(files, past))

    taken = judged.where("motivo is null").select("arquivo", "execucao", "tabela", "colunas")
    rows = landed_records(lines, dialects).select("arquivo", "linha", "campos").join(broadcast_if_small(taken), "arquivo")
    (rows.select("arquivo", "linha", F.map_from_arrays("colunas", "campos").alias("campos"), "tabela", "execucao")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("tabela", "execucao")
     .parquet(f"{root}/linhas"))

    stored = spark.read.parquet(f"{root}/linhas").where(F.col("execucao") > last) if not rows.isEmpty() else rows
    counts = stored.groupBy("arquivo").agg(F.count(F.lit(1)).alias("linhas"))
    before = past.groupBy("tabela").agg(F.max("total").alias("_antes"))
    so_far = F.sum("linhas").over(Window.partitionBy("tabela").orderBy("execucao", "arquivo"))
    record = (judged.join(counts, "arquivo", "left").withColumn("linhas", F.coalesce("linhas", F.lit(0)))
              .join(broadcast_if_small(before), "tabela", "left")
              .withColumn("total", so_far + F.coalesce("_antes", F.lit(0)))
              .withColumn("status", F.when(F.col("motivo").isNull(), "ok").otherwise("erro")))
    columns = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    record = materialize(record.select(*columns))
    record.write.mode("append").parquet(f"{root}/execucoes")
    return record


def append_batch_folders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append all landed batch folders to new tables, one run each, and report what every file added."""
    record = append_runs(tables.arquivos_csv(spark, source_dir), job_dir(spark, "append_batch_folders"))
    return record.select("arquivo", "execucao", "tabela", "status", "linhas", "total")
