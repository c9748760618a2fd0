"""The warehouse calendar with each day's incidents and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.operators import calendar
from gridstar.plans.conform import clean_incidents, clean_readings
from gridstar.session import job_dir
from gridstar.sources import tables
from gridstar.sources.sinks import write_parquet


def build_calendar_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the calendar dimension and count the incidents and readings of each of its days."""
    out = job_dir(spark, "build_calendar_dim")
    days = write_parquet(calendar.build_calendar_dim(spark), f"{out}/dim_calendario")
    counted = days
    for name, rows, column in (
        ("ocorrencias", clean_incidents(tables.ocorrencias(spark, source_dir)), "data_ocorrencia"),
        ("medicoes", clean_readings(tables.medicoes(spark, source_dir)), "data_medicao"),
    ):
        # At most one row for each day of the calendar, so this side stays small whatever the input.
        per_day = rows.groupBy(F.col(column).alias("data")).agg(F.count(F.lit(1)).alias(name))
        counted = counted.join(per_day, "data", "left").fillna(0, [name])
    return counted
