"""The calendar dimension, generated as a table instead of an insert loop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.functions import dates as D

# Default calendar span, both ends included.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def build_calendar_dim(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` with Portuguese names and flags."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("data"))
    d = F.col("data")
    return days.select(
        "data",
        F.year(d).alias("ano"), F.month(d).alias("mes"), F.dayofmonth(d).alias("dia"),
        D.month_name_pt(d).alias("nome_mes"), D.month_abbrev_pt(d).alias("nome_mes_abrev"),
        F.quarter(d).alias("trimestre"), D.semester(d).alias("semestre"),
        D.weekday_name_pt(d).alias("nome_dia_semana"), D.weekday_abbrev_pt(d).alias("nome_dia_semana_abrev"),
        D.iso_weekday(d).alias("numero_dia_semana"), D.is_weekend(d).alias("eh_final_de_semana"),
        D.year_month(d).alias("ano_mes"),
    )
