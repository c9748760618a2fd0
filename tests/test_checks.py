"""Key, reference and type rules, and the calendar dimension."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridstar.operators.calendar import build_calendar_dim
from gridstar.sources.sinks import read_csv_table, typed_bulk_load


def test_calendar(spark):
    cal = build_calendar_dim(spark)
    assert cal.count() == 4018
    assert cal.where("eh_final_de_semana").count() == 1148
    row = cal.where(F.col("data") == dt.date(2024, 3, 5)).first()
    assert (row.nome_mes, row.nome_mes_abrev, row.trimestre, row.semestre) == ("Março", "Mar", 1, 1)
    assert (row.nome_dia_semana, row.nome_dia_semana_abrev, row.numero_dia_semana, row.ano_mes) == (
        "Terça-Feira", "Ter", 2, "2024-03")


def test_typed_bulk_load_refuses_bad_file(spark, tmp_path):
    loc = tmp_path / "dw"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS bulk_ns LOCATION '{loc}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS bulk_ns.perdas (id_perda BIGINT, data_perda DATE, perda DECIMAL(15,2)) "
              f"USING parquet LOCATION '{loc}/perdas'")
    good = tmp_path / "good.csv"
    good.write_text("id_perda,data_perda,perda\n1,05/03/2024,10.5\n2,,NA\n", encoding="utf-8")
    bad = tmp_path / "bad.csv"
    bad.write_text("id_perda,data_perda,perda\n3,31/02/2024,1\n", encoding="utf-8")
    with pytest.raises(Exception):
        typed_bulk_load(spark, str(bad), "bulk_ns.perdas")
    assert spark.table("bulk_ns.perdas").count() == 0
    raw = read_csv_table(spark, str(good))
    assert [r.perda for r in raw.orderBy("id_perda").collect()] == ["10.5", None]
