"""The whole load on small tables: conform laws, shared keys, audit, load and export."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from gridstar.jobs import JOBS
from gridstar.plans.conform import clean_readings
from gridstar.plans.readings import usable_readings
from gridstar.sources import sinks, tables
from gridstar.sources.sinks import read_cleaned_csv, write_cleaned_csv


def test_conform_laws(spark, odd):
    incidents = JOBS["conform_incidents"](spark, odd)
    raw = tables.ocorrencias(spark, odd)
    assert incidents.count() == raw.distinct().count()
    assert incidents.where(F.col("estado").isNotNull() & F.col("id_cidade_estado").isNull()).count() == 0
    stored = {(r.cidade, r.estado): r.id_cidade_estado for r in tables.dim_localidade(spark, odd).collect()}
    keyed = {(r.cidade, r.estado): r.id_cidade_estado for r in incidents.collect() if r.estado}
    assert all(keyed[k] == v for k, v in stored.items() if k in keyed)
    readings = JOBS["conform_readings"](spark, odd)
    assert clean_readings(readings).exceptAll(readings).count() == 0
    losses = JOBS["conform_losses"](spark, odd)
    assert losses.count() == tables.perdas(spark, odd).distinct().count()


def test_latest_reading_matches_brute_force(spark, odd):
    got = JOBS["latest_reading_per_id"](spark, odd).toPandas()
    raw = tables.medicoes(spark, odd).toPandas()
    key = raw.assign(
        _c=raw.consumo_kwh.fillna(float("-inf")), _d=raw.data_medicao.fillna(""), _t=raw.tipo_medicao.fillna(""),
        _i=raw.id_cliente.fillna(-(2 ** 62)),
    ).sort_values(["id_medicao", "recebido_em", "_c", "_d", "_t", "_i"])
    want = key.groupby("id_medicao").tail(1)[raw.columns]
    merge = got.merge(want, on="id_medicao", suffixes=("", "_w"))
    assert len(got) == len(want) == len(merge)
    for c in ("consumo_kwh", "data_medicao", "tipo_medicao", "id_cliente"):
        assert ((merge[c] == merge[f"{c}_w"]) | (merge[c].isna() & merge[f"{c}_w"].isna())).all()


def test_partitioned_readings_round_trip(spark, sf001):
    parts = JOBS["write_readings_partitioned"](spark, sf001).toPandas()
    assert parts.linhas.sum() == tables.medicoes(spark, sf001).distinct().count()
    assert isinstance(parts, pd.DataFrame)


def test_outlier_readings_follow_their_rule(spark, odd):
    got = JOBS["consumption_outlier_readings"](spark, odd).toPandas()
    assert len(got) > 0
    above = got[got.motivo == "acima_da_mediana"]
    assert ((above.mediana > 0) & (above.consumo_kwh > 10 * above.mediana)).all()
    raw = usable_readings(tables.medicoes(spark, odd)).toPandas()
    for r in above.head(20).itertuples():
        vals = sorted(raw[raw.id_cliente == r.id_cliente].consumo_kwh)
        n = len(vals)
        rank = sum(v <= r.mediana for v in vals)
        assert abs(rank - n / 2) <= 0.01 * n + 1


def test_csv_export_round_trip(spark, tmp_path):
    # Made-up rows for the test: empty text, null, quotes, commas, padding and a newline.
    df = spark.createDataFrame(
        [(1, "", dt.date(2024, 3, 5), 1.5), (2, None, None, None), (3, ' a "b", c ', dt.date(2020, 1, 1), -2.0),
         (4, "linha\ndupla", dt.date(2023, 12, 31), 0.0)],
        "id long, texto string, data date, valor double",
    )
    path = str(tmp_path / "x_tratado")
    write_cleaned_csv(df, path)
    text = "".join(open(f, encoding="utf-8").read() for f in sorted((tmp_path / "x_tratado").glob("part-*")))
    assert "05/03/2024" in text and '""' in text
    back = read_cleaned_csv(df.schema, spark, path)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_exported_files_stay_small(spark, tmp_path, monkeypatch):
    """A file is read back by one task, so a long export is several files."""
    monkeypatch.setattr(sinks, "CSV_FILE_LINES", 10)
    df, path = spark.range(0, 95, 1, 1), str(tmp_path / "export")
    write_cleaned_csv(df, path)
    assert len(list((tmp_path / "export").glob("part-*"))) == 10
    assert read_cleaned_csv(df.schema, spark, path).distinct().count() == 95
