"""Jobs without reference SQL against pandas over the odd tables."""

import pandas as pd

import reference_rules as R
from gridstar.functions.text import clean_person_name, normalize_city
from gridstar.jobs import JOBS
from gridstar.sources import tables


def frame(spark, folder, name):
    return tables.read_table(spark, folder, name).toPandas()


def test_quarantine_bad_readings(spark, odd):
    rows = frame(spark, odd, "medicoes_energia").drop_duplicates()
    known = set(frame(spark, odd, "clientes").id_cliente)
    repeated = rows.id_medicao.value_counts()
    want = []
    for r in rows.itertuples():
        reasons = []
        if not R.missing(r.id_cliente) and int(r.id_cliente) not in known:
            reasons.append("cliente")
        if R.parse_date(r.data_medicao) is None:
            reasons.append("data")
        if R.missing(r.consumo_kwh) or r.consumo_kwh < 0 or not R.fits_decimal(r.consumo_kwh, 15):
            reasons.append("consumo")
        if repeated[r.id_medicao] > 1:
            reasons.append("chave")
        if reasons:
            want.append((r.id_medicao, str(pd.Timestamp(r.recebido_em)), tuple(reasons)))
    got = JOBS["quarantine_bad_readings"](spark, odd).toPandas()
    have = [(r.id_medicao, str(pd.Timestamp(r.recebido_em)), tuple(r.motivos)) for r in got.itertuples()]
    assert sorted(have) == sorted(want)


def test_check_column_types(spark, odd):
    limits = {"nome_cliente": 255, "cidade": 100, "estado": 100, "tipo_ocorrencia": 100, "tipo_cliente": 50,
              "tipo_medicao": 50}
    decimals = {"consumo_kwh": 15, "perda_tecnica_kwh": 15, "perda_nao_tecnica_kwh": 15, "tempo_reparo_h": 10}
    dates = {"clientes": "data_adesao", "ocorrencias_tecnicas": "data_ocorrencia", "perdas_energia": "data_perda",
             "medicoes_energia": "data_medicao"}
    people, incidents = frame(spark, odd, "clientes"), frame(spark, odd, "ocorrencias_tecnicas")
    clean = {"nome_cliente": R.by_column(spark, clean_person_name, people.nome_cliente), "estado": R.state,
             "cidade": R.by_column(spark, normalize_city, [*people.cidade, *incidents.cidade])}
    want = set()
    for t, key in tables.PRIMARY_KEYS.items():
        df = frame(spark, odd, t).drop_duplicates()
        for r in df.to_dict("records"):
            for c, v in r.items():
                if t == "medicoes_energia" and c in clean:
                    continue
                v2 = clean[c](v) if c in clean and t != "medicoes_energia" else v
                if c in limits and not R.missing(v2) and len(v2) > limits[c]:
                    want.add((t, r[key], c, "tamanho"))
                if c in decimals and not R.missing(v) and not R.fits_decimal(v, decimals[c]):
                    want.add((t, r[key], c, "numero"))
            c = dates[t]
            if not R.missing(r[c]) and R.parse_date(r[c]) is None:
                want.add((t, r[key], c, "data"))
    got = {(r.tabela, r.id, r.coluna, r.motivo) for r in JOBS["check_column_types"](spark, odd).collect()}
    assert got == want


def test_distinct_places_first_seen(spark, odd):
    df = frame(spark, odd, "ocorrencias_tecnicas")
    df["c"] = df.cidade.map(R.by_column(spark, normalize_city, df.cidade))
    df["e"] = df.estado.map(R.state)
    df = df[df.e.notna()].sort_values(["recebido_em", "id_ocorrencia"])
    first = df.groupby(["c", "e"], sort=False).agg(t=("recebido_em", "first"), i=("id_ocorrencia", "first"),
                                                   n=("id_ocorrencia", "size")).reset_index()
    first = first.sort_values(["t", "i", "c", "e"]).reset_index(drop=True)
    want = {(r.c, r.e, int(r.i), int(r.n), k + 1) for k, r in enumerate(first.itertuples())}
    got = {(r.cidade, r.estado, r.primeira_ocorrencia, r.ocorrencias, r.ordem)
           for r in JOBS["distinct_places_first_seen"](spark, odd).collect()}
    assert got == want


def test_conform_customers_names_and_dates(spark, odd):
    raw = frame(spark, odd, "clientes").drop_duplicates()
    name = R.by_column(spark, clean_person_name, raw.nome_cliente)
    city = R.by_column(spark, normalize_city, raw.cidade)
    want = sorted((r.id_cliente, name(r.nome_cliente), city(r.cidade), R.state(r.estado) or "",
                   str(R.parse_date(r.data_adesao))) for r in raw.itertuples())
    got = sorted((r.id_cliente, r.nome_cliente, r.cidade, r.estado or "", str(r.data_adesao))
                 for r in JOBS["conform_customers"](spark, odd).collect())
    assert got == want
