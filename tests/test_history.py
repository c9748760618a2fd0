"""Losses per place, dimension history and the calendar against plain Python."""

from collections import defaultdict

from gridstar.jobs import JOBS
from gridstar.sources import tables


def test_losses_by_place_month(spark, sf001):
    got = JOBS["losses_by_place_month"](spark, sf001).collect()
    raw = tables.read_table(spark, sf001, "perdas_localidade").distinct().toPandas()
    assert len({(r.estado, r.cidade, r.mes) for r in got}) == len(got) > 0
    assert all(r.cidade == r.cidade.strip().upper() and r.estado for r in got)
    assert 0 < sum(r.tecnica or 0 for r in got) <= raw.perda_tecnica_kwh.clip(lower=0).sum()
    for r in got:
        if r.parcela_nao_tecnica is not None:
            assert abs(r.parcela_nao_tecnica * (r.tecnica + r.nao_tecnica) - r.nao_tecnica) < 1e-3


def test_snapshot_changes(spark, sf001):
    snapshots = defaultdict(dict)
    for r in tables.read_table(spark, sf001, "versoes_dim_localidade").collect():
        snapshots[r.versao][r.cidade, r.estado] = (r.id_cidade, r.id_estado, r.id_cidade_estado)
    want, before = set(), {}
    for version in sorted(snapshots):
        now = snapshots[version]
        states = {state for _, state in before}
        want |= {(version, *p, "nova", p[1] not in states) for p in now.keys() - before.keys()}
        want |= {(version, *p, "removida", False) for p in before.keys() - now.keys()}
        want |= {(version, *p, "chave", False) for p in now.keys() & before.keys() if now[p] != before[p]}
        before = now
    got = JOBS["dimension_snapshot_changes"](spark, sf001).collect()
    assert {(r.versao, r.cidade, r.estado, r.mudanca, r.estado_novo) for r in got} == want and len(got) == len(want)


def test_calendar_counts_every_dated_row(spark, sf001):
    days = JOBS["build_calendar_dim"](spark, sf001).collect()
    assert len(days) == len({r.data for r in days}) == 4018
    for name, job, column in (("ocorrencias", "conform_incidents", "data_ocorrencia"),
                              ("medicoes", "conform_readings", "data_medicao")):
        dated = JOBS[job](spark, sf001).where(f"{column} between '2020-01-01' and '2030-12-31'").count()
        assert sum(r[name] for r in days) == dated
