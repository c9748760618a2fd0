"""Merged and migrated location keys, and snapshots that appear together."""

import pytest
from pyspark.sql import functions as F

from gridstar.jobs import JOBS
from gridstar.plans import places, rekeying
from gridstar.plans.conform import clean_incidents
from gridstar.sources import snapshots, tables

DIM = "cidade string, estado string, id_cidade long, id_estado long, id_cidade_estado long"


def bare(name):
    return "".join(c for c in name if c.isalpha() or c.isdecimal())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_merged_places_equal_plain_grouping(spark, data_root, folder):
    src = f"{data_root}/{folder}"
    dim = [r.asDict() for r in JOBS["extend_location_dim"](spark, src).collect()]
    incidents = {}
    for r in JOBS["conform_incidents"](spark, src).collect():
        incidents[r.cidade, r.estado] = incidents.get((r.cidade, r.estado), 0) + 1
    groups, want = {}, set()
    for d in sorted(dim, key=lambda d: (d["id_cidade"], d["cidade"])):
        kept = groups.setdefault((d["estado"], bare(d["cidade"])), d)
        if kept is not d and bare(d["cidade"]):
            want.add((d["cidade"], d["estado"], d["id_cidade_estado"], kept["cidade"], kept["id_cidade_estado"],
                      incidents.get((d["cidade"], d["estado"]), 0)))
    got = [tuple(r) for r in JOBS["merge_duplicate_places"](spark, src).collect()]
    assert len(got) == len(want)
    assert set(got) == want


def test_redirects(spark):
    rows = [("SAO-JOAO", "SP", 3, 1, 301), ("SAO  JOAO", "SP", 2, 1, 201), ("SAOJOAO", "SP", 2, 1, 202), ("SAO JOAO", "RJ", 1, 2, 102),
            ("--", "SP", 7, 1, 701), ("..", "SP", 8, 1, 801), ("", "SP", 9, 1, 901), ("日本", "SP", 5, 1, 501), ("日・本", "SP", 4, 1, 401)]
    dim = spark.createDataFrame(rows, DIM)
    moves = rekeying.redirects(dim)
    assert {(r.cidade, r.mantido.cidade) for r in moves.collect()} == {
        ("SAO-JOAO", "SAO  JOAO"), ("SAOJOAO", "SAO  JOAO"), ("日本", "日・本")}
    keys = {(r.cidade, r.estado): r.id_cidade_estado for r in rekeying.redirected(dim, moves).collect()}
    assert keys["SAO-JOAO", "SP"] == keys["SAOJOAO", "SP"] == 201 and keys["SAO JOAO", "RJ"] == 102 and len(keys) == 9


def test_migration_writes_both_tables_or_none(spark, sf001, tmp_path):
    incidents = clean_incidents(tables.ocorrencias(spark, sf001))
    root = str(tmp_path)
    clash = spark.createDataFrame([("A", "SP", 1, 101, 1101), ("B", "RJ", 2, 1, 21)], DIM)
    assert rekeying.migrate_keys(clash, incidents, root).where("conflito").count() == 2
    assert snapshots.read_published(spark, root, "dim_localidade") is None
    dim = tables.dim_localidade(spark, sf001)
    rekeying.migrate_keys(dim, incidents, root)
    moved = snapshots.read_published(spark, root, "dim_localidade")
    assert moved.where("id_cidade_estado <> id_cidade * 100 + id_estado").count() == 0 and moved.count() == dim.count()
    assert snapshots.read_published(spark, root, "ocorrencias_tecnicas").count() == incidents.count()
    again = rekeying.migrate_keys(moved, incidents, root)
    assert again.where("chave_antiga <> chave_nova").count() == 0
    # A version whose second table was never written does not count.
    moved.write.parquet(f"{root}/v=9/dim_localidade")
    assert snapshots.committed_versions(spark, root, "_PUBLISHED") == [1, 2]


def test_one_snapshot_per_batch(spark, sf001, monkeypatch):
    folders = []
    job_dir = places.job_dir
    monkeypatch.setattr(places, "job_dir", lambda *a, **k: folders.append(job_dir(*a, **k)) or folders[-1])
    merged = places.extend_location_dim_batches(spark, sf001)
    root = f"{folders[-1]}/dim_localidade"
    last = merged.agg(F.max("lote")).first()[0]
    versions = snapshots.committed_versions(spark, root)
    assert versions == list(range(1, len(versions) + 1)) and len(versions) >= last > 2
    for v in (1, 2, last, versions[-1]):
        held = snapshots.read_version(spark, root, v)
        want = merged.where(F.col("lote") <= v).drop("lote")
        assert held.count() == want.count() and held.exceptAll(want).count() == 0


def test_published_text_reads_back_in_order(spark, sf001, monkeypatch):
    folders = []
    job_dir = places.job_dir
    monkeypatch.setattr(places, "job_dir", lambda *a, **k: folders.append(job_dir(*a, **k)) or folders[-1])
    lines = [r.texto for r in places.publish_location_dimension(spark, sf001).orderBy("linha").collect()]
    parts = spark.sparkContext.wholeTextFiles(f"{folders[-1]}/texto").collect()
    assert "".join(text for _, text in sorted(parts)) == "".join(f"{line}\n" for line in lines)
    odd = spark.createDataFrame([('A "B", C', "SP", 1, None, 2)], DIM).select(places.csv_record(places.DIM_COLUMNS)).first()[0]
    assert odd == '"A ""B"", C",SP,1,,2'
