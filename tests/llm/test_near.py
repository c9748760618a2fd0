"""Near-duplicate texts and vectors, and exact search, against brute force."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridstar.llm import exact_search, near_text, near_vectors
from gridstar.llm.components import connected_components
from gridstar.llm.vectors import usable_vectors


def components(nodes, links):
    """Smallest reachable member of each node."""
    of = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 3), (3, 9), (9, 7), (50, 50), (8, 200), (200, 8)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    links.remove((50, 50))  # a link to itself names no component
    assert got == components({x for link in links for x in link}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def near_links(sets):
    return [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b]
            and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]


def check_texts(docs):
    got = near_text.near_duplicates(docs).collect()
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect() if r.doc_id is not None}
    expected = components(sets, near_links(sets))
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), expected[r.doc_id])
            assert r.kept == (r.component_id == r.doc_id)
    return expected


def test_near_duplicate_texts_with_odd_rows(odd_docs, no_docs):
    assert len(set(check_texts(odd_docs).values())) < odd_docs.count() - 4
    assert near_text.near_duplicates(no_docs).count() == 0


def test_near_duplicate_chains(spark, monkeypatch):
    """Edits on edits: many texts are linked only through others, and bands are cut into blocks."""
    rng = random.Random(5)
    texts = [[f"w{rng.randrange(900)}" for _ in range(60)]]
    for _ in range(150):
        edited = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            edited[rng.randrange(60)] = f"n{rng.randrange(900)}"
        texts.append(edited)
    monkeypatch.setattr(near_text, "BLOCK_SHINGLES", 1_000)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert 1 < len(set(check_texts(docs).values())) < 150


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8))
    close = base[0] + 0.12 * rng.normal(size=(50, 8)) * np.linalg.norm(base[0]) / 3
    rows = [[float(x) for x in v] for v in np.concatenate([base, close, base[1:2], base[1:2], 2 * base[2:3]])]
    rows += [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None] + [0.0] * 6, [float("inf")] * 8, [1.0, 2.0]]
    table = [(i, v, None if i % 17 == 16 else i % 2 if i < 60 else 0) for i, v in enumerate(rows)]
    table += [(None, rows[0], 0)]
    return spark.createDataFrame(table, "vec_id long, embedding array<double>, label int").repartition(3)


def complete(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def padded(v):
    return np.array(list(v) + [0.0] * (8 - len(v)))


def test_near_duplicate_vectors(vectors):
    got = near_vectors.near_duplicate_vectors(vectors).collect()
    rows = [r for r in vectors.collect() if r.vec_id is not None]
    known = {r.vec_id: (r.label, padded(r.embedding) / np.linalg.norm(padded(r.embedding)))
             for r in rows if complete(r.embedding) and any(r.embedding) and r.label is not None}
    links = [(a, b) for a, b in itertools.combinations(known, 2)
             if known[a][0] == known[b][0] and known[a][1] @ known[b][1] >= 0.98]
    expected = components([r.vec_id for r in rows], links)
    assert len(got) == vectors.count() and links
    for r in got:
        assert r.n_links == sum(r.vec_id in link for link in links), r
        assert r.component_id == expected.get(r.vec_id) and r.kept == (r.vec_id == r.component_id or r.vec_id is None)


VECTORS = "vec_id long, embedding array<float>, label int, component long, least long, name string"


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [None, 1.0]), (2, []), (None, [1.0, 0.0])]])
def test_tables_without_usable_vectors(spark, rows):
    table = spark.createDataFrame([(i, v, 1, 0, 0, "x") for i, v in rows], VECTORS)
    got = near_vectors.near_duplicate_vectors(table).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == sorted(
        (i or 0, 0, i or 0, True) for i, _ in rows)
    assert exact_search.top_k(exact_search.quantise(usable_vectors(table)), F.lit(True)).count() == 0


def test_vectors_that_share_an_id(spark):
    """Each row has its own links, and a query its own matches, each once."""
    rows = [(5, [1.0, 0.0]), (5, [0.0, 1.0]), (7, [1.0, 0.01]), (8, [0.01, 1.0]), (9, [1.0, 1.0]), (9, [1.0, 1.0]),
            (5, [-1.0, 0.0]), (11, [None, 1.0, 1.0])]
    table = spark.createDataFrame([(i, v, 1, 0, 0, "x") for i, v in rows], VECTORS).repartition(3)
    got = near_vectors.near_duplicate_vectors(table).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in got) == [
        (5, 0, 5, True), (5, 1, 5, True), (5, 1, 5, True), (7, 1, 5, False), (8, 1, 5, False),
        (9, 1, 9, True), (9, 1, 9, True), (11, 0, 11, True)]
    found = exact_search.top_k(exact_search.quantise(usable_vectors(table)), F.col("vec_id").isin(5, 9), k=2).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == sorted(
        [(5, 1, 7, 4096), (5, 2, 9, 4096), (5, 1, 8, 4096), (5, 2, 9, 4096), (5, 1, 8, 0), (5, 2, 7, -4096),
         (9, 1, 5, 4096), (9, 2, 5, 4096)])


def test_cells_compare_distant_members(spark):
    """A dense topic falls into few cells; partners there have ids far apart."""
    rng = np.random.default_rng(8)
    topic = np.eye(16)[0] + rng.normal(size=(2500, 16)) * np.sqrt(0.05 / 16)
    points = np.concatenate([topic, topic + rng.normal(size=topic.shape) * 0.001])
    units = points / np.linalg.norm(points, axis=1)[:, None]
    rows = spark.createDataFrame([(0, i, i, u.tolist()) for i, u in enumerate(units)],
                                 "label int, node long, group long, unit array<double>")
    found = near_vectors.start_graph(rows, 16, len(units), 2, 0).select("node", F.explode("found.id").alias("id"))
    partners = found.where(F.abs(F.col("id") - F.col("node")) == len(topic)).select("node").distinct()
    assert partners.count() == len(units)


def test_full_lists_hide_no_link_between_groups(spark):
    """Two dense groups linked at their rims only, where every vector has many nearer neighbours."""
    rng = np.random.default_rng(9)
    angles = np.concatenate([rng.uniform(0, 0.01, 300), rng.uniform(0.2098, 0.2198, 300)])  # links reach 0.2003
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    linked = (points @ points.T >= near_vectors.MIN_COSINE) & ~np.eye(600, dtype=bool)
    assert 0 < linked[:300, 300:].sum() < 300
    rows = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], "vec_id long, embedding array<double>, label int")
    got = near_vectors.near_duplicate_vectors(rows).collect()
    assert {r.component_id for r in got} == {0}
    assert all(r.n_links == linked[r.vec_id].sum() for r in got)


def test_exact_search(spark, vectors):
    rows = exact_search.quantise(usable_vectors(vectors))
    got = {(r.query_id, r.rank): (r.vec_id, r.score)
           for r in exact_search.top_k(rows, F.col("vec_id") % 5 == 0, k=7).collect()}
    known = {r.vec_id: np.floor(64 * padded(r.embedding)) for r in vectors.collect()
             if r.vec_id is not None and complete(r.embedding)}
    expected = {}
    for q in (i for i in known if i % 5 == 0):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:7]
        expected |= {(q, rank): (i, -loss) for rank, (loss, i) in enumerate(best, 1)}
    assert got == expected
    few = rows.where("vec_id in (0, 1, 2)")
    assert exact_search.top_k(few, F.col("vec_id") == 0).count() == 2
    assert exact_search.top_k(rows.where("false"), F.lit(True)).count() == 0
