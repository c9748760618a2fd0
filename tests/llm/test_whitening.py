"""Whitening against a plain eigendecomposition."""

import numpy as np
import pytest

from gridstar.llm import whitening
from gridstar.llm.vectors import dimensions, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, grid string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA).repartition(5)


def check(spark, vectors):
    rows = usable_vectors(table(spark, vectors))
    width = dimensions(rows)
    grid = whitening.on_grid(rows, width)
    model = whitening.fit(grid, width)
    usable = [(i, [float(np.float32(x)) for x in v]) for i, v in vectors
              if v and all(x is not None and np.isfinite(x) for x in v)]
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in [*v, *[0.0] * (width - len(v))]] for _, v in usable])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    assert (model.n, model.sums) == (n, sums.tolist())
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    k = min(16, int((values > 1e-9 * values[0]).sum()))
    assert np.allclose(model.eigenvalues[:k], values[:k], rtol=1e-9)
    assert model.identity_error < 1e-8
    got = sorted((r.vec_id, int(r.deviation), tuple(r.whitened)) for r in whitening.transform(grid, width, model).collect())
    want = sorted((i, int(((n * row - sums) ** 2).sum()), tuple((row - sums / n) @ axes[:, :k] / np.sqrt(values[:k])))
                  for (i, _), row in zip(usable, x))
    assert [g[:2] for g in got] == [w[:2] for w in want]
    a, b = (np.array([r[2] for r in side]) for side in (got, want))
    assert a.shape == b.shape
    signs = np.sign((a * b).sum(0))
    assert np.abs(a * signs - b).max() < 1e-6


def test_whitening_equals_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    spread = rng.normal(size=(300, 24)) @ np.diag(np.geomspace(1, 0.05, 24)) @ rng.normal(size=(24, 24)) / 4 + 3
    rows = [(i, v.tolist()) for i, v in enumerate(spread)]
    rows += [(i, rows[0][1]) for i in range(400, 450)] + [rows[1], (500, None), (501, [float("nan")] * 24), (502, [None, 1.0]),
                                                        (503, []), (504, [1.0, 2.0])]
    check(spark, rows)


def test_vectors_that_span_few_dimensions(spark):
    check(spark, [(i, [float(i), float(2 * i), 1.0]) for i in range(20)])


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, vectors):
    rows = usable_vectors(table(spark, vectors))
    width = dimensions(rows)
    grid = whitening.on_grid(rows, width)
    assert whitening.transform(grid, width, whitening.fit(grid, width)).count() == 0


def test_jacobi_is_accurate_for_small_eigenvalues():
    rng = np.random.default_rng(1)
    base = np.linalg.qr(rng.normal(size=(31, 31)))[0]
    values = np.geomspace(1e6, 1e-3, 31)
    found, axes = whitening.jacobi(whitening.pivoted_cholesky(base @ np.diag(values) @ base.T))
    assert np.allclose(found, values, rtol=1e-5)
    assert np.abs(np.abs((axes * base).sum(0)) - 1).max() < 1e-5
