"""Whitening of vectors: uncorrelated components of unit variance, by falling variance.

Components are put on a grid of whole numbers first, so that sums over any number of
rows are exact and equal vectors count once.  The scatter of the centred vectors is
added up on the executors.  Its pivoted Cholesky factor is then rotated by one-sided
Jacobi sweeps until its columns are orthogonal: their squared lengths are the
eigenvalues and the normalised columns the principal components.  Working on the
factor keeps small eigenvalues accurate, which forming its product would lose.

Vectors that are null, empty or hold null or non-finite entries, and rows without an
id, are left out; shorter vectors count as ending in zeros.  Rows that repeat an id
each get their own result.  There are as many components as the vectors span
dimensions, so tables with fewer than two distinct vectors have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.llm.vectors import dimensions, map_matrix, matrix, usable_vectors
from gridstar.session import materialize

COMPONENTS = 16
SCALE = 64
OFFSET = 1_000_000

_SWEEPS = 60
# Pivots below this share of the largest one are rounding, not variance.
_RANK_LIMIT = 1e-13


@dataclass
class Whitening:
    """Centre and scaled components of the distinct vectors, and how well they whiten them."""

    n: int
    sums: list[int]  # per dimension, exact
    components: np.ndarray  # dimension x component, unit columns
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0


def on_grid(rows: DataFrame, width: int, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Each entry ``x`` as the whole number ``floor(scale * x) + offset``."""
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    return rows.select("vec_id", F.transform(filled, lambda x: F.floor(x * scale).cast("long") + offset).alias("grid"))


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Factor ``L`` with ``L @ L.T`` equal to ``scatter``, one column for each dimension that it spans.

    The largest remaining diagonal entry is taken first, so rows ordered by pivot form a triangle.
    """
    left = np.diag(scatter).astype(float).copy()
    limit = _RANK_LIMIT * max(left.max(initial=0), 0)
    columns: list[np.ndarray] = []
    for _ in range(len(left)):
        pivot = int(left.argmax())
        if left[pivot] <= limit:
            break
        column = scatter[:, pivot] - sum((c * c[pivot] for c in columns), np.zeros(len(left)))
        column /= np.sqrt(left[pivot])
        columns.append(column)
        left -= column**2
        left[pivot] = 0
    return np.array(columns).reshape(-1, len(left)).T


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared lengths and directions of the factor's columns, rotated until they are orthogonal; longest first.

    Each sweep pairs all columns as in a round-robin tournament and rotates the disjoint pairs of a turn at once.
    """
    columns = factor.shape[1]
    work = np.hstack([factor, np.zeros((len(factor), columns % 2))])
    seats = np.arange(work.shape[1])
    for _ in range(_SWEEPS):
        worst = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            left, right = work[:, a], work[:, b]
            p, q, dot = (left**2).sum(0), (right**2).sum(0), (left * right).sum(0)
            size = np.sqrt(p * q)
            apart = np.abs(dot) > 1e-16 * size
            worst = max(worst, (np.abs(dot)[apart] / size[apart]).max(initial=0))
            zeta = (q - p) / (2 * np.where(apart, dot, 1))
            tangent = np.where(apart, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cosine = 1 / np.hypot(1, tangent)
            work[:, a], work[:, b] = cosine * (left - tangent * right), cosine * (right + tangent * left)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst < 1e-15:
            break
    lengths = (work**2).sum(0)
    order = np.argsort(-lengths, kind="stable")[:columns]
    return lengths[order], work[:, order] / np.sqrt(lengths[order])


def _centred(batch_rows: np.ndarray, middle: np.ndarray, rest: np.ndarray, n: int) -> np.ndarray:
    """Rows less their mean, which is ``middle + rest / n``; whole numbers as long as they can be."""
    return (batch_rows - middle) - rest / n


def _added_products(rows: DataFrame, width: int, project) -> np.ndarray:
    """Sum over all rows of each projected row's outer product with itself."""
    size = project(np.zeros((1, width), np.int64)).shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                some = project(matrix(batch.column(0), width))
                total += some.T @ some
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(total))], names=["i", "products"])

    parts = rows.select("grid").mapInArrow(run, "i long, products array<double>")
    found = parts.select("i", F.posexplode("products").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    out = np.zeros((size, size))
    out[found["i"], found["j"]] = found["x"]
    return out


def fit(grid: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of the distinct vectors of ``grid(vec_id, grid)``."""
    distinct = materialize(grid.select("grid").distinct())
    found = distinct.select(F.posexplode("grid").alias("i", "x")).groupBy("i").agg(
        F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("s")).orderBy("i").collect()
    n, sums = (found[0]["n"] if found else 0), [int(r["s"]) for r in found]
    if n < 2:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    middle, rest = _split_mean(n, sums)
    covariance = _added_products(distinct, width, lambda rows: _centred(rows, middle, rest, n)) / n
    eigenvalues, directions = jacobi(pivoted_cholesky(covariance))
    model = Whitening(n, sums, directions[:, :components], eigenvalues[:components], float(np.trace(covariance)))
    if len(model.eigenvalues):
        scaled = model.components / np.sqrt(model.eigenvalues)
        whitened = _added_products(distinct, width, lambda rows: _centred(rows, middle, rest, n) @ scaled) / n
        model.identity_error = float(np.abs(whitened - np.eye(len(whitened))).max())
    return model


def _split_mean(n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Whole part and remaining sum of each dimension's mean."""
    parts = [divmod(s, n) for s in sums]
    return np.array([p[0] for p in parts], np.int64), np.array([p[1] for p in parts], np.int64)


def transform(grid: DataFrame, width: int, model: Whitening) -> DataFrame:
    """Each row of ``grid`` with its exact deviation and its whitened components.

    ``deviation`` is the sum over dimensions of ``(n * x - sum) ** 2``.
    """
    if not len(model.eigenvalues):
        return grid.sparkSession.createDataFrame([], "vec_id long, deviation decimal(38,0), whitened array<double>")
    n = model.n
    middle, rest = _split_mean(n, model.sums)
    scaled = model.components / np.sqrt(model.eigenvalues)

    def run(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
        away = rows - middle
        largest = (float(np.abs(away).max()) + 1) * n
        exact = away if largest**2 * width < 2**62 else away.astype(object)
        deviation = ((exact * n - rest) ** 2).sum(1)
        whitened = _centred(rows, middle, rest, n) @ scaled
        return [batch.column(0), pa.array([int(x) for x in deviation], pa.decimal128(38)), pa.array(list(whitened))]

    return map_matrix(grid.select("vec_id", "grid"), width,
                      "vec_id long, deviation decimal(38), whitened array<double>", run)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """First 16 whitened components of every vector of ``folder``, one row for each."""
    rows = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    width = dimensions(rows)
    grid = on_grid(rows, width)
    model = fit(grid, width)
    share = F.array(*(F.lit(float(e / model.trace)) for e in model.eigenvalues)).cast("array<double>")
    return transform(grid, width, model).select(
        "vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", share.alias("explained"))).alias("at", "part")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "part.whitened", "part.explained",
        F.lit(model.identity_error).alias("identity_error"))
