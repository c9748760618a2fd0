"""Vector columns as arrays: clean rows, cells around pivots, and packed blocks of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows packed together; a block of 64 floats a row takes half a megabyte.
BLOCK_ROWS = 1024


def is_usable() -> Column:
    """True where ``vec_id`` and ``embedding`` are complete and finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows of ``(vec_id, embedding, label)`` whose id and vector are complete and finite, as doubles."""
    return rows.where(is_usable()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.col("label") if "label" in rows.columns else F.lit(None).cast("int").alias("label"))


def dimensions(rows: DataFrame) -> int:
    """Length of the longest vector; shorter ones count as ending in zeros."""
    return rows.agg(F.max(F.size("embedding"))).first()[0] or 0


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix, short rows filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(n) for n in sizes])] = values
    return out


def choose_pivots(rows: DataFrame, count: int, width: int) -> np.ndarray:
    """``count`` vectors picked by a hash of their ids, the same ones on every run."""
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).select("embedding").collect()
    return np.array([list(r[0]) + [0.0] * (width - len(r[0])) for r in picked]).reshape(-1, width)


def nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each vector's nearest pivot, and the distance to it."""
    squares = (vectors**2).sum(1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(1)
    cell = squares.argmin(1)
    return cell, np.sqrt(((vectors - pivots[cell]) ** 2).sum(1))


def pack_blocks(rows: DataFrame, width: int, keys: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows ``(<keys>, vec_id, embedding)`` packed into blocks of one key each.

    A block holds its ids and vectors as bytes.  Rows are dealt out by key and id, so a key
    with many rows spans several tasks and blocks.
    """
    key_fields = [f for f in rows.schema.fields if f.name in keys.split(", ")]
    names = [f.name for f in key_fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = [batch.column(i).to_pylist() for i in range(len(names))]
            ids = batch.column(len(names)).to_numpy(zero_copy_only=False)
            vectors = matrix(batch.column(len(names) + 1), width)
            runs = [0, *(i for i in range(1, len(ids)) if any(k[i] != k[i - 1] for k in key)), len(ids)]
            cuts = [(a, min(a + block_rows, end)) for begin, end in zip(runs[:-1], runs[1:])
                    for a in range(begin, end, block_rows)]
            if cuts:
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([k[a] for a, _ in cuts], batch.column(i).type) for i, k in enumerate(key)),
                     pa.array([ids[a:b].astype(np.int64).tobytes() for a, b in cuts], pa.binary()),
                     pa.array([vectors[a:b].astype(np.float64).tobytes() for a, b in cuts], pa.binary())],
                    names=[*names, "ids", "vectors"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields) + ", ids binary, vectors binary"
    return (rows.select(*names, "vec_id", "embedding").repartitionByRange(*names, "vec_id")
            .sortWithinPartitions(*names, "vec_id").mapInArrow(run, schema))


def unpack(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, dtype=np.int64), np.frombuffer(vectors, dtype=np.float64).reshape(-1, width)


def map_matrix(rows: DataFrame, width: int, schema: str,
               work: Callable[[pa.RecordBatch, np.ndarray], list[pa.Array]]) -> DataFrame:
    """Apply ``work`` to batches whose last column holds vectors, given as a matrix."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(work(batch, matrix(batch.columns[-1], width)), names=names)

    return rows.mapInArrow(run, schema)
