"""Exact top-k search by inner product as a Voronoi join.

Pivots divide all vectors, queries too, into cells.  From each cell's size and
radius follow bounds on the score that any of its vectors can have with a query.
A query goes only to cells that may hold one of its k best, and these are
searched in full, so the result is exact.

Components are scaled and rounded down to whole numbers, which keeps scores free
of rounding.  Vectors that are null, empty or hold null or non-finite components
take no part; shorter vectors count as ending in zeros.  Ties go to the smaller
id.  A query row that repeats another's id and vector is searched once; one with
another vector under the same id has its own best matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.llm.vectors import choose_pivots, dimensions, map_matrix, nearest_pivot, pack_blocks, unpack, usable_vectors
from gridstar.session import materialize

K = 20
SCALE = 64
# Cells grow in number with the root of the rows, up to this many; their summaries are broadcast.
MAX_CELLS = 1024
QUERIES_PER_BLOCK = 256


def quantise(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """Components as whole numbers, ``floor(scale * x)``."""
    return rows.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    bound = queries.shape[1] * float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if bound < 2**53:  # doubles are exact up to here
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def top_k(rows: DataFrame, is_query, k: int = K) -> DataFrame:
    """The ``k`` best other vectors for each row of ``(vec_id, embedding)`` that ``is_query`` selects."""
    width = dimensions(rows)
    if not width:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    cells = int(min(MAX_CELLS, max(8, rows.count() ** 0.5 / 4)))
    pivots = choose_pivots(rows, cells, width)

    def assign(batch: pa.RecordBatch, vectors: np.ndarray) -> list[pa.Array]:
        cell, away = nearest_pivot(vectors, pivots)
        return [pa.array(cell, pa.int32()), pa.array(away), batch.column(0), batch.column(1)]

    placed = materialize(map_matrix(rows.select("vec_id", "embedding"), width,
                                    "cell int, away double, vec_id long, embedding array<double>", assign))
    summary = placed.groupBy("cell").agg(F.count("*"), F.max("away")).collect()  # one row per cell
    cell_of = np.array([r[0] for r in summary])
    size, radius = np.array([r[1] for r in summary]), np.array([r[2] for r in summary])
    centre = pivots[cell_of]
    # A query's own rows may be among the counted ones, hence as many more.
    own_rows = placed.where(is_query).groupBy("vec_id").count().agg(F.max("count")).first()[0] or 0
    counted = k + own_rows

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each block of queries to the cells that its queries need, with a score each must reach."""
        for batch in batches:
            for packed_ids, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                ids, vectors = unpack(packed_ids, packed, width)
                middle = vectors @ centre.T
                slack = np.linalg.norm(vectors, axis=1)[:, None] * radius * (1 + 1e-9) + 1e-6
                order = np.argsort(slack - middle, axis=1)
                enough = (np.cumsum(size[order], axis=1) >= counted).argmax(1)
                lowest = np.take_along_axis(middle - slack, order, 1)[np.arange(len(ids)), enough]
                least = np.where(size.sum() >= counted, lowest, -np.inf)
                needed = middle + slack >= least[:, None]
                out = [(int(cell_of[c]), ids[n].tobytes(), vectors[n].tobytes(), least[n].tobytes())
                       for c in range(len(size)) if (n := needed[:, c]).any()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                    names=["cell", "query_ids", "queries", "least"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = unpack(row["ids"], row["vectors"], width)
                query_ids, queries = unpack(row["query_ids"], row["queries"], width)
                scores = _scores(queries, vectors)
                own = query_ids[:, None] == ids
                wanted = (scores >= np.frombuffer(row["least"])[:, None]) & ~own
                out_query, out_name, out_found = [], [], []
                for q in np.flatnonzero(wanted.any(1)):
                    at = np.flatnonzero(wanted[q])
                    at = at[np.lexsort((ids[at], -scores[q, at]))[:k]]
                    out_query.append(query_ids[q])
                    out_name.append(md5(queries[q].tobytes()).digest())
                    out_found.append([{"loss": -int(s), "vec_id": int(v)} for s, v in zip(scores[q, at], ids[at])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out_query, pa.int64()), pa.array(out_name, pa.binary()), pa.array(out_found, found_type)],
                    names=["query_id", "name", "found"])

    found_type = pa.list_(pa.struct([("loss", pa.int64()), ("vec_id", pa.int64())]))
    data = pack_blocks(placed, width, "cell")
    queries = pack_blocks(placed.where(is_query).dropDuplicates(["vec_id", "embedding"]), width, "cell", QUERIES_PER_BLOCK).mapInArrow(
        route, "cell int, query_ids binary, queries binary, least binary")
    found = data.join(queries, "cell").select("ids", "vectors", "query_ids", "queries", "least").mapInArrow(
        search, "query_id long, name binary, found array<struct<loss:long,vec_id:long>>")
    best = found.groupBy("query_id", "name").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return best.select("query_id", F.posexplode("found").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.loss")).alias("score"))


def embedding_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of ``folder`` among all others."""
    rows = quantise(usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
    return top_k(rows, F.col("vec_id") % 20 == 0)
