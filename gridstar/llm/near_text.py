"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

Two permutations of the 32-bit numbers make every signature coordinate: the
first scatters a document's shingles once, the second is applied shifted in a
circle, one step per coordinate, and the smallest value is kept.  Documents
that agree on a whole band of coordinates are compared on their full shingle
sets, and those of similarity 0.75 or more are linked.

Rows with the same shingle set are one class from the start, so copies never
meet in a band.  A band's documents are compared in blocks of bounded size, and
a block yields links that span its groups, never all pairs.

Null, empty and blank texts have no shingles and link with nothing, as do rows
without an id.  Repeated rows share their id and so their component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridstar.llm.components import connected_components
from gridstar.llm.shingles import mix64, shingle_sets
from gridstar.operators.sizing import broadcast_if_small
from gridstar.session import materialize

# A pair of similarity 0.75 shares none of the bands once in 40,000; a closer pair hardly ever.
BANDS = 28
ROWS_PER_BAND = 4
# Links need 100 * shared >= MIN_PERCENT * joint.
MIN_PERCENT = 75
# Shingles compared in one block, about 16 MB; larger bands are cut into several blocks.
BLOCK_SHINGLES = 4_000_000

_CHUNK = 1 << 14  # shingles hashed at a time, so that they stay in the processor's cache


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x21F0AAAD)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x735A2D97)
    x ^= x >> np.uint32(15)
    return x


def signatures(hashes: np.ndarray, counts: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash signatures, one row for each non-empty set of the concatenated ones."""
    ends = np.cumsum(counts[counts > 0])
    starts = ends - counts[counts > 0]
    scattered = _permute((hashes ^ (hashes >> np.uint64(26))).astype(np.uint32) * np.uint32(0x9E3779B1))
    out = np.full((len(starts), coordinates), np.uint32(0xFFFFFFFF))
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _CHUNK, side="right")))
        part, cuts = scattered[starts[first]:ends[last - 1]], starts[first:last] - starts[first]
        for k in range(coordinates):
            out[first:last, k] = np.minimum.reduceat(_permute(part + np.uint32(k)), cuts)
        first = last
    return out


def _band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), bands)).copy()
    for r in range(rows):
        keys = mix64(keys ^ signature[:, r::rows].astype(np.uint64)) + np.uint64(r)
    return keys.view(np.int64)


def _list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def sketch(docs: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Per row: id, number of distinct shingles, a 128-bit name of the set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, counts in shingle_sets(batch.column(1)):
                some = counts > 0
                starts = (np.cumsum(counts) - counts)[some]
                names = np.zeros((2, len(counts)), dtype=np.uint64)
                if len(starts):
                    names[0, some] = np.add.reduceat(mix64(hashes), starts)
                    names[1, some] = np.add.reduceat(mix64(hashes ^ np.uint64(0x5DEECE66D1234567)), starts)
                keys = _band_keys(signatures(hashes, counts, bands * rows), bands, rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(counts)), pa.array(counts, pa.int64()),
                    pa.array(names[0].view(np.int64)), pa.array(names[1].view(np.int64)),
                    _list_column(keys.ravel(), some * bands, pa.int64()),
                ], names=["doc_id", "n_shingles", "name_1", "name_2", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        run, "doc_id long, n_shingles long, name_1 long, name_2 long, bands array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """Each row's shingle set as sorted 32-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, counts in shingle_sets(batch.column(1)):
                cuts = np.concatenate([[0], np.cumsum(counts)])
                short = hashes.astype(np.uint32)
                packed = [np.sort(short[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(packed, pa.binary())],
                    names=["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles binary")


def spanning_links(sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links that join every group of sets which similar pairs connect.

    Grows one group at a time: each member is compared with all sets that no group
    has yet, so what a group has taken is not compared again.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    if len(sets) == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [(0, 1)] if 100 * shared >= min_percent * (sizes.sum() - shared) else []
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = times[item] > 1
    item, owner = item[common], owner[common]
    cuts = np.searchsorted(owner, np.arange(len(sets) + 1))
    left_item, left_owner = item, owner
    free = np.ones(len(sets), dtype=bool)
    mark = np.zeros(len(times), dtype=bool)
    links, queue, taken = [], [], 0
    for root in range(len(sets)):
        if not free[root]:
            continue
        free[root], queue = False, [root]
        while queue:
            at = queue.pop()
            own = item[cuts[at]:cuts[at + 1]]
            mark[own] = True
            shared = np.bincount(left_owner[mark[left_item]], minlength=len(sets))
            mark[own] = False
            new = np.flatnonzero(free & (100 * shared >= min_percent * (sizes + sizes[at] - shared)))
            free[new] = False
            links += [(root, int(x)) for x in new]
            queue += new.tolist()
            taken += len(new) + 1
            if taken * 4 > len(sets):
                keep = free[left_owner]
                left_item, left_owner, taken = left_item[keep], left_owner[keep], 0
    return links


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each block of rows ``(band, i, j, doc_id, shingles)`` that arrive sorted by block."""
    block, ids, sets, out = None, [], [], []

    def flush() -> None:
        if len(ids) > 1:
            out.extend((ids[a], ids[b]) for a, b in spanning_links(sets))

    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        for *key, doc_id, shingles in zip(*columns):
            if key != block:
                flush()
                block, ids, sets = key, [], []
            ids.append(doc_id)
            sets.append(np.frombuffer(shingles, dtype=np.uint32))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["a", "b"])
            out.clear()
    flush()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["a", "b"])


def similar_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all classes ``(rep, n_shingles, bands)`` of similar shingle sets."""
    rows = classes.select("rep", "n_shingles", F.explode("bands").alias("band"))
    shared = materialize(rows.withColumn("members", F.count("*").over(W.partitionBy("band")))
                         .where("members > 1").drop("members"))
    # Bands that hold the very same documents would repeat the same comparisons; one of them is enough.
    wanted = (shared.groupBy("band").agg(F.sum("n_shingles").alias("size"), F.count("*").alias("n"),
                                         F.bit_xor(F.xxhash64("rep")).alias("x"),
                                         F.bit_xor(F.xxhash64("rep", F.lit(1))).alias("y"))
              .groupBy("n", "x", "y").agg(F.min(F.struct("band", "size")).alias("kept"))
              .select("kept.band", F.ceil(F.col("kept.size") / BLOCK_SHINGLES).cast("int").alias("cuts")))
    members = materialize(shared.join(wanted, "band").select("band", "cuts", "rep"))
    needed = members.select(F.col("rep").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(needed), "doc_id", "left_semi")
    # A repeated id has one class per text; comparing any of them would do harm, so all its texts take part.
    sets = _sets(texts).distinct()
    own = F.pmod(F.xxhash64("doc_id"), F.col("cuts")).cast("int")
    blocks = (members.withColumnRenamed("rep", "doc_id").join(sets, "doc_id")
              .withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
              .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "doc_id", "shingles"))
    return (blocks.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
            .mapInArrow(_block_links, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: set size, component and whether the row stands for it.

    ``component_id`` is the smallest id that links reach, and ``kept`` marks the rows that carry it.
    """
    rows = materialize(sketch(docs))
    linkable = rows.where("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy("name_1", "name_2").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("n"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"))
    groups = connected_components(similar_links(docs, classes))
    names = linkable.groupBy("name_1", "name_2").agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last"))
    moved = (names.join(groups, "node", "left").where("component < node or node < last")
             .select("name_1", "name_2", F.coalesce("component", "node").alias("component")))
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component = F.when(linked, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (rows.drop("bands").join(broadcast_if_small(moved), ["name_1", "name_2"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of every document of ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
