"""Near-duplicate vectors by NN-descent.

A neighbour graph starts from random cells, whose members are compared with each
other, and is refined by joining neighbours of neighbours.  Near links connect
vectors to groups.  Further rounds with fresh cells list only neighbours of other
groups, so that near ones of a vector's own group never crowd out a link to
another.  They go on until a round finds no new link and an audit, which compares
a sample of vectors with all others, finds none either.  Last, each group is
compared as a whole, in blocks, which settles every link and its count exactly.

Only vectors with equal labels are compared.  Vectors that are null, empty, zero
or hold null or non-finite components, and those without a label, link with
nothing.  Identical vectors are one class from the start.  Shorter vectors count
as ending in zeros.  Rows without an id stand alone.  Rows that repeat an id are
vectors of their own, each with its own links.  Without any usable vector, all rows
stand alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstar.llm.components import connected_components
from gridstar.llm.vectors import dimensions, is_usable, map_matrix, matrix, pack_blocks, unpack, usable_vectors
from gridstar.operators.sizing import broadcast_if_small
from gridstar.session import materialize

MIN_COSINE = 0.98
NEIGHBOURS = 8
AUDITED = 256  # vectors that each round's result is checked for

_WINDOW = 256  # usual members of a cell, and neighbours compared at once
_PART = 2048  # members of a larger cell that are compared with each other part in one task
_LOOSE = 1e-4  # single precision finds candidates; doubles decide
_FOUND = "node long, found array<struct<loss:float,id:long>>"
_FOUND_TYPE = pa.list_(pa.struct([("loss", pa.float32()), ("id", pa.int64())]))


def _best(ids: np.ndarray, groups: np.ndarray, vectors: np.ndarray, k: int,
          rows: slice = slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector of ``rows`` its ``k`` nearest of other groups: owners, ids and losses (one minus cosine)."""
    cosines = vectors[rows] @ vectors.T
    cosines[groups[rows, None] == groups] = -np.inf
    k = min(k, len(ids) - 1)
    at = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    loss = 1 - np.take_along_axis(cosines, at, 1).ravel()
    known = np.isfinite(loss)
    return np.repeat(ids[rows], k)[known], ids[at].ravel()[known], loss[known]


def _listed(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """One row per owner from runs of its neighbours."""
    owner, other, loss = (np.concatenate(c) for c in zip(*parts))
    if not len(owner):
        return
    cuts = np.concatenate([[0], np.flatnonzero(owner[1:] != owner[:-1]) + 1, [len(owner)]])
    pairs = pa.StructArray.from_arrays([pa.array(loss, pa.float32()), pa.array(other, pa.int64())], ["loss", "id"])
    yield pa.RecordBatch.from_arrays(
        [pa.array(owner[cuts[:-1]]), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pairs)], ["node", "found"])


def _in_windows(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """Nearest others within overlapping windows of the rows ``(centre, node, group, unit)`` of each centre."""
    for batch in batches:
        if batch.num_rows < 2:
            continue
        centre, ids, groups = (batch.column(i).to_numpy() for i in range(3))
        vectors = matrix(batch.column(3), width).astype(np.float32)
        cuts = np.concatenate([[0], np.flatnonzero(centre[1:] != centre[:-1]) + 1, [len(ids)]])
        windows = [(a, min(a + _WINDOW, end)) for begin, end in zip(cuts[:-1], cuts[1:])
                   for a in range(begin, max(end - _WINDOW // 2, begin + 1), _WINDOW // 2)]
        parts = [_best(ids[a:b], groups[a:b], vectors[a:b], k) for a, b in windows if b - a > 1]
        if parts:
            yield from _listed(parts)


def _in_cells(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """Nearest others among all rows ``(cell, node, group, unit)`` of each cell; a cell may span batches."""
    def compared(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, groups = (np.concatenate([p.column(i).to_numpy() for p in parts]) for i in (1, 2))
        if len(ids) > 1:
            vectors = np.concatenate([matrix(p.column(3), width) for p in parts]).astype(np.float32)
            yield from _listed([_best(ids, groups, vectors, k, slice(a, a + _WINDOW)) for a in range(0, len(ids), _WINDOW)])

    held, last = [], None
    for batch in batches:
        cells = batch.column(0).to_pylist()
        cuts = [0, *(i for i in range(1, len(cells)) if cells[i] != cells[i - 1]), len(cells)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if held and cells[a] != last:
                yield from compared(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = cells[a]
    if held:
        yield from compared(held)


def _merge(found: DataFrame, k: int) -> DataFrame:
    """Keep each node's ``k`` nearest of all that were found for it."""
    return found.groupBy("node").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(
        F.collect_list("found")))), 1, k).alias("found"))


def _single(column: str) -> Column:
    return F.col(column).cast("array<float>").alias(column)


def start_graph(vectors: DataFrame, width: int, largest_label: int, k: int, seed: int) -> DataFrame:
    """Neighbours of other groups found in cells of random hyperplanes, several sets of them.

    All members of a cell are compared.  A large cell is dealt into parts, and each pair of
    parts is a cell of its own, so no task grows with it.
    """
    bits = max(1, ceil(log2(max(2, largest_label / _WINDOW))))
    together = (1 - np.arccos(MIN_COSINE) / np.pi) ** bits  # chance that a linked pair shares a cell
    tables = max(2, ceil(log(1e-3) / log(1 - together)))
    planes = np.random.default_rng(seed).normal(size=(width, tables * bits))
    weights = 1 << np.arange(bits)

    def place(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
        codes = ((rows @ planes > 0).reshape(len(rows), tables, bits) * weights).sum(2)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * tables, pa.int32()), pa.array(codes.ravel()))
        return [*batch.columns[:3], lists, batch.column(3)]

    placed = map_matrix(vectors.select("label", "node", "group", _single("unit")), width,
                        "label int, node long, group long, codes array<long>, unit array<float>", place)
    place_of = ["label", "table", "code"]
    large = materialize(placed.select("label", F.posexplode("codes").alias("table", "code")).groupBy(*place_of)
                        .agg(F.ceil(F.count("*") / _PART).cast("int").alias("parts")).where("parts > 1"))
    cells = (placed.select("label", F.posexplode("codes").alias("table", "code"), "node", "group", "unit")
             .join(broadcast_if_small(large), place_of, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("node", F.lit(5)), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.concat_ws(" ", *place_of, F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
                     "node", "group", "unit"))
    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(lambda batches: _in_cells(batches, width, k), _FOUND))


def refine(graph: DataFrame, vectors: DataFrame, width: int, k: int) -> DataFrame:
    """Compare each node's neighbours, in both directions, with each other."""
    links = graph.select(F.col("node").alias("centre"), F.explode("found.id").alias("node"))
    around = links.unionByName(links.select(F.col("node").alias("centre"), F.col("centre").alias("node"))) \
        .unionByName(graph.select(F.col("node").alias("centre"), "node")).distinct()
    joined = around.join(vectors.select("node", "group", _single("unit")), "node").select("centre", "node", "group", "unit")
    return (joined.repartitionByRange("centre", "node").sortWithinPartitions("centre", "node")
            .mapInArrow(lambda batches: _in_windows(batches, width, min(k, 4)), _FOUND))


def missed_links(vectors: DataFrame, groups: DataFrame, width: int, min_cosine: float, seed: int) -> DataFrame:
    """Links ``(a, b)`` of a sample of vectors, against all others, that the groups do not hold together."""
    sample = (vectors.orderBy(F.xxhash64("node", F.lit(seed))).limit(AUDITED).select("node", "label", "unit").collect())
    ids, labels = np.array([r[0] for r in sample]), np.array([r[1] for r in sample])
    units = np.array([list(r[2]) + [0.0] * (width - len(r[2])) for r in sample]).reshape(-1, width)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other = batch.column(0).to_numpy()
            linked = (units @ matrix(batch.column(2), width).T >= min_cosine) \
                & (labels[:, None] == batch.column(1).to_numpy()) & (ids[:, None] != other)
            a, b = np.nonzero(linked)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(other[b])], names=["a", "b"])

    links = vectors.select("node", "label", "unit").mapInArrow(near, "a long, b long")
    of = groups.select("node", "component")
    return (links.join(of.toDF("a", "ga"), "a", "left").join(of.toDF("b", "gb"), "b", "left")
            .where("ga is null or gb is null or ga <> gb").select("a", "b"))


def connect_groups(vectors: DataFrame, width: int, min_cosine: float, largest_label: int, k: int = NEIGHBOURS) -> DataFrame:
    """Groups ``(node, component)`` that near links connect; vectors without any are left out."""
    groups, turn = vectors.select("node", F.col("node").alias("component")).where("false"), 0
    while True:
        members = materialize(vectors.join(groups, "node", "left").select(
            "label", "node", F.coalesce("component", "node").alias("group"), _single("unit")))
        graph = materialize(_merge(start_graph(members, width, largest_label, k, turn), k))
        if turn:  # two linked vectors and a neighbour between them are at most two links' angles apart
            graph = graph.withColumn("found", F.filter("found", lambda hit: hit["loss"] <= 2 - 2 * min_cosine**2 + _LOOSE)) \
                .where("size(found) > 0")
        graph = materialize(_merge(graph.unionByName(refine(graph, members, width, k)), k))
        links = materialize(graph.select(F.col("node").alias("a"), F.explode("found").alias("hit")).where(
            F.col("hit.loss") <= 1 - min_cosine + _LOOSE).select("a", F.col("hit.id").alias("b")))
        found = not links.isEmpty()
        if found:
            groups = _joined(groups, links)
        missed = materialize(missed_links(vectors, groups, width, min_cosine, turn))
        if not missed.isEmpty():
            groups = _joined(groups, missed)
        elif not found:
            return groups
        turn += 1


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after further links connect them."""
    return materialize(connected_components(groups.toDF("a", "b").unionByName(links)))


def settle(members: DataFrame, width: int, min_cosine: float) -> tuple[DataFrame, DataFrame]:
    """Exact links within groups ``(component, node, unit, copies)``: their number per node, and ones that span them."""
    blocks = pack_blocks(
        members.select("component", F.col("node").alias("vec_id"),
                       F.concat(F.col("unit"), F.array_repeat(F.lit(0.0), F.lit(width) - F.size("unit")),
                                F.array(F.col("copies").cast("double"))).alias("embedding")), width + 1, "component")
    blocks = materialize(blocks.withColumn("block", F.xxhash64("ids")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                a, left = unpack(row["ids"], row["vectors"], width + 1)
                b, right = unpack(row["other_ids"], row["other_vectors"], width + 1)
                linked = (left[:, :-1] @ right[:, :-1].T >= min_cosine) & (a[:, None] != b)
                # Each node names its smallest partner of the block; a block pair is seen from both sides.
                counts, some = linked @ right[:, -1], linked.any(1)
                first = np.where(linked, b, np.iinfo(np.int64).max).min(1)
                out.append((a[some], counts[some].astype(np.int64), first[some]))
                out += [(a[i:i + 1], np.zeros(1, np.int64), b[j:j + 1]) for i, j in _spanning(linked, a, b)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 names=["node", "n", "partner"])

    others = blocks.select("component", F.col("ids").alias("other_ids"), F.col("vectors").alias("other_vectors"))
    found = materialize(blocks.join(others, "component").select("ids", "vectors", "other_ids", "other_vectors")
                        .mapInArrow(compare, "node long, n long, partner long"))
    return found.groupBy("node").agg(F.sum("n").alias("n_links")), found.select(F.col("node").alias("a"),
                                                                                F.col("partner").alias("b"))


def _spanning(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the block pair's groups where naming the smallest partner leaves them apart."""
    group = np.arange(len(a) + len(b))
    chosen = []
    left, right = np.nonzero(linked)
    while True:
        ga, gb = group[left], group[len(a) + right]
        apart = np.flatnonzero(ga != gb)
        if not len(apart):
            return chosen
        # One link for each group that still has one to another group; then merge along these links.
        _, first = np.unique(np.maximum(ga[apart], gb[apart]), return_index=True)
        for at in apart[first]:
            x, y = group[left[at]], group[len(a) + right[at]]
            if x != y:
                group[group == max(x, y)] = min(x, y)
                chosen.append((int(left[at]), int(right[at])))


def near_duplicate_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links per row of ``(vec_id, embedding, label)``, its component, and whether it stands for it."""
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    known = usable_vectors(rows).where("label is not null").withColumn("length", length).where("length > 0") \
        .withColumn("name", _name(F.col("label"), F.col("embedding")))
    width = dimensions(known)
    ids = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(
        is_usable(), _name(F.col("label"), F.col("embedding").cast("array<double>"))).alias("name"))
    if not width:
        return _stated(ids.select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component")))
    classes = known.groupBy("name").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"),
                                        F.first("embedding").alias("embedding"), F.first("length").alias("length"))
    # Vectors that share a repeated id are told apart by numbers beyond all ids.
    turn = F.row_number().over(Window.partitionBy("least").orderBy("name"))
    node = F.when(turn == 1, F.col("least")).otherwise(F.xxhash64("name").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62))
    vectors = materialize(classes.withColumn("node", node).select(
        "name", "name.label", "node", "least", "copies",
        F.transform("embedding", lambda x: x / F.col("length")).alias("unit")))
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    groups = connect_groups(vectors.drop("least"), width, min_cosine, largest)
    counts, links = settle(vectors.join(groups, "node").select("component", "node", "unit", "copies"), width, min_cosine)
    final = materialize(vectors.select("name", "node", "least", "copies").join(counts, "node", "left")
                        .join(connected_components(links), "node", "left").where("copies > 1 or component is not null")
                        .select("name", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "least",
                                F.coalesce("component", "node").alias("component")))
    smallest = final.groupBy("component").agg(F.min("least").alias("smallest"))
    final = final.join(broadcast_if_small(smallest), "component").select("name", "n_links", F.col("smallest").alias("component"))
    return _stated(ids.join(broadcast_if_small(final), "name", "left"))


def _name(label: Column, embedding: Column) -> Column:
    """Two hashes and the label, the same for equal vectors only."""
    return F.struct(label.alias("label"), F.xxhash64(embedding).alias("a"), F.xxhash64(embedding, F.lit(1)).alias("b"))


def _stated(found: DataFrame) -> DataFrame:
    """Links, component and standing of rows ``(vec_id, n_links, component)``; those without a component stand alone."""
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of every vector of ``folder``."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
