"""Trie of conversations that share their first turns, by peeling turns off from the deepest level up.

A node is a distinct sequence of first turns; the root is the empty one.  For each
node the trie tells how many conversations start with it and how many words need
not be processed again when they share it.

Conversations are sorted by their turns, so a node's members stand side by side.
Each block of them is peeled on its own: from its greatest depth down, conversations
that end at a depth join the nodes that survive from the depth below, nodes are
added up, lose their last turn and are regrouped.  Only nodes on the path of a
block's first or last conversation can go on in another block.  These few stay
open; they are added up over all blocks and peeled once more.  A first turn that
most conversations share is thus spread over as many blocks as it fills.

Null roles and texts count as empty.  Turns are ordered by number, nulls first, and
equal numbers by a hash of the turn; repeated rows are turns of their own.  Rows
without a conversation id are left out.  An empty table has no nodes, not even a root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.operators.sizing import broadcast_if_small
from gridstar.session import materialize

# Turns peeled at once; they and their sums take about 100 bytes each.
BLOCK_TURNS = 250_000

_KEY = 16  # bytes of a turn's hash
_WORD = r"[^\x20\x09-\x0D]+"
_NO_ENDS = sha256(b"").hexdigest()
_NEUTRAL = np.array([[np.iinfo(np.int64).max], [0], [0], [0], [0]])

# What a node adds up: its smallest member, members, children, childless nodes below it, and words saved below it.
_SUMS = ("least", "n_convs", "n_children", "n_leaves", "saved")
_NODE = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()),
                   *((name, pa.int64()) for name in _SUMS), ("parent_least", pa.int64()), ("ends", pa.string()),
                   ("first_end", pa.int64())])
_NODE_DDL = (f"node binary, parent binary, depth long, words long, {' long, '.join(_SUMS)} long, parent_least long, "
             "ends string, first_end long")


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as ``(path, words, conv_id)``: its turns' hashes in a row, and their words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").cast("long").alias("turn"), key.alias("key"), F.regexp_count(text, F.lit(_WORD)).alias("words")
    ).alias("turn"))
    if conversations is not None:  # those without any turn end at the root
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).alias("turn")))
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return listed.select(F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.words").alias("words"), "conv_id")


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common at their beginning."""
    size = min(len(a), len(b)) // _KEY * _KEY
    if a[:size] == b[:size]:
        return size // _KEY
    differs = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return int(differs.argmax()) // _KEY


def _nodes_of(path: bytes) -> list[bytes]:
    """Name of each node on a path, the root first."""
    names, running = [b""], md5()
    for at in range(0, len(path), _KEY):
        running.update(path[at:at + _KEY])
        names.append(running.copy().digest())
    return names


def peel(paths: list[bytes], offsets: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """Nodes of a block of conversations sorted by path and id.

    A turn's words are ``counts[offsets[row] + turn]``.  Nodes on the first or last path may go on
    in other blocks: they come with a name, the sums of what hangs off them, and the ids that end
    there as text.  All others are final, but for ``parent_least`` where their parent is open.
    """
    length = np.array([len(p) // _KEY for p in paths])
    shared = np.array([-1, *map(_shared, paths[:-1], paths[1:])])
    with_first = np.minimum.accumulate(np.concatenate([length[:1], shared[1:]]))
    with_last = np.minimum.accumulate(np.concatenate([shared[1:], length[-1:]])[::-1])[::-1]
    open_to = np.maximum(with_first, with_last)  # down to this depth, a row's nodes are open
    first_names, last_names = _nodes_of(paths[0]), _nodes_of(paths[-1])

    # Conversations that are equal throughout end at one node and stand side by side.
    runs = np.flatnonzero((shared < length) | (np.concatenate([[-1], length[:-1]]) != length))
    run_end = dict(zip(runs.tolist(), [*runs[1:].tolist(), len(ids)]))
    by_length = np.argsort(length, kind="stable")
    level_at = np.searchsorted(length[by_length], np.arange(length.max() + 2))

    parts: dict[str, list] = {name: [] for name in _NODE.names}

    def put(**columns) -> None:
        for name, values in columns.items():
            parts[name].append(values)

    below_rows, below, below_closed = np.zeros(0, np.int64), np.zeros((5, 0), np.int64), np.zeros(0, bool)
    waiting: dict[str, np.ndarray] = {}  # closed nodes of the level below, until their parent is known
    for depth in range(int(length.max()), -1, -1):
        # Conversations that end here join the surviving nodes, which have lost their last turn.
        ended = by_length[level_at[depth]:level_at[depth + 1]]
        fresh = np.zeros((5, len(ended)), np.int64)
        fresh[0], fresh[1] = ids[ended], 1
        entry = np.concatenate([ended, below_rows])
        order = np.argsort(entry)
        sums = np.concatenate([fresh, below], axis=1)[:, order]
        starts = np.flatnonzero(shared[entry[order]] < depth)
        rows = entry[order][starts]
        total = np.add.reduceat(sums, starts, axis=1)
        total[0] = np.minimum.reduceat(sums[0], starts)
        is_open = open_to[rows] >= depth

        if waiting:
            group = np.empty(len(entry), np.int64)
            group[order] = np.repeat(np.arange(len(starts)), np.diff([*starts, len(entry)]))
            parent = group[len(ended):][below_closed]
            unknown = is_open[parent]
            names = [None if not u else (first_names if with_first[rows[g]] >= depth else last_names)[depth]
                     for u, g in zip(unknown, parent)]
            put(**waiting, parent=pa.array(names, pa.binary()),
                parent_least=pa.array(total[0][parent], pa.int64(), mask=unknown))

        words = counts[offsets[rows] + depth - 1].astype(np.int64) if depth else np.zeros(len(rows), np.int64)
        closed = ~is_open
        total[3, closed] = np.maximum(total[3, closed], 1)
        total[4, closed] += (total[1, closed] - 1) * words[closed]
        listed = [",".join(map(str, ids[r:run_end[r]].tolist())) if length[r] == depth else "" for r in rows.tolist()]

        for at in np.flatnonzero(is_open):  # one or two
            names = first_names if with_first[rows[at]] >= depth else last_names
            put(node=pa.array([names[depth]]), parent=pa.array([names[depth - 1] if depth else None], pa.binary()),
                depth=pa.array([depth]), words=pa.array([words[at]]), parent_least=pa.array([None], pa.int64()),
                ends=pa.array([listed[at]]), first_end=pa.array([ids[rows[at]]]),
                **{name: pa.array(total[i, at:at + 1]) for i, name in enumerate(_SUMS)})
        n = int(closed.sum())
        waiting = {
            "node": pa.nulls(n, pa.binary()), "depth": pa.array(np.full(n, depth)), "words": pa.array(words[closed]),
            "ends": pa.array([sha256(text.encode()).hexdigest() if text else _NO_ENDS
                              for text, c in zip(listed, closed) if c], pa.string()),
            "first_end": pa.nulls(n, pa.int64()),
            **{name: pa.array(total[i, closed]) for i, name in enumerate(_SUMS)}} if n else {}

        below_rows, below_closed = rows, closed
        below = np.where(closed, np.stack([total[0], total[1], np.ones(len(rows), np.int64), total[3], total[4]]), _NEUTRAL)
    return pa.RecordBatch.from_arrays([pa.concat_arrays(parts[name]) for name in _NODE.names], schema=_NODE)


def _peel_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel rows ``(path, words, conv_id)`` in blocks of bounded size."""
    def peeled(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(held).combine_chunks()
        words = block.column(1).combine_chunks()
        sizes = words.value_lengths().to_numpy()
        return peel(block.column(0).to_pylist(), np.concatenate([[0], np.cumsum(sizes)[:-1]]),
                    words.flatten().to_numpy(), block.column(2).to_numpy())

    held, turns = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += batch.num_rows + len(batch.column(1).flatten())
        if turns >= BLOCK_TURNS:
            yield peeled(held)
            held, turns = [], 0
    if held:
        yield peeled(held)


def _peel_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish open nodes, which come from the greatest depth up; only two levels are held at once."""
    rows = (row for batch in batches for row in batch.to_pylist())
    sums: dict[bytes, list[int]] = {}  # what the level below adds to each parent
    waiting: list[dict] = []
    for _, level in groupby(rows, key=lambda row: row["depth"]):
        above: dict[bytes, list[int]] = {}
        done, least_of = [], {}
        for row in level:
            least, n, children, leaves, saved = (row[name] for name in _SUMS)
            if row["node"] in sums:
                more = sums[row["node"]]
                least, n, children, leaves, saved = (
                    min(least, more[0]), n + more[1], children + more[2], leaves + more[3], saved + more[4])
            leaves, saved = max(leaves, 1), saved + (n - 1) * row["words"]
            row.update(zip(_SUMS, (least, n, children, leaves, saved)))
            least_of[row["node"]] = least
            done.append(row)
            total = above.setdefault(row["parent"], [least, 0, 0, 0, 0])
            above[row["parent"]] = [min(total[0], least), total[1] + n, total[2] + 1, total[3] + leaves, total[4] + saved]
        if waiting:
            yield _batch([{**row, "parent_least": least_of[row["parent"]]} for row in waiting])
        sums, waiting = above, done
    if waiting:  # the root
        yield _batch([{**row, "parent_least": None} for row in waiting])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{name: row.get(name) for name in _NODE.names} for row in rows], schema=_NODE)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids that end at each node, from pieces ``(node, ends)`` in order; none is held."""
    node, running = None, None
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if running is not None and name == node:
                running.update(b"," + text.encode())
                continue
            if running is not None:
                yield pa.RecordBatch.from_pydict({"node": [node], "ends": [running.hexdigest()]})
            node, running = name, sha256(text.encode())
    if running is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends": [running.hexdigest()]})


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns(conv_id, turn, role, text)``.

    ``conversations(conv_id)`` may name further conversations, those without any turn.

    A node is named by its depth and its smallest member ``conv_id``.  ``saved_tokens`` sums, over
    the node and all below it, the words of a node's last turn times its members but one;
    ``ends_sha256`` is the digest of the ids that end there, in ascending order.
    """
    paths = turn_paths(turns, conversations)
    found = materialize(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                        .select("path", "words", "conv_id").mapInArrow(_peel_blocks, _NODE_DDL))
    pieces = found.where("node is not null")
    merged = pieces.groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("parent", "depth", "words")), F.min("least").alias("least"),
        *(F.sum(c).alias(c) for c in _SUMS[1:]), F.lit(None).cast("long").alias("parent_least"),
        F.lit("").alias("ends"), F.lit(None).cast("long").alias("first_end"))
    finished = merged.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_peel_open, _NODE_DDL)
    digests = (pieces.where("ends <> ''").repartition("node").sortWithinPartitions("node", "first_end")
               .select("node", "ends").mapInArrow(_hash_ends, "node binary, ends string"))
    outer = materialize(finished.drop("ends").join(digests, "node", "left").withColumn(
        "ends", F.coalesce("ends", F.lit(_NO_ENDS))))
    parents = outer.select(F.col("node").alias("parent"), F.col("least").alias("open_least"))
    inner = found.where("node is null").join(broadcast_if_small(parents), "parent", "left").withColumn(
        "parent_least", F.coalesce("parent_least", "open_least"))
    columns = [F.col("least").alias("conv_id"), "depth", F.col("parent_least").alias("parent_conv_id"), "n_convs",
               "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256")]
    return inner.select(*columns).unionByName(outer.select(*columns))
