"""Quality of whole texts by supervised subword embeddings.

A text is the average of learned vectors, one for each of its words, pairs of words
and character n-grams, which share a table by hash.  A softmax layer on that average
gives the classes' probabilities.  Vectors and layer are learned together by
stochastic gradient descent in numpy on a bounded sample of labelled texts, whose
n-grams are counted on the executors.

A word that repeats the one before it makes a pair of its own kind, so that endless
repetition shows whatever the word.  Null texts count as empty; a text without
n-grams gets the share of the classes among the labelled texts.  Without any label
to learn from, every score is 0.5.  Every row gets a result of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The model learns from at most about this many labelled texts of each class, picked by a hash of the id.
TRAINING_TEXTS = 2_000
BUCKETS = 1 << 16  # vectors in the table; a power of two
DIMENSIONS = 8
CHARACTERS = (2, 3, 4)  # bytes of an n-gram
EPOCHS = 8
RATE = 0.5
# Scores from here on count as good.
GOOD_FROM = 0.7

_SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers have inverses
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class QualityModel:
    """Each bucket's pull towards class 1, the layer's bias and the score of a text without n-grams."""

    pull: np.ndarray
    bias: float
    empty: float


def _bucket(code: np.ndarray, kind: int) -> np.ndarray:
    mixed = (code + np.uint64(kind)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) & np.uint64(BUCKETS - 1)).astype(np.int32)


class Grams:
    """Buckets of all n-grams in a slice of texts, and the text that each belongs to."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        starts = np.concatenate([[0], ends[:-1]])
        text = np.repeat(np.arange(len(ends)), ends - starts)
        found = [self._words(data, starts, text)] if len(data) else []
        codes = data.astype(np.uint64) + np.uint64(1)
        gram = codes.copy()
        for size in range(2, max(CHARACTERS) + 1):
            gram = gram[:-1] * _BASE + codes[size - 1:]
            if size in CHARACTERS and len(gram):
                inside = text[:len(gram)] == text[size - 1:]
                found.append((_bucket(gram[inside], size), text[:len(gram)][inside]))
        self.buckets = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.int32)
        self.texts = np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.int64)

    @staticmethod
    def _words(data: np.ndarray, text_starts: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words and pairs of words.  A word's hash is a difference of running sums, moved to the word's place."""
        letter = ~_SPACE[data]
        new_text = np.zeros(len(data) + 1, bool)
        new_text[text_starts] = True
        new_text[-1] = True
        before = np.concatenate([[False], letter[:-1]]) & ~new_text[:-1]
        after = np.concatenate([letter[1:], [False]]) & ~new_text[1:]
        begin, end = np.flatnonzero(letter & ~before), np.flatnonzero(letter & ~after) + 1
        if not len(begin):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data) - 1, _BASE)]))
        back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data) - 1, _INVERSE)]))
        running = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
        word = (running[end] - running[begin]) * back[begin]
        of = text[begin]
        paired = of[1:] == of[:-1]
        pair = np.where(word[1:] == word[:-1], np.uint64(1), word[:-1] * _BASE + word[1:])[paired]
        return np.concatenate([_bucket(word, 0), _bucket(pair, 1)]), np.concatenate([of, of[1:][paired]])


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and text ends of slices of a string column without nulls."""
    texts = texts.cast(pa.large_string())
    rows = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + rows + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, data[offsets[first]:offsets[last]], offsets[first + 1:last + 1] - offsets[first]
        first = last


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's buckets and their shares of its n-grams, from rows ``(text, label)``."""
    for batch in batches:
        for first, data, ends in _slices(batch.column(0)):
            grams = Grams(data, ends)
            order = np.argsort(grams.texts, kind="stable")
            cuts = np.searchsorted(grams.texts[order], np.arange(len(ends) + 1))
            used = [np.unique(grams.buckets[order[a:b]], return_counts=True) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(first, len(ends)), pa.array([u.astype(np.int32).tobytes() for u, _ in used]),
                 pa.array([(c / max(c.sum(), 1)).astype(np.float32).tobytes() for _, c in used])],
                names=["label", "buckets", "shares"])


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS, seed: int = 11) -> QualityModel:
    """Learn from ``docs(doc_id, text)`` with ``labels(doc_id, label)``, a label being 0 or 1.

    At most about ``max_texts`` of each class take part; a rarer class weighs as much as its share.
    Labels are sampled before they meet the texts, so the join broadcasts few ids and moves no text.
    """
    labels = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    total = sum(sizes.values())
    part = F.lit(0)
    for label, size in sizes.items():
        part = F.when(F.col("label") == label, min(1 << 20, int((1 << 20) * max_texts / size) + 1)).otherwise(part)
    sample = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < part)
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
            .select("text", "label").mapInArrow(_count_grams, "label int, buckets binary, shares binary").toPandas())
    if rows.empty:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.5)
    taken = rows["label"].value_counts()
    weight = {label: (sizes[label] / total) * len(rows) / taken[label] for label in taken.index}
    # Sorted, so that the outcome does not depend on the order in which tasks end.
    texts = [(np.frombuffer(b, np.int32), np.frombuffer(s, np.float32), int(y))
             for b, s, y in sorted(zip(rows["buckets"], rows["shares"], rows["label"]))]
    return descend(texts, weight, sizes.get(1, 0) / total, seed)


def descend(texts: list[tuple[np.ndarray, np.ndarray, int]], weight: dict[int, float], prior: float,
            seed: int) -> QualityModel:
    """Stochastic gradient descent over texts ``(buckets, shares, label)``, one step for each."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, step = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for at in rng.permutation(len(texts)):
            buckets, shares, label = texts[at]
            rate = RATE * (1 - step / steps) * weight[label]
            step += 1
            vectors = table[buckets]
            mean = shares @ vectors
            odds = np.exp((z := mean @ layer + bias) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            pulled = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= rate * error
            # Steps are scaled up so that a text moves its average as far as a single vector would.
            table[buckets] = vectors - (rate * shares / max(shares @ shares, 1e-12))[:, None] * pulled
    return QualityModel(table @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]), prior)


def score(docs: DataFrame, model: QualityModel, extra: list[Column] | None = None) -> DataFrame:
    """``score``, the probability of class 1, for each row's text, beside its id and the extra columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long").alias("doc_id"), *(extra or []))
    kept = rows.schema.fields[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, data, ends in _slices(batch.column(0)):
                grams = Grams(data, ends)
                count = np.bincount(grams.texts, minlength=len(ends))
                pull = np.bincount(grams.texts, known.pull[grams.buckets], minlength=len(ends))
                logit = pull / np.maximum(count, 1) + known.bias
                found = np.where(count > 0, 1 / (1 + np.exp(-np.clip(logit, -500, 500))), known.empty)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, len(ends)) for c in batch.columns[1:]), pa.array(found)],
                    names=[*(f.name for f in kept), "score"])

    return rows.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", score double")


def held_out() -> Column:
    """True for the quarter of all ids whose labels the model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document of ``folder``, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()).select(
        "doc_id", F.col("quality").alias("label"))
    model = fit(docs, labels)
    return score(docs, model, [held_out().alias("held_out")]).select(
        "doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
