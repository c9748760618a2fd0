"""Language of whole texts by error-correcting output codes.

Each language gets a codeword, and one binary classifier of hashed letter
trigrams predicts each bit.  A text gets the language whose codeword fits the
classifiers' margins with the least weighted loss; a bit weighs more for a
language that it tells apart well.  A wrong bit or two are thus corrected, and
texts between two codewords are flagged as ambiguous.

Texts that are null or hold no letters get ``und`` and score 0, as does every
text when no labelled row exists to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The classifiers are fitted on a sample of at most about this many labelled rows.
TRAINING_ROWS = 20_000
# Trigrams share this many counters; a power of two.
BUCKETS = 1 << 15
# Below this score the runner-up language is too close to call.
AMBIGUOUS_BELOW = 0.7
UNKNOWN = "und"

_SMOOTHING = 0.5
_SLICE_BYTES = 1 << 20

# ASCII signs, digits and blanks all count as one blank; other bytes are part of letters.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
for _c in range(ord("a"), ord("z") + 1):
    _FOLD[_c] = _FOLD[_c - 32] = _c


@dataclass
class LanguageModel:
    """Codewords (+1 or -1), their bits' weights, and each bit's classifier over trigram buckets."""

    languages: list[str]
    codewords: np.ndarray  # language x bit
    weights: np.ndarray  # language x bit
    classifiers: np.ndarray  # bucket x bit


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


def trigram_buckets(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bucket of the trigram around each byte; texts begin and end in a blank."""
    middle = _FOLD[data]
    left, right = np.roll(middle, 1), np.roll(middle, -1)
    starts = np.concatenate([[0], ends[:-1]])
    filled = ends > starts
    left[starts[filled]] = 32
    right[ends[filled] - 1] = 32
    code = left * np.uint32(0x9E3779B1) + middle * np.uint32(0x85EBCA6B) + right * np.uint32(0xC2B2AE35)
    return (code ^ (code >> np.uint32(15))) & np.uint32(BUCKETS - 1)


def codebook(languages: int) -> np.ndarray:
    """Codewords of +1 and -1: all splits of few languages, else the best-spread of seeded random ones."""
    if not languages:
        return np.zeros((0, 1), dtype=np.float32)
    if languages <= 5:
        splits = range(1, max(2, 1 << (languages - 1)))
        return np.array([[1 if (s >> i) & 1 else -1 for s in splits] for i in range(languages)], dtype=np.float32)
    bits = int(np.ceil(10 * np.log2(languages)))
    rng, best, spread = np.random.default_rng(7), None, -1
    for _ in range(200):
        words = np.where(rng.random((languages, bits)) < 0.5, 1, -1).astype(np.float32)
        apart = ((bits - words @ words.T) / 2 + np.eye(languages) * bits).min()
        if apart > spread and (abs(words.sum(0)) < languages).all():
            best, spread = words, apart
    return best


def fit(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn the bit classifiers from rows ``(doc_id, text, lang)``.

    At most about ``max_rows`` of them take part, picked by a hash of the id.  Trigrams are
    counted on the executors; only one counter per language and bucket comes back.
    """
    labelled = labelled.where("lang is not null and text is not null and doc_id is not null")
    total = labelled.select("lang").count()
    if total > max_rows:
        part = int((1 << 20) * max_rows / total)
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < part)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            for first, data, ends in _slices(batch.column(0)):
                buckets = trigram_buckets(data, ends)
                for row, (a, b) in enumerate(zip(np.concatenate([[0], ends[:-1]]), ends)):
                    own = sums.setdefault(names[first + row], np.zeros(BUCKETS))
                    if b > a:
                        own += np.bincount(buckets[a:b], minlength=BUCKETS) / (b - a)
        for name, own in sums.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(own[used])],
                names=["lang", "bucket", "n"])

    found = (labelled.select("text", "lang").mapInArrow(count, "lang string, bucket int, n double")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, found["lang"]), found["bucket"]] = found["n"]
    shares = counts + _SMOOTHING * max(counts.sum(), 1) / BUCKETS / 1000
    shares /= shares.sum(1, keepdims=True)
    words = codebook(len(languages))
    positive, negative = np.maximum(words, 0), np.maximum(-words, 0)
    log_mean = [np.log(side.T @ shares / np.maximum(side.sum(0), 1)[:, None] + 1e-12) for side in (positive, negative)]
    classifiers = (log_mean[0] - log_mean[1]).T.astype(np.float32) if len(languages) > 1 \
        else np.zeros((BUCKETS, words.shape[1] if len(languages) else 1), dtype=np.float32)
    reach = np.maximum(words * (shares @ classifiers), 1e-3) if len(languages) else np.zeros((0, 1))
    return LanguageModel(languages, words, reach / reach.sum(1, keepdims=True), classifiers)


def decode(model: LanguageModel, margins: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword of each text by weighted logistic loss, and the score of that choice."""
    # Trigrams of a text overlap and depend on each other, so evidence grows with the root of their number.
    scaled = margins * np.sqrt(letters)[:, None]
    loss = np.einsum("lb,nlb->nl", model.weights, np.logaddexp(0, -model.codewords[None] * scaled[:, None]))
    fit_of = np.exp(-(loss - loss.min(1, keepdims=True)))
    return loss.argmin(1), 1 / fit_of.sum(1)


def predict(docs: DataFrame, model: LanguageModel, extra: list[Column] | None = None) -> DataFrame:
    """``lang_pred``, ``score`` and ``ambiguous`` for each row's text, beside its id and the extra columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("text"), F.col("doc_id").cast("long").alias("doc_id"), *(extra or []))
    kept = rows.schema.fields[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch.column(0).fill_null("")
            for first, data, ends in _slices(texts):
                n = len(ends)
                picked, score = np.full(n, -1), np.zeros(n)
                starts = np.concatenate([[0], ends[:-1]])
                filled = np.flatnonzero(ends > starts)
                if len(filled) and known.languages:
                    inside = _FOLD[data] != 32
                    letters = np.add.reduceat(inside, starts[filled], dtype=np.int64)
                    # Bytes beyond ASCII may be signs as well; only a text without a-z needs the closer look.
                    plain = np.add.reduceat(inside & (data < 128), starts[filled], dtype=np.int64)
                    some = [bool(p) or (x > 0 and any(map(str.isalpha, texts[first + int(r)].as_py())))
                            for r, x, p in zip(filled, letters, plain)]
                    sums = np.add.reduceat(known.classifiers[trigram_buckets(data, ends)], starts[filled])
                    best, sure = decode(known, sums / (ends - starts)[filled][:, None], np.maximum(letters, 1))
                    picked[filled], score[filled] = np.where(some, best, -1), np.where(some, sure, 0)
                names = np.array([*known.languages, UNKNOWN], dtype=object)[picked]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, n) for c in batch.columns[1:]), pa.array(names, pa.string()), pa.array(score),
                     pa.array((picked >= 0) & (score < AMBIGUOUS_BELOW))],
                    names=[*(f.name for f in kept), "lang_pred", "score", "ambiguous"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double, ambiguous boolean")


def held_out() -> Column:
    """True for the third of all ids that the classifiers never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of ``folder``, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return predict(docs, fit(docs.where(~held_out())), [held_out().alias("held_out")])
