"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find assigned passwords and tokens, access keys and long hex runs.
A random field tags each word as the beginning, inside or outside of a secret
from its shape, its neighbours and its file; what it tags beside the patterns'
spans is added to them.  It learns from a bounded number of the secrets that the
patterns find in all texts, and from a sample of other words.  Each secret is shown
a second time without the keyword or prefix that gave it away, so that shape and
neighbours must decide, and the field finds secrets that no pattern names.

Decoding is exact Viterbi.  A word whose emission favours "outside" by more than
all transitions could make up for is outside on every best path, so only the
runs between such words need the search.

Null and empty texts have no spans.  Where the patterns find no secret in any text,
there is nothing to learn from and no other span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
TAGGED = "tagged"

# Words outside of secrets are learned from at most about this many texts.
TRAINING_TEXTS = 5_000
# The field is fitted on at most so many windows of words with and without secrets.
TRAINING_WINDOWS = 3_000
WINDOW = 15
# Only a value of this length that mixes letters and digits can be told without its name.
NAMELESS_LENGTH = 12

_KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_BEGIN, _INSIDE, _OUTSIDE = 0, 1, 2
_SLICE_BYTES = 1 << 20
_SIZES = (11, 5, 32, 2, 3, 8, 4, 8, 5)  # values of each word feature
_FIRST = np.concatenate([[0], np.cumsum(_SIZES)[:-1]])

_KIND_OF = np.full(256, 4, dtype=np.uint8)  # other letters
_KIND_OF[:128] = 3
for _chars, _kind in ((b"abcdefghijklmnopqrstuvwxyz", 0), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), (b"0123456789", 2)):
    _KIND_OF[list(_chars)] = _kind
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of all pattern matches, by start and then kind."""
    found = []
    folded = text.lower()
    if any(k in folded for k in ("passw", "secret", "token", "key")) or not text.isascii():
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


@dataclass
class Words:
    """Words of texts that lie end to end: their place in bytes, their text, and a row of features each."""

    starts: np.ndarray
    stops: np.ndarray
    text: np.ndarray
    features: np.ndarray


def read_words(data: np.ndarray, ends: np.ndarray) -> Words:
    """Split texts at white space and describe each word by shape, neighbours and file."""
    blank = _BLANK[data]
    edge = np.ones(len(data), dtype=bool)
    edge[1:] = blank[:-1]
    begins = np.concatenate([[0], ends[:-1]])
    edge[begins[begins < len(data)]] = True
    starts = np.flatnonzero(edge & ~blank)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, np.zeros((0, len(_SIZES)), dtype=np.int64))
    kind = _KIND_OF[data]
    counts = [np.add.reduceat((kind == k) & ~blank, starts, dtype=np.int32) for k in range(5)]
    length = sum(counts)
    stops, text = starts + length, np.searchsorted(ends, starts, side="right")
    lower, upper, digit, sign, _ = counts
    turns = np.zeros(len(data), dtype=bool)
    turns[1:] = (kind[1:] == 2) != (kind[:-1] == 2)
    turns = np.add.reduceat(turns & ~blank & ~edge, starts, dtype=np.int32)
    last = data[stops - 1]
    gives = np.where(last == ord("="), 1, np.where(last == ord(":"), 2, 0))
    naming = np.zeros(len(starts), dtype=np.int64)
    maybe = np.flatnonzero((length >= 5) & (length <= 16) & (digit == 0) & (lower + upper >= 5))
    if len(maybe):  # only words whose letters could spell a keyword are read as text
        first = data[starts[maybe]] | 32
        maybe = maybe[np.isin(first, [ord(c) for c in "pstak"]) | (_KIND_OF[data[starts[maybe]]] == 3)]
        for i in maybe:
            word = data[starts[i]:stops[i]].tobytes().lower()
            naming[i] = any(k.encode() in word for k in _KEYWORDS)
    long_mixed = (length >= 12) & (digit > 0)

    def shifted(values: np.ndarray, by: int) -> np.ndarray:
        out = np.zeros_like(values)
        if by > 0:
            out[by:] = np.where(text[by:] == text[:-by], values[:-by], 0)
        else:
            out[:by] = np.where(text[:by] == text[-by:], values[-by:], 0)
        return out

    assigns = (gives > 0).astype(np.int64)
    file_signs = np.bincount(text, sign, len(ends)) / np.maximum(np.bincount(text, length, len(ends)), 1)
    file_digits = np.bincount(text, digit > 0, len(ends)) / np.maximum(np.bincount(text, minlength=len(ends)), 1)
    features = np.stack([
        np.searchsorted([2, 5, 8, 12, 16, 20, 24, 32, 40, 64], length, side="right"),
        np.where(digit == length, 4, np.searchsorted([0.0, 0.2, 0.5], digit / length)),
        (lower > 0) + 2 * (upper > 0) + 4 * (digit > 0) + 8 * (sign > 0) + 16 * (length >= 16),
        naming, gives,
        shifted(naming, 1) + 2 * shifted(assigns, 1) + 4 * shifted(naming, 2),
        shifted(long_mixed.astype(np.int64), -1) + 2 * shifted(assigns, -1),
        (np.searchsorted([0.02, 0.05, 0.2], file_signs) + 4 * (file_digits > 0.02))[text],
        np.searchsorted([0, 2, 5, 9], turns),
    ], axis=1).astype(np.int64)
    return Words(starts, stops, text, features)


@dataclass
class SecretField:
    """Weights of a linear-chain field over the tags begin, inside and outside."""

    emission: np.ndarray  # feature value x tag
    transition: np.ndarray  # tag x next tag

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.emission[first + features[..., i]] for i, first in enumerate(_FIRST))


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first + 1:last + 1] - offsets[first]
        first = last


def hide_names(text: str) -> tuple[str, list[tuple[int, int]]]:
    """The text without the keywords and prefixes of its secrets, and the places of those still to be told."""
    parts, places, at, size = [], [], 0, 0
    for start, kind, end in base_spans(text):
        if start < at:
            continue
        named = _ASSIGN.match(text, start) if KINDS[kind] == "assign" else None
        value = named[2] if named else text[start:end].removeprefix("AKIA")
        parts += [text[at:start], value]
        size += start - at + len(value)
        if len(value) >= NAMELESS_LENGTH and re.search("[0-9]", value) and re.search("[A-Za-z]", value):
            places.append((size - len(value), size))
        at = end
    return "".join([*parts, text[at:]]), places


def _tags(words: Words, text: str, places: list[tuple[int, int]]) -> np.ndarray:
    """Tags of a text's words, given the places of its secrets in characters."""
    tags = np.full(len(words.starts), _OUTSIDE)
    for place in places:
        a, b = (len(text[:at].encode("utf-8")) for at in place)
        own = np.flatnonzero((words.starts < b) & (words.stops > a))
        tags[own] = np.where(tags[own] == _OUTSIDE, _INSIDE, tags[own])
        if len(own):
            tags[own[0]] = _BEGIN
    return tags


def _window(rows: np.ndarray, at: int) -> np.ndarray:
    """The rows around one of a text's words; a short text is followed by empty words."""
    start = max(0, min(at - WINDOW // 2, len(rows) - WINDOW))
    found = rows[start:start + WINDOW]
    empty = np.int8([[0] * len(_SIZES) + [_OUTSIDE]])
    return np.concatenate([found, np.repeat(empty, WINDOW - len(found), axis=0)])


def fit(docs: DataFrame, max_texts: int = TRAINING_TEXTS, max_windows: int = TRAINING_WINDOWS) -> SecretField | None:
    """Fit the field on windows around secrets of all texts and on others of a sample; None without any secret."""
    total = docs.select("doc_id").count()
    part = int((1 << 20) * min(1, max_texts / max(total, 1)))

    def windows(batches: Iterator[pa.RecordBatch], secret: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(0).fill_null("").to_pylist():
                places = [(start, end) for start, _, end in base_spans(text)]
                if secret and not places:
                    continue
                for shown, known in [(text, places), hide_names(text)] if secret else [(text, places)]:
                    data = np.frombuffer(shown.encode("utf-8"), dtype=np.uint8)
                    words = read_words(data, np.array([len(data)]))
                    tags = _tags(words, shown, known)
                    rows = np.column_stack([words.features, tags]).astype(np.int8)
                    if secret:
                        chosen = np.flatnonzero(tags == _BEGIN)
                    else:  # words spread over the sampled texts, and those with digits: addresses, numbers, codes
                        start = crc32(data) % max(1, min(len(tags), 40 * WINDOW))
                        coded = (words.features[:, 0] >= 3) & (words.features[:, 1] > 0)
                        chosen = [*range(start, len(tags), 40 * WINDOW), *np.flatnonzero(coded)]
                    for at in chosen:
                        found = _window(rows, int(at))
                        if secret or (found[:, -1] == _OUTSIDE).all():
                            out.append(found.tobytes())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["packed"])

    def first(rows: DataFrame, secret: bool) -> list:
        found = rows.select("text").mapInArrow(lambda batches: windows(batches, secret), "packed binary")
        return found.orderBy(F.xxhash64("packed"), "packed").limit(max_windows).collect()

    with_secret = first(docs, True)
    if not with_secret:
        return None
    without = first(docs.where(F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(1 << 20)) < part), False)
    packed = b"".join(r[0] for r in with_secret + without)
    rows = np.frombuffer(packed, dtype=np.int8).reshape(-1, WINDOW, len(_SIZES) + 1).astype(np.int64)
    # Words outside of secrets are far more common than in the sample, so windows of them weigh more.
    return train(rows[..., :-1], rows[..., -1], np.where(np.arange(len(rows)) < len(with_secret), 1.0, 10.0))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train(features: np.ndarray, tags: np.ndarray, weight: np.ndarray, steps: int = 120) -> SecretField:
    """Maximise the weighted log-likelihood of the windows' tags by gradient steps of adaptive size."""
    n, length, _ = features.shape
    field = SecretField(np.zeros((sum(_SIZES), 3)), np.zeros((3, 3)))
    flat = (features + _FIRST).reshape(n * length, -1)
    share = weight[:, None] / weight.sum()
    truth = np.eye(3)[tags]
    seen = np.einsum("n,nta,ntb->ab", share[:, 0], truth[:, :-1], truth[:, 1:])
    moments = [np.zeros_like(field.emission), np.zeros_like(field.transition)]
    for step in range(steps):
        rate = 0.2 * (1 - step / steps)
        scores = field.scores(features)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + field.transition, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(field.transition + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        whole = _log_sum(ahead[:, -1], 1)[:, None, None]
        single = np.exp(ahead + behind - whole)
        pairs = np.exp(ahead[:, :-1, :, None] + field.transition + (scores + behind)[:, 1:, None] - whole[..., None])
        error = ((truth - single) * share[..., None]).reshape(n * length, 3)
        gradients = [np.zeros_like(field.emission), seen - np.einsum("n,ntab->ab", share[:, 0], pairs)]
        for column in flat.T:
            for tag in range(3):
                gradients[0][:, tag] += np.bincount(column, error[:, tag], len(field.emission))
        for values, gradient, moment in zip((field.emission, field.transition), gradients, moments):
            gradient -= 1e-4 * values
            moment *= 0.9
            moment += 0.1 * gradient**2
            values += rate * gradient / np.sqrt(moment + 1e-10)
    return field


def viterbi(scores: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Best tags of a run of words that stands between words outside of secrets."""
    best, back = transition[_OUTSIDE] + scores[0], []
    for row in scores[1:]:
        through = best[:, None] + transition
        back.append(through.argmax(0))
        best = through.max(0) + row
    tags = [int((best + transition[:, _OUTSIDE]).argmax())]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return np.array(tags[::-1])


def tag_words(words: Words, field: SecretField) -> list[tuple[int, int]]:
    """First and last word of each secret that the field finds."""
    scores = field.scores(words.features)
    reach = 2 * (field.transition.max() - field.transition.min())
    open_words = np.flatnonzero(scores[:, _OUTSIDE] - scores[:, :_OUTSIDE].max(1) <= reach)
    if not len(open_words):
        return []
    apart = (np.diff(open_words) > 1) | (np.diff(words.text[open_words]) > 0)
    found = []
    for run in np.split(open_words, np.flatnonzero(apart) + 1):
        tags = viterbi(scores[run], field.transition)
        for i in np.flatnonzero((tags == _BEGIN) | ((tags == _INSIDE) & (np.concatenate([[_OUTSIDE], tags[:-1]]) == _OUTSIDE))):
            end = i
            while end + 1 < len(tags) and tags[end + 1] == _INSIDE:
                end += 1
            found.append((int(run[i]), int(run[end])))
    return found


def scan(docs: DataFrame, field: SecretField | None) -> DataFrame:
    """Each row as ``doc`` with the spans of its secrets: ``array<struct<start, kind, end>>`` by start and kind."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    names = (*KINDS, TAGGED)
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch.column(0).field("text")
            spans = [base_spans(t.as_py() or "") for t in texts]
            for first, data, ends in _slices(texts) if known else ():
                words = read_words(data, ends)
                for a, b in tag_words(words, known):
                    row = int(words.text[a])
                    begin = ends[row - 1] if row else 0
                    # Characters are counted as bytes that do not continue one.
                    start = int(((data[begin:words.starts[a]] & 0xC0) != 0x80).sum())
                    end = start + int(((data[words.starts[a]:words.stops[b]] & 0xC0) != 0x80).sum())
                    own = spans[first + row]
                    if not any(start < e and s < end for s, _, e in own):
                        own.append((start, len(KINDS), end))
            out = [[{"start": s, "kind": names[k], "end": e} for s, k, e in sorted(own)] for own in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, span_type)], names=["doc", "spans"])

    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc {kind}, spans array<struct<start:long,kind:string,end:long>>")


def redact(found: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The scanned rows with each secret in their text replaced by a mark; overlapping ones share it."""
    def step(done, span):
        gap = F.substring(F.col("doc.text"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["out"])
                        .otherwise(F.concat(done["out"], gap, F.lit(mark))).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("spans", start, step, lambda done: F.concat(
        done["out"], F.substring(F.col("doc.text"), (done["at"] + 1).cast("int"), F.length("doc.text"))))
    return found.withColumn("doc", F.col("doc").withField(
        "text", F.when(F.size("spans") > 0, clean).otherwise(F.col("doc.text")))).select("doc.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of ``folder``: counts by kind, a digest of the pattern spans, all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = scan(docs, fit(docs))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc.doc_id", *map(count, KINDS),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] != TAGGED)), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
