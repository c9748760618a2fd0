"""Distinct word shingles of whole texts, hashed for a column of texts at a time.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Five words in a row make a shingle; a shorter text is one shingle of all its
words, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5

# Texts are hashed in slices of about this many bytes, so temporary arrays stay small.
SLICE_BYTES = 2 << 20
_SLICE_ROWS = 4000  # the row within a slice takes the top 12 bits of a sort key

_ROW_SHIFT = np.uint64(52)
_HASH_MASK = np.uint64((1 << 52) - 1)

_rng = np.random.default_rng(20_240_501)
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODE[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_CODE[_BLANK] = 0
_BASE = 0x9E3779B97F4A7C15
_PLACES = _rng.integers(1, 1 << 63, WORDS_PER_SHINGLE, dtype=np.uint64) | np.uint64(1)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if len(_tables.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        _tables["up"], _tables["down"] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables["up"], _tables["down"]


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of texts that lie end to end in ``data``, and each word's text number."""
    blank = _BLANK[data]
    before = np.ones(len(data), dtype=bool)
    before[1:] = blank[:-1]
    starts_of_texts = np.concatenate([[0], ends[:-1]])
    before[starts_of_texts[starts_of_texts < len(data)]] = True
    starts = np.flatnonzero(before & ~blank)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    up, down = _power_tables(len(data))
    # Blanks add nothing, so the sum from one word's start to the next is the word's own.
    sums = np.add.reduceat(_BYTE_CODE[data] * up[:len(data)], starts)
    return mix64(sums * down[starts]), np.searchsorted(ends, starts, side="right")


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a string column: first row, sorted distinct 52-bit shingle hashes, their count per row."""
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    rows = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + rows + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + _SLICE_ROWS, rows)
        part = data[offsets[first]:offsets[last]]
        yield (first, *_slice_sets(part, offsets[first + 1:last + 1] - offsets[first], last - first))
        first = last


def _slice_sets(data: np.ndarray, ends: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    words, text_of = word_hashes(data, ends)
    n = np.bincount(text_of, minlength=rows)
    k = WORDS_PER_SHINGLE
    full = max(0, len(words) - k + 1)
    joined = np.zeros(full, dtype=np.uint64)
    for place in range(k):
        joined += words[place:place + full] * _PLACES[place]
    inside = text_of[:full] == text_of[k - 1:k - 1 + full]
    hashes, row = mix64(joined[inside]), text_of[:full][inside]
    few = np.flatnonzero((n > 0) & (n < k))
    if len(few):
        firsts = np.searchsorted(text_of, few)
        for r, start in zip(few, firsts):
            whole = np.uint64(n[r])
            for place in range(n[r]):
                whole = mix64(np.array([whole ^ words[start + place]]) * _PLACES[place])[0]
            hashes, row = np.append(hashes, whole), np.append(row, r)
    keys = (row.astype(np.uint64) << _ROW_SHIFT) | (hashes & _HASH_MASK)
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys & _HASH_MASK, np.bincount((keys >> _ROW_SHIFT).astype(np.int64), minlength=rows)
