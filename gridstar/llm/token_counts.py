"""Exact token counts of texts and of every prefix of them.

Dynamic programming over prefixes: the encoding of a longer prefix ends in a
token that is compatible with the last token of a shorter one, so its count is
that prefix's count plus one.  Stored once, the counts tell how many tokens any
cut of a text has and where to cut it for a budget, with no further encoding.

Null and empty texts have no tokens.  Repeated rows are counted each on their
own, and columns other than the id and the text are not looked at.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from unicodedata import combining

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.llm.merge_rules import MergeRules
from gridstar.llm.word_tokens import PIECES, WORDS, Memory, PieceEncoder, is_plain, share_file, vocabulary_path

# Context length that a document is measured against.
TOKEN_LIMIT = 2048

# Documents turned into one output batch, which ends early at so many bytes of prefix counts.
SLICE_ROWS = 500
SLICE_BYTES = 32 << 20

_END = "</w>"  # marks a token that closes a word in the vocabulary

_counters: dict[bytes, PrefixCounter] = {}


def _is_contraction(piece: str) -> bool:
    return len(piece) > 1 and piece[0] == "'" and piece[-1].isalpha()


class PrefixCounter:
    """Token counts of every prefix of a text."""

    def __init__(self, definition: bytes):
        self._encoder = PieceEncoder.of(definition)
        model = self._encoder.model
        ranks = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): i for i, m in enumerate(model["merges"])}
        self._rules = MergeRules(lambda a, b: ranks.get((a, b)))
        self._closing = {t[:-len(_END)] for t in model["vocab"] if t.endswith(_END)}
        self._open = {t for t in model["vocab"] if not t.endswith(_END)}
        self._longest = max(map(len, self._closing | self._open))
        self._special = re.compile("|".join(re.escape(t["content"]) for t in self._encoder.added) or r"(?!)")
        self._normal = Memory(self._encoder.library.normalizer.normalize_str)
        self._alone = Memory(lambda token: self._rules.merge(self._symbols(token)) == [token])
        self._sizes = Memory(lambda piece: len(self._encoder.encode_piece(piece)))
        self._word_sizes = Memory(lambda word: len(self._encoder.encode_word(word)))
        self._pieces = Memory(self._piece_counts)
        self._words = Memory(lambda word: self.counts(word).tobytes() if is_plain(word) else self._word_counts(word))

    @classmethod
    def of(cls, definition: bytes) -> PrefixCounter:
        if definition not in _counters:
            _counters[definition] = cls(definition)
        return _counters[definition]

    @staticmethod
    def _symbols(token: str) -> list[str]:
        if token.endswith(_END) and token != _END:
            body = token[:-len(_END)]
            return [*body[:-1], body[-1] + _END]
        return list(token)

    def _follows(self, left: str | None, token: str) -> bool:
        """True when the token stands after ``left``, or at a piece's start after None."""
        return self._alone[token] if left is None else self._rules.compatible(left, token, self._symbols)

    def prefix_tokens(self, piece: str, last: list[str | None] | None = None, count: list[int] | None = None) -> list[int]:
        """Tokens of each prefix of one piece, written in the vocabulary's signs.

        ``last`` and ``count`` hold, for each prefix whose word goes on, its last token and its
        number of tokens.  Given those of some first prefixes, the search goes on from there.
        """
        last, count, closed = [None] if last is None else last, [0] if count is None else count, []
        for end in range(len(last), len(piece) + 1):
            found = ended = 0
            for start in range(max(0, end - self._longest), end):
                part = piece[start:end]
                if not ended and part in self._closing and self._follows(last[start], part + _END):
                    closed.append(count[start] + 1)
                    ended = 1
                if not found and part in self._open and self._follows(last[start], part):
                    last.append(part)
                    count.append(count[start] + 1)
                    found = 1
                if found and ended:
                    break
            if not (found and ended):
                raise ValueError(f"no token sequence covers {piece[:end]!r}")
        return closed

    def _piece_counts(self, piece: str) -> bytes:
        if _is_contraction(piece):
            return array("I", self._encoded_prefixes(piece)).tobytes()
        counts = self.prefix_tokens(piece.translate(self._encoder.spelling))
        if not piece.isascii():  # such a character is several signs long; the count after its last one holds
            ends = accumulate(len(c.encode("utf-8")) for c in piece)
            counts = [counts[e - 1] for e in ends]
        return array("I", counts).tobytes()

    def _encoded_prefixes(self, text: str) -> list[int]:
        """Each prefix encoded by the library: for contractions, which are two pieces when cut short."""
        return [len(self._encoder.encode_word(text[:k])) for k in range(1, len(text) + 1)]

    def _word_counts(self, word: str) -> bytes:
        """Tokens of each prefix of a word in any script."""
        counts, before, at = array("I"), 0, 0
        for special in self._special.finditer(word):
            # Cut short, a special token is plain text that goes on from what stands before it.
            inside = self._run_counts(word[at:special.end() - 1])
            counts.extend(before + n for n in inside)
            before += 1 + (inside[special.start() - at - 1] if special.start() > at else 0)
            counts.append(before)
            at = special.end()
        counts.extend(before + n for n in self._run_counts(word[at:]))
        return counts.tobytes()

    def _clusters(self, word: str) -> list[tuple[str, str]]:
        """The word in parts that are normalised independently, each with its normal form."""
        alone = [self._normal[c] for c in word]
        normalise = self._encoder.library.normalizer.normalize_str
        if "".join(alone) == normalise(word) and not any(map(combining, word)):
            return list(zip(word, alone))
        parts: list[tuple[str, str]] = []
        blank = False
        for c, normal in zip(word, alone):
            if normal == " ":  # a run of blanks becomes a single one
                parts.append((c, "" if blank else " "))
            elif parts and not blank and (combining(c) or normalise(parts[-1][0] + c) != parts[-1][1] + normal):
                parts[-1] = (parts[-1][0] + c, normalise(parts[-1][0] + c))
            else:
                parts.append((c, normal))
            blank = normal == " "
        return parts

    def _run_counts(self, word: str) -> list[int]:
        """Tokens of each prefix of a word without special tokens.

        The prefixes of the word's normal form are counted piece by piece.  Where a cut parts
        a character from its accent, the prefix ends in another character than the whole word
        has there, and the search goes on with that one from the last place they share.
        """
        clusters = self._clusters(word)
        whole = "".join(normal for _, normal in clusters)
        if whole != self._encoder.library.normalizer.normalize_str(word):
            return self._encoded_prefixes(word)
        split = self._encoder.library.pre_tokenizer.pre_tokenize_str
        ends = [0, *accumulate(len(c.encode("utf-8")) for c in whole)]
        counts, pieces = [0], []
        for signs, (start, stop) in split(whole):
            counts += counts[-1:] * (start + 1 - len(counts))  # blanks between pieces
            before, last, count = counts[-1], [None], [0]
            pieces.append((start, before, signs, last, count))
            if _is_contraction(whole[start:stop]):
                counts += [before + n for n in self._encoded_prefixes(whole[start:stop])]
            else:
                closed = self.prefix_tokens(signs, last, count)
                counts += [before + closed[e - ends[start] - 1] for e in ends[start + 1:stop + 1]]
        counts += counts[-1:] * (len(whole) + 1 - len(counts))
        starts = [p[0] for p in pieces]

        def count_with(at: int, tail: str) -> int | None:
            """Tokens of the first ``at`` characters followed by ``tail``, unless a contraction may span both."""
            if "'" in whole[max(0, at - 2):at]:
                return None
            total, shared = counts[at], whole[max(0, at - 1):at]
            for signs, (start, stop) in split(shared + tail):
                if start >= len(shared):
                    total += len(self._encoder.library.model.tokenize(signs))
                elif stop > len(shared):
                    first, before, piece, last, count = pieces[bisect_right(starts, at - 1) - 1]
                    here = ends[at] - ends[first]
                    low = max(0, here - self._longest)
                    signs = piece[low:here] + signs[ends[at] - ends[at - 1]:]
                    total = before + self.prefix_tokens(signs, last[low:here + 1], count[low:here + 1])[-1]
            return total

        out, at = [], 0
        for raw, normal in clusters:
            for k in range(1, len(raw)):
                cut = self._normal[raw[:k]]
                found = counts[at + len(cut)] if normal.startswith(cut) else count_with(at, cut)
                out.append(len(self._encoder.encode_word(word[:len(out) + 1])) if found is None else found)
            at += len(normal)
            out.append(counts[at])
        return out

    def total_and_fit(self, text: str | None, budget: int) -> tuple[int, int]:
        """Tokens of the whole text, and characters of its longest prefix within the budget.

        Counts at the ends of pieces are running sums and only rise, so the cut lies in the
        first piece that ends beyond the budget; that piece's own prefixes settle it.
        """
        if not text:
            return 0, 0
        if is_plain(text):
            pattern, read, sizes, inside = PIECES, text.lower(), self._sizes, self._pieces
        else:
            pattern, read, sizes, inside = WORDS, text, self._word_sizes, self._words
        parts = pattern.findall(read)
        total = sum(map(sizes.__getitem__, parts))
        if total <= budget:
            return total, len(text)
        before = 0
        for match in pattern.finditer(read):
            size = sizes[match[0]]
            if before + size > budget:
                counts = np.frombuffer(inside[match[0]], dtype=np.uint32)
                fits = np.flatnonzero(before + counts <= budget)
                return total, match.start() + (int(fits[-1]) + 1 if len(fits) else 0)
            before += size
        raise AssertionError("the pieces' counts add up to the total")

    def counts(self, text: str | None, checked: bool = False) -> np.ndarray:
        """Tokens of ``text[:1]``, ``text[:2]`` and so on to the whole text.

        With ``checked`` the last count is compared with the encoding of the whole text.
        """
        if not text:
            return np.zeros(0, dtype=np.uint32)
        if is_plain(text):
            parts, known, sizes = PIECES.findall(text.lower()), self._pieces, self._sizes
        else:
            parts, known, sizes = WORDS.findall(text), self._words, self._word_sizes
        if not parts:
            return np.zeros(len(text), dtype=np.uint32)
        inside = np.frombuffer(b"".join(map(known.__getitem__, parts)), dtype=np.uint32)
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        before = np.cumsum(inside[np.cumsum(lengths) - 1], dtype=np.uint32)
        if checked and before[-1] != (total := sum(map(sizes.__getitem__, parts))):
            raise ValueError(f"prefixes count {before[-1]} tokens where the whole text has {total}")
        counted = np.concatenate([[0], inside + np.repeat(np.concatenate([[0], before[:-1]]), lengths)])
        signs = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        blank = ((signs >= 9) & (signs <= 13)) | (signs == 32)
        if known is self._words:
            blank = np.isin(signs, (9, 10, 13, 32))
        return counted[np.cumsum(~blank)].astype(np.uint32)


def count_tokens(docs: DataFrame, definition, limit: int = TOKEN_LIMIT, with_prefixes: bool = False) -> DataFrame:
    """Size of each document in bytes and tokens, and how much of it fits the limit.

    ``definition`` is a broadcast of the tokenizer's file.  ``fitting_chars`` is the length
    of the longest prefix of at most ``limit`` tokens.  With ``with_prefixes`` a column
    ``prefix_tokens`` holds the count of every prefix, one per character, as unsigned
    32-bit little-endian integers, and the other counts are read from it; the encoding of
    the whole text checks them.
    """
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    if with_prefixes:
        schema += ", prefix_tokens binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter.of(definition.value)
        for batch in batches:
            start, held, rows = 0, 0, []
            for at, text in enumerate(batch.column(1), 1):
                text, packed = text.as_py() or "", None
                if with_prefixes:
                    counts = counter.counts(text, checked=True)
                    # Contractions can lower a count by one, so the last prefix that fits is looked for.
                    fits = np.flatnonzero(counts <= limit)
                    total, fitting = int(counts[-1]) if text else 0, int(fits[-1]) + 1 if len(fits) else 0
                    packed = counts.astype("<u4").tobytes()
                    held += len(packed)
                else:
                    total, fitting = counter.total_and_fit(text, limit)
                rows.append((len(text.encode("utf-8")), total, total > limit, fitting, packed))
                if at < batch.num_rows and len(rows) < SLICE_ROWS and held < SLICE_BYTES:
                    continue
                part = batch.slice(start, len(rows))
                columns = list(zip(*rows))[:5 if with_prefixes else 4]
                types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                    names=[f.split()[0] for f in schema.split(", ")])
                start, held, rows = at, 0, []

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document of ``folder`` and of each prefix, for the lower-case word vocabulary."""
    definition = share_file(spark, vocabulary_path("word_bpe_49k.json"))
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), definition, with_prefixes=True)
