"""Token ids of whole texts, looked up piece by piece.

A tokenizer that drops white space and never joins across it encodes a text
word by word, and a word as its pieces (runs of letters, single digits, runs of
signs) one after another.  Words repeat far more often than texts, so each process
encodes a distinct word or piece once and keeps the answer.  The memory is cleared
when full, which changes speed, never results.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Distinct pieces a process remembers before it starts afresh, and the bytes that they and their answers may take.
CACHE_SIZE = 1_000_000
CACHE_BYTES = 128 << 20

# Texts of these characters alone are lower-cased and split here as the library
# does it.  In any other text the library itself encodes each word.
_OTHER = re.compile(r"[^\x00-\x7FÀ-ÖØ-öø-ÿ]")
_LETTERS = "a-zß-öø-ÿ"
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^\t-\r 0-9{_LETTERS}]+")
WORDS = re.compile(r"[^\t\n\r ]+")

_loaded: dict[bytes, PieceEncoder] = {}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_file(spark: SparkSession, path: str):
    """The file's bytes as a broadcast: executors need no copy of the file itself."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def is_plain(text: str) -> bool:
    """True when the text can be lower-cased and split without the library."""
    return "<|" not in text and (text.isascii() or _OTHER.search(text) is None)


class Memory(dict):
    """Answers by key, worked out on first use and forgotten all at once when full."""

    def __init__(self, answer: Callable[[str], object], size: int = CACHE_SIZE, size_bytes: int = CACHE_BYTES):
        super().__init__()
        self._answer, self._size, self._size_bytes, self._held = answer, size, size_bytes, 0

    def __missing__(self, key: str):
        found = self._answer(key)
        own = getsizeof(key) + getsizeof(found)
        if len(self) >= self._size or self._held + own > self._size_bytes:
            self.clear()
            self._held = 0
        if own <= self._size_bytes:
            self[key] = found
            self._held += own
        return found


class PieceEncoder:
    """Exact token ids of texts for a word-level definition of the tokenizers library."""

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_str(definition.decode("utf-8"))
        self.library.no_truncation()
        self.library.no_padding()
        self._tokenize = self.library.model.tokenize
        settings = json.loads(definition)
        self.model, self.added = settings["model"], settings["added_tokens"]
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # How the vocabulary writes control characters and those outside ASCII: one sign per byte.
        self.spelling = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in (*range(32), 127, *range(0xA1, 0x100))}
        # The same by byte of UTF-8, whose first bytes of several stand for themselves.
        self._signs = "".join([*(byte_level.pre_tokenize_str(chr(c))[0][0][-1] for c in range(0xC0)), *map(chr, range(0xC0, 0x100))])
        self._words = Memory(self._word_ids)
        probe = "It's ONE\n two,  3é\t(x) ÀÖØöøÿß 'LL we'Re 42 ~!@#$%^&*()_+ \"a\""
        if self.ids(probe).tolist() != self.library.encode(probe, add_special_tokens=False).ids:
            raise ValueError("this tokenizer does not split texts into separate pieces as expected")

    @classmethod
    def of(cls, definition: bytes) -> PieceEncoder:
        """The process's encoder for a definition, built on first use."""
        if definition not in _loaded:
            _loaded[definition] = cls(definition)
        return _loaded[definition]

    def encode_piece(self, piece: str) -> list[int]:
        return [t.id for t in self._tokenize(charmap_decode(piece.encode(), None, self._signs)[0])]

    def _word_ids(self, word: bytes) -> bytes:
        """Ids of a word in UTF-8; a plain one is put together from its pieces, which are remembered as words too."""
        text = word.decode()
        if not is_plain(text):
            return array("I", self.encode_word(text)).tobytes()
        lower = text.lower()
        if lower != text:
            return self._words[lower.encode()]
        if not text.isalpha():
            pieces = PIECES.findall(text)
            if len(pieces) != 1:
                return b"".join([self._words[piece.encode()] for piece in pieces])
        return array("I", [t.id for t in self._tokenize(charmap_decode(word, None, self._signs)[0])]).tobytes()

    def encode_word(self, word: str) -> list[int]:
        return self.library.encode(word, add_special_tokens=False).ids

    def ids_bytes(self, text: str | None) -> bytes:
        """The text's ids as unsigned 32-bit integers in native order; null counts as empty."""
        # Bytes are split at the very characters that part pieces; for strings there are more.
        return b"".join(map(self._words.__getitem__, (text or "").encode().split()))

    def distinct_words(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Ids of each distinct word of ``texts``, the number of every word in order, and how many words each text has."""
        texts = pc.fill_null(texts, "")
        # One spelling of a word is looked up instead of several.
        texts = pc.if_else(pc.match_substring_regex(texts, rf"<\||{_OTHER.pattern}"), texts, pc.utf8_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return list(map(self._words.__getitem__, distinct)), words.indices.to_numpy(), np.diff(split.offsets.to_numpy())

    def ids(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.ids_bytes(text), dtype=np.uint32)
