"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The transducer reads a normalised text and writes piece ids.  Its arcs are the
vocabulary's pieces, and single bytes for characters that no piece covers; a
state remembers the last piece, and an arc is only open when the merge rules
let its piece follow that one.  Pieces cost one, bytes more, and the path of
least cost (sums along a path, minimum over paths) is the encoding.

Null and empty texts have no pieces.  Decoding gives every text back exactly,
but for U+2581, the sign that stands for a blank: it comes back as a blank.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.llm.merge_rules import MergeRules
from gridstar.llm.word_tokens import CACHE_SIZE, Memory, share_file, vocabulary_path

BLANK = "▁"
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_BYTE_COST = 4  # a character outside the vocabulary costs this much per byte

# Ways to cut a text, finest first: between letters and signs, before blanks, not at all.
_SIGNS = r"\x00-\x09\x0B-@\[-`{-\xA9\xAB-\xB4\xB6-\xB9\xBB-\xBF×÷\u2000-\u2580\u2582-\u2BFF"
_CUTS = (re.compile(rf"{BLANK}*(?:[{_SIGNS}]+|[^{_SIGNS}{BLANK}\n]+)|{BLANK}+|\n"),
         re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n"), re.compile(r"(?s).+"))

_SLICE_ROWS = 500
_loaded: dict[tuple[bytes, int], PieceTransducer] = {}


class PieceTransducer:
    """Encoder and decoder of one SentencePiece byte-pair model file.

    It remembers the pieces of up to ``remembered`` parts of texts; fewer save memory and take longer.
    """

    def __init__(self, definition: bytes, remembered: int = CACHE_SIZE):
        from sentencepiece import sentencepiece_model_pb2 as format_of

        model = format_of.ModelProto.FromString(definition)
        if model.trainer_spec.model_type != format_of.TrainerSpec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback are compiled")
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave characters as they are are compiled")
        self._prefix = BLANK if model.normalizer_spec.add_dummy_prefix else ""
        self._ids, scores, self._bytes, self._spelling = {}, {}, [0] * 256, []
        for i, piece in enumerate(model.pieces):
            self._spelling.append(b"")
            if piece.type in (_NORMAL, _USER_DEFINED):
                self._ids[piece.piece], scores[piece.piece] = i, -piece.score
                self._spelling[i] = piece.piece.encode("utf-8")
            elif piece.type == _BYTE:
                value = int(piece.piece[3:5], 16)
                self._bytes[value] = i
                self._spelling[i] = bytes([value])
        self._rules = MergeRules(lambda a, b: scores.get(a + b), remembered)
        self._beginnings = {piece[:n] for piece in self._ids for n in range(1, len(piece) + 1)}
        self._whole = Memory(lambda piece: self._rules.merge(piece) == [piece])
        self._parts = Memory(lambda part: array("i", self.shortest_path(part)).tobytes(), remembered)
        # Where no piece reaches across, the text can be cut and its parts be encoded alone.
        self._cut = next(c for c in _CUTS if all(c.findall(piece) == [piece] for piece in self._ids))

    @classmethod
    def of(cls, definition: bytes, remembered: int = CACHE_SIZE) -> PieceTransducer:
        """The process's transducer for a model file, compiled on first use."""
        key = definition, remembered
        if key not in _loaded:
            _loaded[key] = cls(definition, remembered)
        return _loaded[key]

    def _arcs(self, text: str, start: int) -> Iterator[tuple[int, str | None, int]]:
        """Arcs that read the text from ``start``: their end, their piece (None for bytes) and cost."""
        for end in range(start + 1, len(text) + 1):
            piece = text[start:end]
            if piece not in self._beginnings:
                break
            if piece in self._ids:
                yield end, piece, 1
        if text[start] not in self._ids:
            yield start + 1, None, _BYTE_COST * len(text[start].encode("utf-8", "replace"))

    def shortest_path(self, text: str) -> list[int]:
        """Ids along the cheapest path that reads the whole text."""
        best: list[tuple[int, int, str | None] | None] = [None] * (len(text) + 1)
        best[0] = (0, -1, None)  # cost so far, where the last arc began, its piece
        for start in range(len(text)):
            if best[start] is None:
                continue
            cost, _, last = best[start]
            for end, piece, weight in self._arcs(text, start):
                if best[end] is not None and best[end][0] <= cost + weight:
                    continue
                if piece is None or (self._whole[piece] if last is None else self._rules.compatible(last, piece)):
                    best[end] = (cost + weight, start, piece)
        ids, at = [], len(text)
        while at > 0:
            _, start, piece = best[at]
            ids += [self._ids[piece]] if piece else [self._bytes[b] for b in reversed(text[start:at].encode("utf-8"))]
            at = start
        return ids[::-1]

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, dtype=np.int32)
        parts = self._cut.findall(self._prefix + text.replace(" ", BLANK))
        return np.frombuffer(b"".join(map(self._parts.__getitem__, parts)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that form no character come back as U+FFFD."""
        text = b"".join(map(self._spelling.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(self._prefix).replace(BLANK, " ")


def encode_documents(docs: DataFrame, definition, remembered: int = CACHE_SIZE) -> DataFrame:
    """``(doc_id, n_pieces, piece_ids, restored)``; ``restored`` tells whether decoding gave the text back.

    ``definition`` is a broadcast of the model file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = PieceTransducer.of(definition.value, remembered)
        for batch in batches:
            for first in range(0, batch.num_rows, _SLICE_ROWS):
                part = batch.slice(first, _SLICE_ROWS)
                texts = [t or "" for t in part.column(1).to_pylist()]
                found = [transducer.encode(t) for t in texts]
                sizes = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                                 pa.array(np.concatenate(found) if found else [], pa.int32()))
                restored = [transducer.decode(ids) == t for ids, t in zip(found, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), lists, pa.array(restored, pa.bool_())],
                    names=["doc_id", "n_pieces", "piece_ids", "restored"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        run, "doc_id long, n_pieces long, piece_ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, definition) -> DataFrame:
    """``(doc_id, text)`` from the piece ids of ``encoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = PieceTransducer.of(definition.value)
        for batch in batches:
            texts = [None if ids.as_py() is None else transducer.decode(ids.values.to_numpy()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(run, "doc_id long, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document of ``folder`` for the 32,000-piece vocabulary, checked by decoding."""
    definition = share_file(spark, vocabulary_path("piece_bpe_32k.model"))
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), definition)
