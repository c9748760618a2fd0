"""Token counts, the token archive and SentencePiece encoding against the tokenizer libraries."""

import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridstar.llm import piece_transducer, token_counts
from gridstar.llm.word_tokens import Memory, PieceEncoder, share_file, vocabulary_path

WORDS, PIECES = "word_bpe_49k.json", "piece_bpe_32k.model"


def read(name: str) -> bytes:
    with open(vocabulary_path(name), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library():
    return PieceEncoder.of(read(WORDS)).library


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([*"abe th'sréß,.!\n\t 019ǅ日か각가ᄂ\u3000\u0301\u0323\u3099\u1161\u11a8ำ<|", "<|endoftext|>", "'re"]),
                max_size=40).map("".join))
def test_prefix_counts_equal_the_library_at_every_cut(text):
    counter = token_counts.PrefixCounter.of(read(WORDS))
    expected = [len(ids(counter._encoder.library, text[:k])) for k in range(1, len(text) + 1)]
    assert counter.counts(text).tolist() == expected
    for budget in (0, 1, 5):
        fits = [k for k, n in enumerate(expected, 1) if n <= budget]
        assert counter.total_and_fit(text, budget) == (expected[-1] if text else 0, fits[-1] if fits else 0)


@pytest.mark.parametrize("form", ["NFC", "NFD"])
def test_long_texts_without_spaces(library, form):
    rng = np.random.default_rng(3)
    signs = np.where(rng.random(20_000) < 0.5, rng.integers(0x3042, 0x3090, 20_000), rng.integers(0x4E00, 0x5E00, 20_000))
    text = unicodedata.normalize(form, "".join(map(chr, signs)))
    counts = token_counts.PrefixCounter.of(read(WORDS)).counts(text)
    assert len(counts) == len(text)
    for k in (1, 17, 999, 5_000, 12_345, len(text)):
        assert counts[k - 1] == len(ids(library, text[:k]))


def test_memory_is_bounded_by_size():
    memory = Memory(lambda key: key * 2, size_bytes=10_000)
    for i in range(100):
        assert memory[f"{i:400}"] == f"{i:400}" * 2 and len(memory) <= 10
    assert memory["x" * 20_000] == "x" * 40_000 and "x" * 20_000 not in memory


def test_document_counts(spark, library, odd_docs, no_docs):
    definition = share_file(spark, vocabulary_path(WORDS))
    got = token_counts.count_tokens(odd_docs, definition, limit=50, with_prefixes=True).collect()
    texts = {(r.doc_id, r.text) for r in odd_docs.collect()}
    assert len(got) == odd_docs.count()
    expected = {i: (len((t or "").encode()), len(ids(library, t))) for i, t in texts}
    for r in got:
        assert (r.n_bytes, r.n_tokens) == expected[r.doc_id] and r.over_limit == (r.n_tokens > 50)
    assert token_counts.count_tokens(no_docs, definition).count() == 0


def test_control_characters_count_as_in_the_library(library):
    counter = token_counts.PrefixCounter.of(read(WORDS))
    for text in map("a{0}b {0}{0}x".format, map(chr, (*range(32), 127))):
        assert counter.counts(text).tolist() == [len(ids(library, text[:k])) for k in range(1, len(text) + 1)]


def test_the_documents_job_stores_every_prefix(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    lengths = {r.doc_id: len(r.text or "") for r in odd_docs.collect()}
    for r in token_counts.document_token_counts(spark, str(tmp_path)).collect():
        counts = np.frombuffer(r.prefix_tokens, dtype="<u4")
        assert len(counts) == lengths[r.doc_id] and r.n_tokens == (counts[-1] if len(counts) else 0)


def test_known_words_are_not_split_again(library, monkeypatch):
    encoder, text = PieceEncoder(read(WORDS)), "Well, it's 42 \x1c(été)\x0b twice: it's\x0cwell,"
    assert encoder.ids(text).tolist() == ids(library, text)
    monkeypatch.setattr("gridstar.llm.word_tokens.PIECES", None)
    assert encoder.ids(text).tolist() == ids(library, text)


def test_each_distinct_word_is_given_once_for_many_texts(library):
    texts = [None, "", " One two,\x0btwo,", "日本 one", "ONE two, <|endoftext|>", "été ÉTÉ\x1cx"] * 50
    found, numbers, words = PieceEncoder(read(WORDS)).distinct_words(pa.array(texts))
    assert len(found) == 8  # "ONE" stays as it is beside a special token
    ends = np.cumsum(words)
    for text, start, end in zip(texts, ends - words, ends):
        assert np.frombuffer(b"".join(found[i] for i in numbers[start:end]), np.uint32).tolist() == ids(library, text)


@settings(max_examples=80, deadline=None)
@given(st.text(alphabet="abe th'sréß,.!\n\t  019ǅ日́<|▁", max_size=60))
def test_pieces_equal_the_library(text):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(PIECES))
    transducer = piece_transducer.PieceTransducer.of(read(PIECES))
    assert transducer.encode(text).tolist() == library.encode(text)
    assert transducer.decode(transducer.encode(text)) == text.replace("▁", " ")


def test_encoded_documents_decode(spark, odd_docs, no_docs):
    definition = share_file(spark, vocabulary_path(PIECES))
    encoded = piece_transducer.encode_documents(odd_docs, definition)
    texts = {r.doc_id: (r.text or "").replace("▁", " ") for r in odd_docs.collect()}
    back = piece_transducer.decode_documents(encoded, definition).collect()
    assert len(back) == odd_docs.count() and all(r.text == texts[r.doc_id] for r in back)
    assert piece_transducer.encode_documents(no_docs, definition).count() == 0
