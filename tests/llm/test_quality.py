"""Quality classifier: n-grams against plain Python, held-out accuracy, odd tables."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from conftest import prose
from gridstar.llm import quality

LABELLED = "doc_id long, text string, label int, score string"


def grams(texts):
    """Buckets of each text, from slices as the classifier reads them."""
    found = [Counter() for _ in texts]
    for first, data, ends in quality._slices(pa.array(texts)):
        got = quality.Grams(data, ends)
        for text, bucket in zip(got.texts, got.buckets):
            found[first + text][int(bucket)] += 1
    return found


def gram_count(text):
    data = text.encode()
    words = len(data.split())  # bytes split at ASCII white space only
    return words + max(words - 1, 0) + sum(max(len(data) - n + 1, 0) for n in quality.CHARACTERS)


def test_grams_depend_on_their_text_alone(odd_texts):
    texts = [t or "" for t in odd_texts]
    together, alone = grams(texts), [grams([t])[0] for t in texts]
    assert together == alone
    assert [c.total() for c in together] == [gram_count(t) for t in texts]
    # Every word that repeats its forerunner makes the same pair.
    assert (grams(["aa aa"])[0] & grams(["bcd bcd"])[0]).total() == 1


def made_up(seed):
    """A made-up text, every third one spoilt: shouted, with marks after each word, or one word over and over."""
    text = prose(seed, 20 + seed % 50)
    spoilt = [text.upper(), text.replace(" ", "### "), " ".join([text.split()[0]] * 60)]
    return (spoilt[seed // 3 % 3], 0) if seed % 3 == 0 else (text, 1)


def test_held_out_accuracy(spark):
    rows = [(i, *made_up(i), "x") for i in range(900)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, LABELLED).repartition(4)
    model = quality.fit(docs, docs.where("doc_id % 4 != 2"))
    got = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    held = [(got[i], label) for i, _, label, _ in rows if i % 4 == 2]
    assert np.mean([(s >= quality.GOOD_FROM) == label for s, label in held]) > 0.97


def test_odd_tables(spark, odd_docs, no_docs):
    nothing = spark.createDataFrame([], LABELLED)
    for labelled in (nothing, spark.createDataFrame([(1, "a b", 1, ""), (2, None, None, ""), (None, "x", 0, "")], LABELLED)):
        model = quality.fit(labelled, labelled)
        assert quality.score(no_docs, model).count() == 0
        scores = [r.score for r in quality.score(odd_docs, model).collect()]
        assert len(scores) == odd_docs.count()
        assert all(0 <= s <= 1 for s in scores)
    assert {r.score for r in quality.score(odd_docs, quality.fit(odd_docs, nothing)).collect()} == {0.5}


@pytest.mark.parametrize("limit", [50, 10_000])
def test_sample_is_bounded(spark, limit):
    rows = [(i, *made_up(i), "x") for i in range(600)]
    docs = spark.createDataFrame(rows, LABELLED)
    model = quality.fit(docs, docs, max_texts=limit)
    assert np.isfinite(model.pull).all()
