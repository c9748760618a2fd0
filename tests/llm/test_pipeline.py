"""The corpus pipeline, stage by stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from conftest import prose


def test_stages_keep_columns_and_clean_documents(spark, odd_docs, no_docs, tmp_path):
    for name, start in (("odd", odd_docs), ("none", no_docs)):
        docs = start
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
            path = str(tmp_path / f"{name}_{number}")
            stage(spark, docs, "").write.parquet(path)
            before, docs = docs, spark.read.parquet(path)
            if number < len(corpus_pipeline.STAGES):
                assert docs.columns == start.columns
            if number == 2 and name == "odd":
                texts = [r.text for r in docs.collect()]
                assert len(texts) == len(set(texts)) + 1  # the row without an id stands alone
            if number == 3:
                assert docs.count() == before.count()
        assert docs.columns == ["doc_id", "n_pieces", "piece_ids", "restored"]


def test_documents_without_language_labels_stay(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns
    with_letters = [r for r in docs.collect() if any(map(str.isalpha, r.text or ""))]
    assert with_letters and sorted(map(str, kept.collect())) == sorted(map(str, with_letters))


def test_texts_under_one_id_are_judged_apart(spark, odd_docs):
    base = prose(11, 90)
    texts = [(1, base), (2, base + " tail"), (2, prose(12, 90)), (2, prose(12, 90)), (3, prose(13, 90)), (3, None), (3, None),
             (None, prose(14, 90))]
    docs = spark.createDataFrame([(i, t, "en", "web", 1, "a", "b", 2) for i, t in texts], odd_docs.schema)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([texts[0], texts[2], texts[4], texts[5], texts[7]], key=str)
