"""Turn raw documents into training pieces, stage by stage.

Each stage is a function of ``(spark, docs, folder)``.  Its result is written as
Parquet and read again as the next stage's documents, so a stage that fails can
be run again from its input.  All stages but the last keep the documents' columns.

Run it with ``spark-submit corpus_pipeline.py <folder>`` or call ``run``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.llm import language, mixing, near_text, piece_transducer, secret_scan
from gridstar.llm.word_tokens import share_file, vocabulary_path
from gridstar.operators.sizing import broadcast_if_small
from gridstar.session import build_session, job_dir


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language to the predicted one; texts without any letters go.

    Where no document has a label to learn from, languages stay as they are.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    found = language.predict(docs, model, [whole]).where(F.col("lang_pred") != language.UNKNOWN)
    return found.select(F.col("doc").withField("lang", F.col("lang_pred")).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one of rows that repeat id and text.

    Different texts under one id are told apart, so one of them can go while the others stay.
    """
    repeated = broadcast_if_small(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"))
                                  .where("n > 1").select(F.col("doc_id").alias("again")))
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    # A number beyond all ids names one text of a repeated id.
    own_number = F.xxhash64("doc.doc_id", "doc.text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    rows = (docs.select(whole).join(repeated, F.col("doc.doc_id") == F.col("again"), "left")
            .select(F.when(F.col("again").isNull(), F.col("doc.doc_id").cast("long")).otherwise(own_number).alias("row"),
                    F.col("again").isNotNull().alias("shared"), "doc"))
    found = near_text.near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    left = rows.join(broadcast_if_small(found.where("not kept").select(F.col("doc_id").alias("row")).distinct()), "row", "left_anti")
    return left.where("not shared").unionByName(left.where("shared").dropDuplicates(["row"])).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets within the texts by a mark; all documents stay."""
    clean = secret_scan.redact(secret_scan.scan(docs, secret_scan.fit(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target shares."""
    return mixing.mix(docs).where("sampled").select("doc.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document that is left."""
    definition = share_file(spark, vocabulary_path("piece_bpe_32k.model"))
    # Executors still hold what earlier stages left, so this one remembers less.
    return piece_transducer.encode_documents(docs, definition, remembered=250_000)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each written under a folder of this run."""
    base = job_dir(spark, "corpus_pipeline", fresh=True)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{base}/stage_{number}")
        docs = spark.read.parquet(f"{base}/stage_{number}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).show()
