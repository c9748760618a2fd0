"""Mix sources, languages and topics to target shares by iterative proportional fitting.

Documents fall into cells of equal source, language and topic.  The cells' token
weights are scaled to the target share of each source, then of each language,
then of each topic, over and over until they settle.  A cell can't give more tokens
than it has: one that reaches this limit is held there, and the others of its source,
language or topic make up for it.  Each document is then sampled with its cell's
weight per token as probability, so the expected shares are those that were fitted.

A source, language or topic without enough tokens for its target is taken whole,
and what it lacks goes to the others in proportion.  ``plan_shares`` tells for each
one its target and the share that it gets.

Null sources and languages count as empty ones.  Null, empty and blank texts have
no tokens and are never sampled.  Rows that repeat an id and text share their fate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridstar.llm.shingles import word_hashes
from gridstar.operators.sizing import broadcast_if_small
from gridstar.session import materialize

# Topics are clusters of the word profiles of all documents, settled after at most this many passes.
TOPICS = 8
TOPIC_PASSES = 20
_FEATURES = 128
# Length of profiles and centres, in whole numbers: their products stay below 2 ** 24, so float32
# adds them without rounding, and topics don't depend on how the documents are partitioned.
_UNIT = 4_000
_SLICE_BYTES = 2 << 20

# Targets of the documents job: shares are flattened by this power, and half the tokens are kept.
FLATTENING = 0.5
KEPT_TOKENS = 0.5

MARGINS = ("source", "lang", "topic")
MAX_ROUNDS = 60
# Weights have settled when a round moves less than this share of all tokens.
TOLERANCE = 1e-4
# Rounds that are computed in one go, before weights are stored and looked at.
ROUNDS_AT_ONCE = 5


def _profiles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Number of words, and word profile of length ``_UNIT`` over hashed features, for slices of a string column."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        words, row = word_hashes(data[offsets[first]:offsets[last]], offsets[first + 1:last + 1] - offsets[first])
        n = last - first
        feature = (words >> np.uint64(57)).astype(np.int64)
        counts = np.bincount(row * _FEATURES + feature, minlength=n * _FEATURES).reshape(n, _FEATURES)
        tokens = counts.sum(1)
        roots = np.sqrt(counts / np.maximum(tokens, 1)[:, None])
        yield tokens, np.rint(roots * _UNIT).astype(np.float32)
        first = last


def _totals(profiles: DataFrame, summarise: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Sum over all profiles of a small matrix of whole numbers that ``summarise`` gives for some of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            for held in batch.column(0):
                total += summarise(np.frombuffer(held.as_buffer(), dtype=np.int16).reshape(-1, _FEATURES)).astype(np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total.ravel()[at], pa.int64())], ["at", "total"])

    sums = profiles.mapInArrow(run, "at long, total long").groupBy("at").agg(F.sum("total")).collect()
    found = np.zeros(shape, dtype=np.int64)
    for at, total in sums:
        found.flat[at] = total
    return found


def _centres(sums: np.ndarray) -> np.ndarray:
    return np.rint(sums * (_UNIT / np.linalg.norm(sums, axis=1, keepdims=True))).astype(np.float32)


def fit_topics(docs: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Centres of word-profile clusters, fitted on every document that has words.

    Clusters start on different sides of the mean along the directions in which profiles vary
    most.  Each pass then moves every centre to the mean of the profiles nearest to it.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, profile in _profiles(batch.column(0)):
                held = profile[tokens > 0].astype(np.int16)
                yield pa.RecordBatch.from_arrays([pa.array([held.tobytes()], pa.binary())], ["profiles"])

    def products(held: np.ndarray) -> np.ndarray:
        points = np.column_stack([np.ones(len(held)), held])
        return points.T @ points

    profiles = materialize(docs.select("text").mapInArrow(pack, "profiles binary"))
    moments = _totals(profiles, products, (_FEATURES + 1, _FEATURES + 1)).astype(np.float64)
    n = moments[0, 0]
    if not n:
        return np.zeros((1, _FEATURES), dtype=np.float32)
    mean = moments[0, 1:] / n
    spread, axes = np.linalg.eigh(moments[1:, 1:] / n - np.outer(mean, mean))
    sides = np.array(list(product((1, -1), repeat=max(1, (topics - 1).bit_length())))[:topics])
    steps = np.sqrt(np.maximum(spread, 0))[::-1][:sides.shape[1]]
    centres = _centres(mean + (sides * steps) @ axes[:, ::-1][:, :sides.shape[1]].T)
    for _ in range(TOPIC_PASSES):
        def nearest_sums(held: np.ndarray, centres: np.ndarray = centres) -> np.ndarray:
            nearest = (held.astype(np.float32) @ centres.T).argmax(1)
            return (nearest == np.arange(len(centres))[:, None]).astype(np.float64) @ held

        sums = _totals(profiles, nearest_sums, centres.shape)
        used = sums.any(1)
        moved = centres.copy()
        moved[used] = _centres(sums[used])
        if (moved == centres).all():
            break
        centres = moved
    return centres


def describe(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """Each row as ``doc`` beside its source, language, topic and number of tokens."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    rows = docs.select(F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
                       whole.alias("doc"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(t, (p @ centres.T).argmax(1)) for t, p in _profiles(batch.column(2).field("text"))]
            if parts:
                tokens, topic = (np.concatenate(c) for c in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(topic, pa.int32()), pa.array(tokens, pa.int64())],
                    names=["source", "lang", "doc", "topic", "tokens"])

    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(run, f"source string, lang string, doc {kind}, topic int, tokens long")


def flattened(cells: DataFrame, margin: str, power: float = FLATTENING) -> DataFrame:
    """Target shares ``(<margin>, share)`` in proportion to a power of the observed ones."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
    total = sums.agg(F.sum("share")).first()[0] or 1.0
    return sums.select(margin, (F.col("share") / total).alias("share"))


def flattened_within(cells: DataFrame, margin: str, outer: str, shares: DataFrame, power: float = FLATTENING,
                     wanted_tokens: float | None = None) -> DataFrame:
    """Target shares flattened within each value of ``outer``, whose own target ``shares`` they thus agree with.

    Topics follow from words and so from languages: flattened on their own, they would ask for
    another share of each language than its target.  With ``wanted_tokens``, none asks for more than it has.
    """
    most = F.sum("tokens") / wanted_tokens if wanted_tokens else F.lit(float("inf"))
    parts = cells.groupBy(outer, margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("weight"), most.alias("most"))
    fitted = fit_margin(parts.join(shares.withColumnRenamed("share", f"{outer}_share"), outer), outer, (outer, margin))
    return fitted.groupBy(margin).agg(F.sum("weight").alias("share"))


def attainable(shares: DataFrame, margin: str, cells: DataFrame, wanted_tokens: float) -> DataFrame:
    """Target shares cut to what each source, language or topic has; the others get the rest in proportion."""
    has = cells.groupBy(margin).agg((F.sum("tokens") / wanted_tokens).alias("most"))
    rated = materialize(shares.join(has, margin))
    low, high = 0.0, rated.agg(F.max(F.col("most") / F.col("share"))).first()[0] or 0.0
    while high - low > 1e-6 * high:  # each pass narrows the factor 64 times
        steps = [low + (high - low) * i / 64 for i in range(65)]
        tried = rated.select("most", "share", F.posexplode(F.lit(steps)).alias("at", "step"))
        enough = tried.groupBy("at").agg(F.sum(F.least("most", F.col("share") * F.col("step"))).alias("sum")).where("sum >= 1")
        at = max(1, enough.agg(F.min("at")).first()[0] or 64)
        low, high = steps[at - 1], steps[at]
    return rated.select(margin, F.least("most", F.col("share") * high).alias("share"))


def fit_margin(cells: DataFrame, margin: str, key: tuple[str, ...] = MARGINS) -> DataFrame:
    """Scale ``weight`` to the column ``<margin>_share``; cells that would exceed ``most`` are held there.

    Cells are taken by how soon they reach their limit.  With the first ones held, the factor for
    the others follows from what is left; the first factor that keeps the next cell within its limit is right.
    """
    by_room = W.partitionBy(margin).orderBy("room", *key)
    held = F.coalesce(F.sum("most").over(by_room.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    free = F.sum("weight").over(by_room.rowsBetween(0, W.unboundedFollowing))
    right = F.first(F.when(F.col("factor") <= F.col("room"), F.col("factor")), ignorenulls=True).over(
        by_room.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    return (cells.withColumn("room", F.col("most") / F.col("weight"))
            .withColumn("factor", (F.col(f"{margin}_share") - held) / free).withColumn("factor", right)
            .withColumn("weight", F.coalesce(F.least("most", F.col("weight") * F.col("factor")), "most"))
            .drop("room", "factor"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], wanted_tokens: float | None = None) -> DataFrame:
    """Scale the ``tokens`` of cells to a ``weight`` whose margins have the target shares.

    With ``wanted_tokens``, the size of a sample, no weight exceeds the share that its cell can fill.
    Cells whose source, language or topic has no target get weight 0.
    """
    most = F.col("tokens") / wanted_tokens if wanted_tokens else F.lit(float("inf"))
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    fitted = cells.withColumns({"weight": F.least(most, F.col("tokens") / total), "most": most})
    for margin, shares in targets.items():
        fitted = fitted.join(broadcast_if_small(shares.withColumnRenamed("share", f"{margin}_share")), margin, "left")
    known = F.lit(True)
    for margin in targets:
        known = known & (F.coalesce(f"{margin}_share", F.lit(0.0)) > 0)
    every = materialize(fitted.withColumn("known", known))
    fitted = every.where("known")
    for _ in range(0, MAX_ROUNDS, ROUNDS_AT_ONCE):
        for _ in range(ROUNDS_AT_ONCE):
            fitted = fitted.withColumn("last", F.col("weight"))
            for margin in targets:
                fitted = fit_margin(fitted, margin)
        fitted = materialize(fitted)
        if (fitted.agg(F.sum(F.abs(F.col("weight") - F.col("last")))).first()[0] or 0.0) < TOLERANCE:
            break
    return fitted.select(*cells.columns, "weight").unionByName(
        every.where("not known").select(*cells.columns, F.lit(0.0).alias("weight")))


def plan_shares(cells: DataFrame, power: float = FLATTENING, kept: float = KEPT_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Sampling ``probability`` of each cell, and a report of the shares that follow from it.

    The report has a row ``(margin, value, target, attainable, expected)`` for every source, language
    and topic: the share it should have, the one its tokens allow, and the one it gets.
    """
    wanted = (cells.agg(F.sum("tokens")).first()[0] or 0) * kept
    targets = {m: materialize(flattened(cells, m, power)) for m in ("source", "lang")}
    targets["topic"] = flattened_within(cells, "topic", "lang", targets["lang"], power)
    if not wanted:
        return (cells.withColumn("probability", F.lit(0.0)),
                cells.sparkSession.createDataFrame([], "margin string, value string, target double, attainable double, expected double"))
    within = {m: materialize(attainable(targets[m], m, cells, wanted)) for m in ("source", "lang")}
    within["topic"] = materialize(flattened_within(cells, "topic", "lang", within["lang"], power, wanted))
    fitted = materialize(rake(cells, within, wanted))
    reports = [fitted.groupBy(m).agg(F.sum("weight").alias("expected")).join(targets[m].withColumnRenamed("share", "target"), m)
               .join(within[m].withColumnRenamed("share", "attainable"), m)
               .select(F.lit(m).alias("margin"), F.col(m).cast("string").alias("value"), "target", "attainable", "expected")
               for m in MARGINS]
    return (fitted.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * wanted / F.col("tokens"))),
            reports[0].unionByName(reports[1]).unionByName(reports[2]))


def _chance(row: Column) -> Column:
    """A number in [0, 1) that depends on a document's id and text alone."""
    return F.pmod(F.xxhash64(row["doc_id"], row["text"]), F.lit(1 << 30)) / (1 << 30)


def mix(docs: DataFrame, power: float = FLATTENING, kept: float = KEPT_TOKENS) -> DataFrame:
    """Rows ``(doc, source, lang, topic, tokens, probability, sampled)`` for every document."""
    centres = fit_topics(docs)
    described = describe(docs, centres)
    cells = materialize(described.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    chances = materialize(plan_shares(cells, power, kept)[0].select(*MARGINS, "probability"))
    return (described.join(broadcast_if_small(chances), list(MARGINS), "left")
            .withColumn("probability", F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0))
            .withColumn("sampled", _chance(F.col("doc")) < F.col("probability")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and choice of every document of ``folder`` for flattened sources, languages and topics."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix(docs).select("doc.doc_id", *MARGINS, "tokens", "probability", "sampled")
