"""Personal data in texts, and terms that give it away, found with SQL functions only.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Each distinct one is a protected entity.  Words of the documents that
name an entity are then weighed over the whole corpus: a word that hardly occurs
without one certain entity discloses it, and its occurrences are marked too.

How much a word discloses is the share of the word's documents that name the
entity, wherever both stand.  A pair only counts when its documents vary: their
effective number, the inverse of the probability that two of them share the least
hash of their word triples, must reach a minimum.  Thousands of near copies of one
text thus count as about one.

Null and empty texts have no spans.  Every row gets a result of its own, whatever
its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.operators.sizing import broadcast_if_small
from gridstar.session import materialize

# A word discloses an entity when at least this share of its documents name the entity,
MIN_DISCLOSURE = 0.9
# in at least so many documents that differ.
MIN_DOCUMENTS = 3.0

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

# A match can only begin where its first run does, or where the last match ended.
_EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

_LETTERS = r"[^\p{L}]+"
_NO_SPANS = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"


def _spans(text: Column, pattern: str | Column, kind: str, order: int) -> Column:
    """Start, end and value of each match, counted in characters."""
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    pairs = F.arrays_zip(F.split(text, regex, -1).alias("gap"), F.regexp_extract_all(text, regex, 0).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_NO_SPANS).alias("found"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["hit"].alias("value"))
        return F.when(pair["hit"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found")))

    return F.aggregate(pairs, start, step, lambda done: done["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def entity_spans(text: Column) -> Column:
    """All personal data that the fixed patterns find, by start and then kind."""
    none = F.array().cast(_NO_SPANS)

    def found(hint: Column, pattern: str, kind: str, valid) -> Column:
        return F.when(hint, F.filter(_spans(text, pattern, kind, KINDS.index(kind)), lambda s: valid(s["value"]))) \
            .otherwise(none)

    return F.array_sort(F.concat(
        found(F.contains(text, F.lit("@")), _EMAIL, "email", lambda v: F.lit(True)),
        found(text.rlike(r"[0-9]\.[0-9]++\.[0-9]"), _IP, "ip",
              lambda v: F.forall(F.split(v, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike(
                  "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))),
        found(text.rlike(_CARD), _CARD, "card", lambda v: F.call_function("luhn_check", _digits(v))),
        found(F.contains(text, F.lit("+")), _PHONE, "phone", lambda v: F.length(_digits(v)).between(9, 15))))


def _words(text: Column) -> Column:
    """The text's words in order, in lower case; single letters and pairs are left out."""
    return F.filter(F.split(F.lower(text), _LETTERS), lambda w: F.length(w) > 2)


def _likeness(words: Column) -> Column:
    """Least hash of a document's word triples: equal in near copies, hardly ever in others."""
    return F.array_min(F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))),
                                   lambda i: F.xxhash64(F.slice(words, i, 3))))


def disclosing_terms(marked: DataFrame, min_disclosure: float = MIN_DISCLOSURE,
                     min_documents: float = MIN_DOCUMENTS) -> DataFrame:
    """Words that give away an entity: ``(term, entity, disclosure, documents)``.

    ``marked(text, entities)`` is the corpus with each text's entities.  Documents are counted per
    word before anything is joined, so both sides of that join hold a word once for each entity.
    """
    # Words within an entity are part of it, not terms beside it.
    beside = F.aggregate("entities", F.col("text"), lambda text, s: F.replace(text, s["value"], F.lit(" ")))
    seen = materialize(marked.where("size(entities) > 0").select(
        F.array_distinct(F.transform("entities", lambda s: F.xxhash64(s["value"]))).alias("entities"),
        _words(beside).alias("words")).select("entities", _likeness(F.col("words")).alias("likeness"),
                                              F.array_distinct("words").alias("terms")))
    # Only an entity whose documents differ enough can have a term whose documents do.
    recurring = materialize(seen.select(F.explode("entities").alias("entity"), "likeness").distinct()
                            .groupBy("entity").count().where(F.col("count") >= min_documents).select("entity"))
    together = (seen.select(F.explode("entities").alias("entity"), "likeness", "terms")
                .join(broadcast_if_small(recurring), "entity").select("entity", "likeness", F.explode("terms").alias("term")))
    pairs = materialize(together.groupBy("term", "entity", "likeness").agg(F.count("*").alias("n"))
                        .groupBy("term", "entity").agg(F.sum("n").alias("both"), F.sum(F.col("n") * F.col("n")).alias("squares"))
                        .withColumn("documents", F.col("both") * F.col("both") / F.col("squares"))
                        .where(F.col("documents") >= min_documents))
    if pairs.isEmpty():
        anywhere = pairs.select("term", F.lit(1).alias("all"))
    else:
        most = pairs.agg(F.max("both")).first()[0] / min_disclosure
        anywhere = (marked.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
                    .groupBy("term").agg(F.count("*").alias("all")).where(F.col("all") <= most))
    return (pairs.join(anywhere, "term").withColumn("disclosure", F.col("both") / F.col("all"))
            .where(F.col("disclosure") >= min_disclosure).select("term", "entity", "disclosure", "documents"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, entities, terms)``: spans of personal data and of words that disclose it."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    marked = docs.withColumn("entities", entity_spans(F.col("text")))
    terms = materialize(disclosing_terms(marked).select("term").distinct())
    # Texts go by two hashes, so that rows without an id, or with a repeated one, get their own terms.
    name = F.struct(F.xxhash64("text").alias("a"), F.xxhash64("text", F.lit(1)).alias("b"))
    by_text = materialize(docs.select(name.alias("name"), F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
                          .join(broadcast_if_small(terms), "term")
                          .groupBy("name").agg(F.array_sort(F.collect_set("term")).alias("own")))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("own", "|"), F.lit(r")(?!\p{L})"))
    apart = F.filter(_spans(F.col("text"), pattern, TERM, len(KINDS)), lambda t: ~F.exists(
        "entities", lambda e: (t["start"] < e["end"]) & (e["start"] < t["end"])))
    return (marked.withColumn("name", name).join(broadcast_if_small(by_text, 200_000), "name", "left")
            .select("doc_id", "text", "entities",
                    F.when(F.col("own").isNull(), F.array().cast(_NO_SPANS)).otherwise(apart).alias("terms")))


def sanitise(found: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with each entity generalised to its kind and each disclosing term removed.

    Of spans that overlap, the first one's kind stands for all of them.
    """
    spans = F.array_sort(F.concat("entities", "terms"))

    def step(done: Column, span: Column) -> Column:
        mark = F.when(span["kind"] == TERM, F.lit("")).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        gap = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], gap, mark)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, step,
                        lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return found.select("doc_id", clean.alias("text"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document of ``folder``: counts by kind, a digest of the pattern spans, all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        *(_count("entities", kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_written(F.col("entities")), 256).alias("base_sha256"),
        _written(F.array_sort(F.concat("entities", "terms"))).alias("spans"))
