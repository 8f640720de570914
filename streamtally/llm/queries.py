"""The training-data operators applied to whole tables: functions of (spark, base)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import quality, whitening
from streamtally.llm.common import read
from streamtally.llm.html_text import extract_text
from streamtally.llm.lattice import near_vectors
from streamtally.llm.line_dedup import remove_repeated_chunks
from streamtally.llm.mixing import mix
from streamtally.llm.packing import pack
from streamtally.llm.phrases import collocations
from streamtally.llm.secret_spans import default_tagger, find_secrets
from streamtally.llm.simhash import near_duplicates
from streamtally.llm.token_counts import count_tokens
from streamtally.llm.topk import top_k
from streamtally.llm.warc import read_archive, write_archive

#: Tokens that fit into the context of the models the corpus is for.
CONTEXT_TOKENS = 1024
#: Score from which a document counts as good.
GOOD_SCORE = 0.3
#: Share of the corpus' words that each language should have.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.18, "es": 0.12}
#: Tokens of a training sequence.
SEQUENCE_TOKENS = 2048
#: Components of whitened embeddings.
WHITE_COMPONENTS = 16


def tokenizer_path(name: str) -> str:
    """The tokenizer ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the multi-line passages that earlier documents hold."""
    return remove_repeated_chunks(spark, read(spark, base, "documents"))


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    return near_duplicates(spark, read(spark, base, "documents")).withColumnRenamed("id", "doc_id")


def embedding_search(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors closest to every fiftieth one by inner product, on components scaled to whole numbers."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    weights = F.when(finite, F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double"))))
    items = read(spark, base, "embeddings").select(F.col("vec_id").alias("id"), weights.alias("weights"))
    return top_k(items, items.where("id % 50 = 0"), 5)


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context."""
    counts = count_tokens(spark, read(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of each document, learned from the labels outside the held-out fifth."""
    docs, labels = read(spark, base, "documents"), read(spark, base, "labels")
    model = quality.fit(docs, labels.where(~held_out()))
    scored = quality.score(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def page_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of each web page."""
    return extract_text(read(spark, base, "pages"), carry=("url",)).withColumnRenamed("id", "page_id")


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """The records of an archive of all pages, as read back from its bundles."""
    return read_archive(write_archive(spark, read(spark, base, "pages")), with_payload=False).drop("payload")


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of the embeddings at cosine 0.9 or more."""
    return near_vectors(spark, read(spark, base, "embeddings")).withColumnRenamed("id", "vec_id")


def embedding_whitening(spark: SparkSession, base: str) -> DataFrame:
    """The sixteen strongest whitened components of each embedding, rounded to whole steps.

    The components are those of the different vectors, so copies don't weigh more. ``deviation`` is the squared
    distance from the mean times the squared number of vectors, null where that passes 64 bits.
    """
    steps = F.transform("embedding", lambda c: F.floor(F.lit(64.0) * c.cast("double")) + 1_000_000)
    items = read(spark, base, "embeddings").where(whitening.finite("embedding")).select("vec_id", steps.alias("steps"))
    model = whitening.fit(spark, items.select("steps").distinct(), "steps", WHITE_COMPONENTS)
    sums, shares = (F.lit(x.tolist()).cast(kind) for x, kind in ((model.sums, "array<long>"), (model.variances / (model.total_variance or 1.0), "array<double>")))
    away = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.rows), x), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    white = whitening.whiten(items, model, "vec_id", "steps").withColumn("deviation", deviation)
    return white.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def language_mix(spark: SparkSession, base: str) -> DataFrame:
    """How often to show each document so that languages have their target shares; none is left out."""
    docs = read(spark, base, "documents")
    mixed = mix(spark, docs.select("doc_id", "text"), docs.select("text", F.col("lang").alias("domain")), LANGUAGE_SHARES, least_rate=1.0)
    return mixed.select("row.doc_id", F.col("tokens").alias("n_words"), *(F.col("p")[k].alias(f"p_{d}") for k, d in enumerate(LANGUAGE_SHARES)),
                        "rate", "copies")


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The two thousand strongest phrases of each language of the documents."""
    return collocations(spark, read(spark, base, "documents"))


def secret_scan(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in each document: how many of each known form, a digest of their places, and the places of all secrets."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = listed(F.filter("spans", lambda s: s["kind"] != "tagged"))
    return find_secrets(read(spark, base, "documents"), default_tagger()).select(
        F.col("id").alias("doc_id"), of("assign"), of("access"), of("hex"), F.sha2(known.cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def pack_documents(spark: SparkSession, docs: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Places of whole documents in training sequences that mix sources and never repeat a text.

    Copies are the documents of one component in ``groups`` (id, component_id), which has every id. Without ``groups``, and
    among documents without an id, they are the texts that differ in case and white space only.
    """
    copy = F.xxhash64(F.lower(F.regexp_replace("text", r"\s+", " ")))
    by_text = F.char_length("text") > 0 if groups is None else F.col("doc_id").isNull() & (F.char_length("text") > 0)
    lean = docs.select("doc_id", "text", "source", F.when(by_text, copy).alias("copy_of"))
    counts = count_tokens(spark, lean, tokenizer_path("byte_bpe_50k.tiktoken"), carry=("source", "copy_of"))
    if groups is not None:
        of = groups.groupBy(F.col("id").alias("group_id")).agg(F.min("component_id").alias("component"))
        counts = counts.join(of, F.col("id") == F.col("group_id"), "left").withColumn("copy_of", F.coalesce("component", "copy_of"))
    packed = pack(spark, counts, SEQUENCE_TOKENS, "id", source=F.col("source"), cluster=F.col("copy_of"))
    return packed.withColumnRenamed("id", "doc_id")


def sequence_packing(spark: SparkSession, base: str) -> DataFrame:
    """Training sequences of all documents, near copies in different ones."""
    docs = read(spark, base, "documents")
    return pack_documents(spark, docs, near_duplicates(spark, docs))
