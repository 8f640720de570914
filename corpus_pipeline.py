"""Turns raw documents into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, sf_dir) that returns a DataFrame. ``run`` writes what a stage
returns to the shared work folder and hands it, as read again, to the next one. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import quality
from streamtally.llm.common import read
from streamtally.llm.line_dedup import remove_repeated_chunks
from streamtally.llm.mixing import mix
from streamtally.llm.queries import GOOD_SCORE, LANGUAGE_SHARES, held_out, pack_documents
from streamtally.llm.simhash import keep_first_of_each, near_duplicates
from streamtally.session import work_path

#: Share of its neighbouring lines from which on a document counts as a copy of the earlier one that holds them.
COPY_SHARE = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality, as learned from the ``labels`` table."""
    return quality.keep_good(docs, quality.fit(docs, read(spark, sf_dir, "labels").where(~held_out())), GOOD_SCORE)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut multi-line passages that an earlier document holds; documents stay, with what is left of them.

    The next stage drops near copies, so no passage is cut on account of a document that is mostly a copy.
    """
    shorter = remove_repeated_chunks(spark, docs, copy_share=COPY_SHARE).select(*docs.columns)
    return shorter.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near copies.

    Cutting passages leaves of a near copy only the lines that differ, which resemble nothing. So documents
    are compared by their whole texts first, and then by what is left of them.
    """
    whole = read(spark, sf_dir, "documents").join(docs.select("doc_id"), "doc_id", "left_semi")
    later = near_duplicates(spark, whole).where("id <> component_id").select(F.col("id").alias("later_id")).distinct()
    return keep_first_of_each(spark, docs.join(later, F.col("doc_id") == F.col("later_id"), "left_anti"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the languages have their shares; none is left out."""
    labelled = docs.select("text", F.col("lang").alias("domain"))
    mixed = mix(spark, docs, labelled, LANGUAGE_SHARES, least_rate=1.0, keep_row=True)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences; repeated ones go to different sequences."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near copies", keep_one_of_near_copies),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``sf_dir`` and return the packed sequences."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
