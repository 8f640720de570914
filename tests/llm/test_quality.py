"""Quality scores: accuracy on held-out labels, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.llm import quality
from streamtally.llm.queries import document_quality


def test_held_out_accuracy(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").where("quality is not null")
    found = document_quality(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id")
    good, bad = (found.where(F.col("quality") == q).agg(F.avg("predicted")).first()[0] for q in (1, 0))
    assert good >= 0.99 and bad <= 0.05


def test_odd_rows(spark):
    prose = "The boat left at nine, as always. Nobody had seen the captain."
    rows = [(i, prose + f" Day {i}.", 1, "x") for i in range(30)] + [(100 + i, f"BUY!! NOW!! {i} $$$ " * (i + 1), 0, "x") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    model = quality.fit(docs, docs.select("doc_id", "quality"))
    odd = spark.createDataFrame([(1, None), (1, ""), (None, " \n"), (7, prose * 5000), (7, "퟿😀" * 9)], "doc_id long, text string")
    got = quality.score(odd, model).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert quality.score(odd.limit(0), model).count() == 0
    kept = quality.keep_good(docs, model, 0.5)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(30))


def test_labels_of_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "a b c", 1), (2, "d e f", 1)], "doc_id long, text string, quality int")
    assert [r.score for r in quality.score(docs, quality.fit(docs, docs)).collect()] == [1.0, 1.0]
    assert [r.score for r in quality.score(docs, quality.fit(docs, docs.limit(0))).collect()] == [0.5, 0.5]
