"""The corpus pipeline on a small table with nulls, copies and repeated rows."""

from __future__ import annotations

import random

import corpus_pipeline
from streamtally.session import work_path


def test_stages_keep_the_columns_and_the_clean_documents(spark, data_dir):
    base = f"{data_dir}/odd"
    docs = before = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = work_path(spark, "stage")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.schema == before.schema, name
        assert docs.count() > 0.7 * before.count(), name
    good = spark.read.parquet(f"{base}/labels.parquet").where("quality = 1").join(before, "doc_id").select("doc_id").distinct()
    assert docs.join(good, "doc_id").select("doc_id").distinct().count() > 0.9 * good.count()


def test_run_packs_every_document_that_is_left(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.where("tokens > 0 and sequence is null").count() == 0
    fullest = packed.groupBy("sequence").sum("tokens").where("sequence is not null").agg({"sum(tokens)": "max"}).first()[0]
    assert 0 < fullest <= 2048


def test_stages_on_empty_documents(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    empty = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, base).count() == 0, name


def test_copies_leave_no_text(spark, tmp_path):
    rng = random.Random(2)
    lines = [" ".join(f"w{rng.randrange(5000)}" for _ in range(12)) for _ in range(210)]
    first, own = lines[:200], lines[200:]
    near = [*first[:100], f"{first[100]} more", *first[101:]]
    texts = {1: first, 2: first, 3: near, 4: own[:5] + first[20:31] + own[5:]}
    rows = [(i, "\n".join(t), "en", "web", len("\n".join(t))) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert {r.doc_id: r.text for r in docs.collect()} == {1: "\n".join(first), 4: "\n".join(own)}


def test_lines_of_a_near_copy_stay_where_another_document_has_them(spark, tmp_path):
    rng = random.Random(4)
    lines = [" ".join(f"w{rng.randrange(5000)}" for _ in range(12)) for _ in range(230)]
    first, extra, own = lines[:210], lines[210:212], lines[212:]
    texts = {1: first, 2: first + extra, 3: own + extra}
    rows = [(i, "\n".join(t), "en", "web", len("\n".join(t))) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, str(tmp_path))
    left = {r.doc_id: r.text.split("\n") for r in docs.collect()}
    assert {line for text in left.values() for line in text} == {*first, *extra, *own}
    assert sum(map(len, left.values())) == len({*first, *extra, *own})
