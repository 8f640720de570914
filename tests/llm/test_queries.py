"""The queries over whole tables, all columns, against plain restatements on small tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from streamtally.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, folder, texts: list[str | None]) -> str:
    rows = [(i, t, "en", f"s{i % 7}", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    """The folder of a table of 130 vectors, and its usable ones by id."""
    rng, folder = np.random.default_rng(1), tmp_path_factory.mktemp("vectors")
    rows = [(i, rng.normal(size=6).tolist()) for i in range(120)]
    rows += [(120 + i, rows[i][1]) for i in range(6)]
    rows += [(126, None), (127, [math.nan] * 6), (128, [None, *[1.0] * 5]), (150, [math.inf, *[0.0] * 5])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder), dict(rows[:126])


def test_embedding_search(spark, vectors):
    base, known = vectors
    scaled = {i: [math.floor(256 * x) for x in v] for i, v in known.items()}
    want = []
    for query in (i for i in scaled if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(scaled[query], v, strict=True)), i) for i, v in scaled.items() if i != query)
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    found = queries.embedding_search(spark, base).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_embedding_whitening(spark, vectors):
    base, known = vectors
    steps = {i: [math.floor(64 * x) + 1_000_000 for x in v] for i, v in known.items()}
    fit = sorted(set(map(tuple, steps.values())))
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    centred = np.array([[(n * x - s) / n for x, s in zip(v, sums, strict=True)] for v in fit])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    got = {(r.vec_id, r.component): r for r in queries.embedding_whitening(spark, base).collect()}
    assert set(got) == {(i, k) for i in steps for k in range(1, 7)}
    signs = {}
    for (i, k), r in got.items():
        away = [n * x - s for x, s in zip(steps[i], sums, strict=True)]
        white = float(np.array(away) / n @ axes[:, k - 1] / math.sqrt(values[k - 1]))
        sign = signs.setdefault(k, 1 if white * r.whitened > 0 else -1)
        assert (r.n, r.deviation) == (n, sum(x * x for x in away))
        assert r.whitened * sign == pytest.approx(white, abs=1e-6)
        assert r.explained == pytest.approx(values[k - 1] / values.sum(), rel=1e-4) and r.identity_error <= 1e-4


def test_token_counts_and_the_context_limit(spark, tmp_path):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "é <|endoftext|> x", *(" a" * n for n in (1023, 1024, 1025)), "word  " * 9000]
    base = _documents(spark, tmp_path, texts)
    tokens = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    assert {1024, 1025} <= set(tokens)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.token_counts(spark, base).collect()}
    assert got == {i: (len((t or "").encode()), n, n > 1024) for i, (t, n) in enumerate(zip(texts, tokens, strict=True))}


def test_secret_scan(spark, tmp_path):
    # All credentials here are made up for the test.
    texts = [None, "", "password = hunter2hunter2 and Token: 'abc'", f"é AKIA{'Q7' * 8} {'0af3' * 8} {'0af3' * 7}", f"api_key={'12ab' * 9}\nAPIKEY:\"{'x' * 8}\""]
    forms = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
             ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile(r"[0-9a-f]+"), 0, 32)]
    got = {r.doc_id: r for r in queries.secret_scan(spark, _documents(spark, tmp_path, texts)).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, (_, form, group, least) in enumerate(forms) for m in form.finditer(text or "") if len(m[group]) >= least)
        listed = [f"{forms[k][0]}:{start}:{end}" for start, k, end in spans]
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        assert got[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(got[i].spans.split(","))


def test_near_copies_are_packed_apart(spark, tmp_path):
    rng = random.Random(5)
    words = [f"w{rng.randrange(9999)}" for _ in range(300)]
    copies = [" ".join([*words[:k], "other", *words[k + 1:]]) for k in (3, 150, 298)]
    others = [" ".join(f"v{rng.randrange(9999)}" for _ in range(20)) for _ in range(12)]
    base = _documents(spark, tmp_path, [" ".join(words), *copies, *others, None, ""])
    groups = {r.doc_id: r.component_id for r in queries.simhash_near_duplicates(spark, base).collect()}
    packed = [(groups[r.doc_id], r.sequence) for r in queries.sequence_packing(spark, base).collect() if r.tokens]
    assert len({groups[i] for i in range(4)}) < 4, "the test has no near copies"
    assert len(set(packed)) == len(packed) == 16
