"""Whitening against an eigendecomposition of the exact covariance."""

from __future__ import annotations

import math

import numpy as np

from streamtally.llm import whitening
from streamtally.llm.queries import embedding_whitening


def _covariance(rows: list[list[int]]) -> np.ndarray:
    """Covariance in exact whole numbers, rounded at the end."""
    x, n = np.array(rows, dtype=object), len(rows)
    away = n * x - x.sum(axis=0)
    return np.vectorize(lambda s: s / n ** 3, otypes=[float])(away.T @ away)


def test_query_against_exact_covariance(spark, odd):
    got = embedding_whitening(spark, odd).toPandas()
    vectors = {r.vec_id: [math.floor(64 * x) + 1_000_000 for x in r.embedding] for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()
               if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    distinct = [list(v) for v in {tuple(v) for v in vectors.values()}]
    n, sums = len(distinct), [sum(c) for c in zip(*distinct, strict=True)]
    covariance = _covariance(distinct)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert len(got) == 16 * len(vectors) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    white = {key: (np.array(v) - np.array(sums) / n) @ axes / np.sqrt(values) for key, v in vectors.items()}
    signs = {}
    for r in got.itertuples():
        want = white[r.vec_id][r.component - 1]
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert abs(r.whitened - sign * want) < 1e-6
        assert r.deviation == sum((n * x - s) ** 2 for x, s in zip(vectors[r.vec_id], sums, strict=True))
        assert abs(r.explained * np.trace(covariance) / values[r.component - 1] - 1) < 1e-8


def _fit(spark, rows, kind="double", n=9):
    frame = spark.createDataFrame([(k, r) for k, r in enumerate(rows)], f"id long, v array<{kind}>")
    return frame, whitening.fit(spark, frame, "v", n)


def test_small_variances_keep_their_digits(spark):
    rng = np.random.default_rng(3)
    axes = np.linalg.qr(rng.normal(size=(5, 5)))[0]
    rows = rng.normal(size=(400, 5)) * [1.0, 1e-2, 1e-4, 1e-6, 1e-7] @ axes
    want = np.linalg.svd(rows - rows.mean(axis=0))[1] ** 2 / len(rows)
    model = _fit(spark, rows.tolist())[1]
    assert np.allclose(model.variances, want, rtol=1e-6) and model.identity_error < 1e-6


def test_dependent_and_constant_columns_have_no_component(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-9, 9, size=(200, 3))
    frame, model = _fit(spark, np.column_stack((x, x[:, 0] + x[:, 1], np.full(200, 7))).tolist(), "long")
    assert len(model.variances) == 3 and model.identity_error < 1e-10
    white = np.array([r.whitened for r in whitening.whiten(frame, model, "id", "v").collect()])
    assert np.allclose(white.T @ white / 200, np.eye(3))


def test_odd_rows(spark):
    rows = [[1.0, 2.0], [3.0, 1.0], [3.0, 1.0], None, [], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1.0], [0.0, 5.0]]
    frame, model = _fit(spark, rows)
    assert model.rows == 4 and len(model.variances) == 2
    assert sorted(r.id for r in whitening.whiten(frame, model, "id", "v").collect()) == [0, 1, 2, 9]
    for few in (rows[:1], rows[1:3], rows[3:4], rows[4:5], []):
        frame, model = _fit(spark, few)
        assert len(model.variances) == 0
        assert all(r.whitened == [] for r in whitening.whiten(frame, model, "id", "v").collect())
