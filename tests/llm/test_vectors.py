"""Searches and near duplicates of vectors against all pairs compared."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from streamtally.llm import lattice, topk
from streamtally.llm.lattice import near_vectors, nearest_points
from streamtally.llm.topk import top_k


def test_top_k_equals_all_scores_sorted(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ITEMS", 60)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, size=rng.choice([3, 8])).tolist(), "x") for i in range(300)]
    rows += [(300, None, "x"), (301, [1, None], "x"), (None, [1, 1], "x"), (302, [], "x"), rows[0], (303, [2**40, 1], "x")]
    items = spark.createDataFrame(rows, "id long, weights array<long>, score string")
    got = [tuple(r) for r in top_k(items, items.where("id % 10 = 0"), 5).collect()]
    known = {i: w for i, w, _ in rows if i is not None and w is not None and None not in w}
    want = []
    for q in (i for i in known if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(known[q], w, strict=False)), i) for i, w in known.items() if i != q)
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert sorted(got) == sorted(want)


def test_top_k_of_few_and_none(spark):
    items = spark.createDataFrame([(1, [1]), (2, [0]), (3, [-2])], "id long, weights array<long>")
    assert sorted(tuple(r) for r in top_k(items, items.where("id = 1"), 5).collect()) == [(1, 1, 2, 0), (1, 2, 3, -2)]
    assert top_k(items.limit(0), items, 5).count() == 0
    assert top_k(items, items.limit(0), 5).count() == 0


def test_nearest_lattice_points():
    x = np.random.default_rng(2).normal(size=(500, 8)) * 3
    doubled = nearest_points(x, 4)
    assert (doubled.sum(axis=2) % 4 == 0).all(), "sums of the coordinates are even"
    assert ((doubled % 2 == doubled[:, :, :1] % 2).all()), "all whole or all halves"
    away = np.sqrt(((doubled / 2 - x[:, None]) ** 2).sum(axis=2))
    assert away[:, 0].max() <= 1 and (np.diff(away, axis=1) >= 0).all()
    assert all(len({tuple(p) for p in row}) == 4 for row in doubled.tolist())


def _vectors(seed: int) -> list[list[float] | None]:
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(60, 24))
    out = [b + rng.normal(size=24) * noise for b in base for noise in (0, 0.02, 0.15, 0.45)]
    out += [base[0] * s for s in (1, 1, 1, 3.5, 1e-30)] + [base[1] + rng.normal(size=24) * 0.05 for _ in range(300)]
    return [v.tolist() for v in out] + [None, [], [0.0] * 24, [math.nan] * 24, [math.inf, *[1.0] * 23], [None, *[1.0] * 23], [1.0, 2.0]]


@pytest.mark.parametrize("block", [2048, 9])
def test_near_vectors_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK_VECTORS", block)
    rows = [(3 * i, v, True) for i, v in enumerate(_vectors(5))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, kept boolean")
    got = {r.id: r for r in near_vectors(spark, frame).collect()}
    assert len(got) == len(rows)
    usable = [(i, np.array(v)) for i, v, _ in rows if v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([v / np.abs(v).max() for _, v in usable])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = (units @ units.T >= 0.9) & ~np.eye(len(units), dtype=bool)
    want = dict(zip((i for i, _ in usable), near.sum(axis=1).tolist(), strict=True))
    assert all(r.n_links <= want.get(i, 0) for i, r in got.items()), "a link below the threshold, or one that counts twice"
    assert sum(r.n_links for r in got.values()) >= 0.9 * sum(want.values())
    label = {i: i for i in got}
    for _ in range(20):
        for a, b in np.argwhere(near):
            a, b = usable[a][0], usable[b][0]
            label[a] = label[b] = min(label[a], label[b])
    agree = sum(r.component_id == label[i] for i, r in got.items())
    assert agree >= 0.95 * len(got)
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_near_vectors_odd_rows(spark):
    v = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 9.0]
    frame = spark.createDataFrame([(5, v), (5, v), (None, v), (8, v), (9, None)], "vec_id long, embedding array<float>")
    got = sorted((r.id or 0, r.n_links, r.component_id or 0, r.kept) for r in near_vectors(spark, frame).collect())
    assert got == [(0, 0, 0, True), (5, 2, 5, True), (5, 2, 5, True), (8, 2, 5, False), (9, 0, 9, True)]
    assert near_vectors(spark, frame.limit(0)).count() == 0


def _near_copies(n: int) -> list[list[float]]:
    rng = np.random.default_rng(7)
    return (rng.normal(size=64) + rng.normal(size=(n, 64)) * 0.01).tolist()


def test_calls_stay_small_when_vectors_are_alike(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK_VECTORS", 20)
    monkeypatch.setattr(lattice, "CALL_VECTORS", 200)
    rows = [(i, i, 1, v) for i, v in enumerate(_near_copies(200))]
    alike = spark.createDataFrame(rows, "number long, node long, copies long, vector array<double>")
    cells = spark.range(lattice.TABLES * lattice.PROBES).withColumnRenamed("id", "cell")
    full = cells.selectExpr("cell", "200L as count", "10 as blocks")
    sizes = [r["count"] for r in lattice._deal(cells.crossJoin(alike), full, 200).groupBy("call").count().collect()]
    assert sum(sizes) == 24 * 200 * 10 and max(sizes) < 1000


def test_pairs_become_ties_at_once(monkeypatch):
    held, plain = [], lattice.local_components
    monkeypatch.setattr(lattice, "local_components", lambda n, a, b: held.append(len(a)) or plain(n, a, b))
    n = 700
    whole = {c: pa.array(range(n)) if c in ("number", "node") else pa.array([int(c == "copies")] * n) for c in ("cell", "one", "two", "block", "copies", "number", "node")}
    found = lattice._compare(0.9)(pa.table({**whole, "vector": pa.array(_near_copies(n))}))
    assert held[-1] < 10 * n < n * (n - 1) / 2
    assert [r["low"] for r in found.to_pylist() if r["high"] is not None] == [0] * (n - 1)


@pytest.mark.parametrize("width", [8, 16, 32, 64, 384])
def test_pairs_at_the_threshold_share_a_cell_at_any_width(width):
    rng = np.random.default_rng(9)
    one, aside = rng.normal(size=(2, 3000, width))
    one /= np.linalg.norm(one, axis=1)[:, None]
    aside -= (aside * one).sum(axis=1)[:, None] * one
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    near, own = lattice.cells(0.9 * one + math.sqrt(1 - 0.81) * aside), lattice.cells(one)

    def share(a, b):
        return (a[:, :, :, None] == b[:, :, None, :]).any(axis=(1, 2, 3)).mean()

    assert share(own, near) >= 0.9
    if width >= 32:
        assert share(own, np.roll(own, 1, axis=0)) <= 0.2, "unrelated vectors are compared"
