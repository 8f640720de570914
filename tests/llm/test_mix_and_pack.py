"""Mixing meets its targets; packing gives every token one place and keeps conflicts apart."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm import packing
from streamtally.llm.mixing import fit_rates, mix, rate
from streamtally.llm.packing import best_fit, pack

WORDS = {"red": ["ruby", "rose", "rust", "robin"], "blue": ["sky", "sea", "slate", "sapphire"], "green": ["moss", "mint", "myrtle", "meadow"]}


def _docs(spark):
    rng = random.Random(1)
    names = ["red"] * 60 + ["blue"] * 25 + ["green"] * 15
    rows = [(i, " ".join(rng.choice(WORDS[d if rng.random() < 0.8 else rng.choice(list(WORDS))]) for _ in range(rng.randrange(20, 200))), d, i)
            for i, d in enumerate(names * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, domain string, rate int")


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_expected_tokens_meet_the_targets(spark, least):
    docs, targets = _docs(spark), {"green": 1.0, "red": 2.0, "blue": 1.0}
    rows = mix(spark, docs, docs, targets, least_rate=least).collect()
    assert len(rows) == 300 and all(r.rate >= least and r.copies in (int(r.rate), int(r.rate) + 1) for r in rows)
    sums = [sum(r.tokens * r.rate * r.p[k] for r in rows) for k in range(3)]
    assert [s / sum(sums) for s in sums] == pytest.approx([0.25, 0.5, 0.25], abs=0.01)
    right = sum(list(targets)[max(range(3), key=lambda k: r.p[k])] == r.row.domain for r in rows)
    assert right >= 285


def test_mixing_odd_rows(spark):
    docs = _docs(spark)
    odd = docs.unionByName(docs.limit(3)).unionByName(spark.createDataFrame([(None, None, None, None), (5, "", "red", 1), (6, "moss " * 99999, "none", 1)], docs.schema))
    rows = mix(spark, odd, odd, {"red": 1.0, "blue": 1.0}, least_rate=1.0, keep_row=True).collect()
    assert len(rows) == 306 and all(r.copies >= 1 for r in rows)
    assert mix(spark, docs.limit(0), docs.limit(0), {"red": 1.0, "blue": 1.0}).count() == 0
    assert {r.rate for r in mix(spark, docs.select("doc_id", F.lit(None).cast("string").alias("text")), docs, {"red": 1.0}).collect()} == {1.0}


def _fits_plainly(lengths, sources, clusters, capacity):
    """The same rule without an ordered list: look at every open bin for the tightest without a conflict."""
    bins, places = [], {}
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        fits = [(capacity - sum(lengths[j] for j in b), n) for n, b in enumerate(bins) if capacity - sum(lengths[j] for j in b) >= lengths[k]
                and not any((sources[j] is not None and sources[j] == sources[k]) or (clusters[j] is not None and clusters[j] == clusters[k]) for j in b)]
        chosen = min(fits)[1] if fits else len(bins)
        if not fits:
            bins.append([])
        places[k] = (chosen, sum(lengths[j] for j in bins[chosen]))
        bins[chosen].append(k)
    return [places[k] for k in range(len(lengths))]


def test_best_fit_equals_a_full_search():
    rng = random.Random(3)
    for _ in range(40):
        n = rng.randrange(1, 60)
        parts = [rng.randrange(1, 101) for _ in range(n)], [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(n)], [rng.choice([None, *range(9)]) for _ in range(n)]
        assert best_fit(*parts, 100) == _fits_plainly(*parts, 100)


def test_every_token_has_one_place(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PARTS", 50)
    rng = random.Random(4)
    rows = [(i, rng.choice([0, 3, 40, 90, 100, 101, 1234]), rng.choice("aaab"), rng.choice([None, 1, 2, i])) for i in range(200)]
    rows += [(None, 50, None, None), (None, None, "a", 1), (7, 50, "a", 1), (7, 50, "a", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, n_tokens int, source string, part int")
    got = pack(spark, frame, 100, source=F.col("source"), cluster=F.col("part")).collect()
    assert sum(r.tokens for r in got) == sum(r[1] or 0 for r in rows) and all((r.sequence is None) == (r.tokens == 0) for r in got)
    sequences, known = defaultdict(list), {r[0]: r for r in rows[:200]}
    for r in got:
        if r.tokens:
            sequences[r.sequence].append(r)
    for parts in sequences.values():
        parts.sort(key=lambda r: r.position)
        assert [r.position for r in parts] == [sum(x.tokens for x in parts[:k]) for k in range(len(parts))] and sum(r.tokens for r in parts) <= 100
        owners = [known[r.id] for r in parts if r.id in known]
        assert len({o[2] for o in owners}) == len(owners)
        copies = [o[3] for o in owners if o[3] is not None]
        assert len(set(copies)) == len(copies)
    assert pack(spark, frame.limit(0), 100).count() == 0


def test_rates_are_the_closest_ones_that_meet_the_targets(spark):
    rng = np.random.default_rng(3)
    p, tokens = rng.dirichlet([0.4, 0.4, 0.4], size=200), rng.integers(1, 300, size=200)
    frame = spark.createDataFrame([(int(t), x.tolist()) for t, x in zip(tokens, p, strict=True)], "tokens long, p array<double>")
    steps = fit_rates(frame, [1.0, 1.0, 2.0], total=float(tokens.sum()))
    rates = np.array([r.r for r in frame.select(rate(steps, 0.0).alias("r")).collect()])
    goal = np.array([0.25, 0.25, 0.5]) * tokens.sum()
    assert np.abs((tokens * rates) @ p - goal).max() <= 1.1e-3 * goal.min() and (rates >= 0).all()


def test_targets_out_of_reach_are_reported(spark, caplog):
    frame = spark.createDataFrame([(100, [0.5, 0.5]), (50, [0.5, 0.5])], "tokens long, p array<double>")
    fit_rates(frame, [1.0, 3.0], total=150.0)
    assert "can't be met" in caplog.text
