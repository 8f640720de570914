"""SimHash groups against all pairs compared, on texts and on made-up fingerprints."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
import xxhash

from streamtally.llm import simhash
from streamtally.llm.common import Scratch
from streamtally.llm.components import components
from streamtally.llm.simhash import near_duplicates, near_links


def _grouped(links: list[tuple], nodes: list) -> dict:
    label = {n: n for n in nodes}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def _plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_spans_hashed_together_have_the_hashes_of_the_library():
    data = random.Random(5).randbytes(300)
    spans = [(a, a + n) for n in range(70) for a in (0, 3, 300 - n)]
    starts, ends = np.array(spans).T
    assert simhash.hash_spans(data, starts, ends).tolist() == [xxhash.xxh64_intdigest(data[a:b], seed=42) for a, b in spans]


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for g in range(25):
        words = [rng.choice("abcdefghijkl") * rng.randrange(1, 5) for _ in range(rng.choice([0, 1, 3, 40, 400, 6000]))]
        for _ in range(4):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                if copy:
                    copy[rng.randrange(len(copy))] = "É\x0bΩ"
            rows.append((len(rows), rng.choice([" ", "\n", "\t "]).join(copy).upper() if g % 2 else " ".join(copy), "x", 1))
    rows += [(len(rows), None, None, None), (len(rows) + 1, " \x1c", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, node int")
    got = {r.id: (r.fingerprint, r.component_id) for r in near_duplicates(spark, docs).collect()}
    prints = {r[0]: _plain_fingerprint(r[1]) for r in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = _grouped(links, list(prints))
    assert got == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}


def test_links_connect_all_fingerprints_in_reach(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for flips in range(1, 7):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), flips)))
    values = sorted(values)
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    scratch = Scratch(spark, "test")
    found = near_links(spark, spark.createDataFrame(signed, "node long, fingerprint long"), 4, scratch)
    got = {r.node: r.component for r in components(found, scratch).collect()}
    links = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 4]
    want = _grouped(links, list(range(len(values))))
    assert {i: got.get(i, i) for i in want} == want


def test_long_chains_and_stars_become_components(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1001 + i) for i in range(200)] + [(2000, 1100)]
    scratch = Scratch(spark, "test")
    got = {r.node: r.component for r in components(spark.createDataFrame(chain + star, "high long, low long"), scratch).collect()}
    assert got == {**{i: 0 for i in range(1, 301)}, **{1001 + i: 1000 for i in range(200)}, 2000: 1000}


def test_odd_rows(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (9, "a b c d e"), (9, "quite another text here"), (12, "quite another text here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.id or 0), r.component_id or 0) for r in near_duplicates(spark, docs).collect())
    assert got == [(0, 0), (0, 0), (5, 5), (5, 5), (9, 5), (9, 5), (12, 5)]
    assert near_duplicates(spark, docs.limit(0)).count() == 0


def test_crowded_patterns_are_dealt_on(spark, monkeypatch):
    monkeypatch.setattr(simhash, "NUMBERS_PER_TASK", 20_000)
    rng = random.Random(6)
    centre = rng.getrandbits(63)
    values = sorted({centre ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(9))) for _ in range(600)})
    prints = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    spread, dealt = simhash.deal_numbers(prints, 2)
    made = {}
    for r in spread.collect():
        free = 64 - sum(map(len, dealt[:r.depth + 1]))
        made[r.depth, r.pattern] = made.get((r.depth, r.pattern), 0) + sum(math.comb(free, k) for k in range(3 - r.used))
    assert sum(made.values()) == 2081 * len(values), "a number is missing or dealt twice"
    assert max(made.values()) <= 40_000
    scratch = Scratch(spark, "test")
    got = {r.node: r.component for r in components(near_links(spark, prints, 4, scratch), scratch).collect()}
    links = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 4]
    assert {i: got.get(i, i) for i in range(len(values))} == _grouped(links, list(range(len(values))))


@pytest.mark.parametrize("radius", [1, 3])
def test_odd_radii(spark, radius):
    rng = random.Random(8)
    values = {0, 6, 8, 2}
    for _ in range(40):
        centre = rng.getrandbits(63)
        values |= {centre ^ sum(1 << b for b in rng.sample(range(12), rng.randrange(6))) for _ in range(15)}
    values = sorted(values)
    scratch = Scratch(spark, "test")
    found = near_links(spark, spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long"), radius, scratch)
    got = {r.node: r.component for r in components(found, scratch).collect()}
    links = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= radius]
    assert {i: got.get(i, i) for i in range(len(values))} == _grouped(links, list(range(len(values))))


def test_a_full_map_of_crowded_patterns_changes_no_group(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD_SLOTS", 64)
    test_crowded_patterns_are_dealt_on(spark, monkeypatch)
