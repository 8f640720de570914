"""Phrases against a direct count of every run of words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from streamtally.llm import phrases
from streamtally.llm.phrases import collocations
from streamtally.llm.queries import phrase_collocations


def _direct(rows: list[tuple[str | None, str | None]], least: int = 10, per_language: int = 2000) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            counts["und" if lang is None else lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in candidates.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        for p, a in candidates.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if len(p) == 3 or p not in longer or 100 * longer[p] < 50 * a:
                found.append((-score, -a, " ".join(p).encode("utf-8", "surrogatepass"), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, k + 1, p.decode("utf-8", "surrogatepass"), -a, l, r, n, -score) for k, (score, a, p, l, r) in enumerate(sorted(found)[:per_language])]
    return sorted(out)


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_query_against_direct_count(spark, data_dir, table):
    docs = spark.read.parquet(f"{data_dir}/{table}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, phrase_collocations(spark, f"{data_dir}/{table}").collect())) == _direct(docs)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(phrases, "COUNTED_AT_ONCE", 50)
    monkeypatch.setattr(phrases, "_SLICE_CHARS", 300)
    texts = [("en", "New York, new  york\tCity! NEW YORK city? Ünder new york\x1ccity"), (None, "a a a a a a b"), ("en", None), ("en", ""), (None, " \t\n.,"),
             ("de", "ß SS ß SS " * 40), ("en", "x"), ("en", "one two three four " * 3000), (None, "😀 É 😀 É. " * 20), ("", "p q " * 12)]
    rows = [(*t, 1) for t in texts for _ in range(7)]
    docs = spark.createDataFrame(rows, "lang string, text string, rank int")
    want = _direct([r[:2] for r in rows], 8, 5)
    assert sorted(map(tuple, collocations(spark, docs, least_count=8, per_language=5).collect())) == want
    assert {r[0] for r in want} == {"en", "de", "und", ""}
    assert collocations(spark, docs.limit(0)).count() == 0


def test_equal_passages_give_equal_chunks():
    passage = " ".join(f"w{i ** 3 % 997}" for i in range(400)).encode()

    def found(text: bytes) -> set[bytes]:
        return {chunk for chunk, _ in phrases.chunks(phrases.words_and_breaks(text), phrases._WordHashes())}

    alone, within = found(passage), found(b"some words before it " + passage + b" and others behind")
    assert len(alone) > 5 and len(alone & within) >= len(alone) - 2
