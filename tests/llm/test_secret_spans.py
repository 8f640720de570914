"""Secret scans: known forms against plain patterns, the tagger on lines it has not seen. Every credential here is made up."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest

from streamtally.llm import secret_spans
from streamtally.llm.labelled_secrets import labelled_texts
from streamtally.llm.queries import secret_scan
from streamtally.llm.secret_spans import default_tagger, find_secrets


@pytest.fixture(scope="module")
def tagger():
    return default_tagger()


def _plain(text: str) -> list[tuple[int, int, int, str]]:
    """The known forms, restated: each pattern over the whole text, then its length."""
    words = "(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
    forms = [("assign", words + "[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    return sorted((m.start(), k, m.end(), kind) for k, (kind, form, group, least) in enumerate(forms)
                  for m in re.finditer(form, text) if len(m[group]) >= least)


def test_query_against_plain_patterns(spark, odd):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = secret_scan(spark, odd).collect()
    assert len(got) == spark.read.parquet(f"{odd}/documents.parquet").count() and any(r.n_assign for r in got)
    for r in got:
        want = _plain(docs[r.doc_id])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(w[3] == kind for w in want) for kind in ("assign", "access", "hex")]
        listed = [f"{kind}:{a}:{b}" for a, _, b, kind in want]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("tagged")] == listed


def test_known_forms():
    text = 'É Token="abcdefgh" toKen = \'short\' API_KEY:xxxxxxxx AKIA' + "B" * 12 + " AKIASHORT " + "0f" * 16 + " toKen=abcdefgh paſſwd=abcdefgh"
    assert secret_spans.known_forms(text) == [(a, k, b) for k in range(3) for a, kind, b, _ in _plain(text) if kind == k]
    assert len(secret_spans.known_forms(text)) == 4


def test_unseen_lines(tagger):
    right = found = there = 0
    for text, secrets in labelled_texts(300, seed=7):
        got = tagger.spans(text)
        right, found, there = right + len(set(got) & set(secrets)), found + len(got), there + len(secrets)
    assert right >= 0.95 * found and right >= 0.95 * there > 100


def test_other_wording_than_learned(tagger):
    text = "The deploy robot signs in with Zx81kfj29dkQ since May.\nMeet at gate B12 at 10:45, flight LH1234, mail a.b7@mail9.example.org."
    assert [text[a:b] for a, b in tagger.spans(text)] == ["Zx81kfj29dkQ"]


def test_every_token_is_tagged(tagger):
    """Words without digits and short ones are secrets too where the text says so."""
    own = {"kinds a 3": (0, 3, 0)}
    always = secret_spans.Tagger({f: k for k, f in enumerate(own, 1)}, np.array([(0, 0, 0), *own.values()], float), tagger.moves * 0)
    assert always.spans(" pine  oak\nash-fern, 1234 tree") == [(1, 5), (15, 19), (26, 30)]


def test_weights_are_those_of_the_features(tagger):
    texts = [text for text, _ in labelled_texts(20, seed=3)] + ["", " a a a b É_x ^ $ z", "one;two={three}"]
    words = secret_spans._Words(tagger)
    for text in texts:
        _, firsts, named = secret_spans.features(text)
        ids = np.array([*[words["^ "]] * 4, *(words[piece] for piece in secret_spans._PIECE.findall(text)), words["$ "]])
        manners = np.full(len(ids), secret_spans.MANNERS.index(secret_spans._manner(text)))
        got = words.emitted(ids, manners, np.array([*[True] * 4, *firsts, True]))[4:-1]
        want = [tagger.weights[[tagger.known[f] for f in fs if f in tagger.known]].sum(axis=0) for fs in named]
        assert np.allclose(got, np.array(want).reshape(-1, 3))


def test_decoding_finds_the_best_of_all_taggings(tagger):
    rng = np.random.default_rng(5)
    for n in (1, 2, 5):
        emitted = rng.normal(size=(n, 3)) * 3
        best = max(itertools.product(range(3), repeat=n), key=lambda tags: sum(emitted[i, t] + tagger.moves[tags[i - 1] if i else 3, t] for i, t in enumerate(tags)))
        assert tagger._decode(emitted) == list(best)


def test_odd_rows(spark, tagger):
    key = "AKIA" + "Z9" * 8
    texts = [None, "", " \n", key, key, "x1" * 50_000, ("word " * 50_000) + key, "😀 " + key, "token: " + key]
    rows = [(k % 3 or None, t, "x") for k, t in enumerate(texts)]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string"), tagger).collect()
    assert len(got) == len(texts) and sum(r.id is None for r in got) == 3
    spans = sorted([tuple(s) for s in r.spans] for r in got)
    assert spans.count([]) >= 3 and [("access", 2, 22)] in spans and [("access", 250_000, 250_020)] in spans
    assert [("assign", 0, 27), ("access", 7, 27)] in spans
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string"), tagger).count() == 0
