"""Tokenizer: JVM ``String.split`` semantics on lower-cased text, for both delimiter patterns."""

from __future__ import annotations

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions.text import NON_WORD, WHITESPACE, split_raw, tokenize
from streamtally.operators.words import running_word_count, word_count

VERSE = [
    "To be, or not to be,--that is the question:--",
    "Whether 'tis nobler in the mind to suffer",
    "The slings and arrows of outrageous fortune",
    "Or to take arms against a sea of troubles,",
]

EDGE_CASES = [
    ("", [""], [""]),
    (" ", [], []),
    ("--", [], ["--"]),
    ("a,", ["a"], ["a,"]),
    ("'tis", ["", "tis"], ["'tis"]),
    (" a  b ", ["", "a", "b"], ["", "a", "b"]),
    ("café au_lait 42", ["caf", "au_lait", "42"], ["café", "au_lait", "42"]),
    ("Größe", ["gr", "e"], ["größe"]),
]


def jvm_split(text: str | None, pattern: str):
    """What ``text.toLowerCase().split(pattern)`` gives on the JVM, written out directly."""
    if text is None:
        return None
    low = text.lower()
    if low == "":
        return [""]
    parts = re.split(pattern, low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _tokens(spark, texts, pattern):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    return [r.toks for r in df.select("i", tokenize("t", pattern).alias("toks")).orderBy("i").collect()]


def test_edge_cases(spark):
    texts = [t for t, _, _ in EDGE_CASES]
    assert _tokens(spark, texts, NON_WORD) == [w for _, w, _ in EDGE_CASES]
    assert _tokens(spark, texts, WHITESPACE) == [s for _, _, s in EDGE_CASES]
    assert _tokens(spark, [None], NON_WORD) == [None]


def test_dotted_capital_i_lowers_to_two_characters(spark):
    # Unicode default lower-casing maps U+0130 to "i" plus U+0307, and U+0307 is a delimiter.
    assert _tokens(spark, ["İstanbul"], NON_WORD) == [["i", "stanbul"]]
    assert _tokens(spark, ["İstanbul"], WHITESPACE) == [["i̇stanbul"]]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n,.'-_aZé9ßİ", max_size=12), min_size=1, max_size=8))
def test_matches_jvm_split(spark, texts):
    assert _tokens(spark, texts, NON_WORD) == [jvm_split(t, NON_WORD) for t in texts]
    assert _tokens(spark, texts, WHITESPACE) == [jvm_split(t, WHITESPACE) for t in texts]


def test_long_delimiter_runs_are_fast(spark):
    junk = "-" * 20000 + "a" + " " * 20000 + "," * 20000
    assert _tokens(spark, [junk], NON_WORD) == [["", "a"]]


def test_words_are_found_about_as_fast_as_white_space(spark):
    prose = spark.range(0, 2000, 1, 4).select(F.repeat(F.concat(F.col("id").cast("string"), F.lit(" " + " ".join(VERSE))), 25).alias("t"))

    def seconds(pattern: str) -> float:
        start = time.perf_counter()
        prose.select(F.size(split_raw("t", pattern)).alias("n")).agg(F.sum("n")).collect()
        return time.perf_counter() - start

    words, spaces = (min(seconds(p) for _ in range(4)) for p in (NON_WORD, WHITESPACE))
    assert words < 2 * spaces, (words, spaces)


def test_verse_word_count(spark):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(VERSE)], "line_id BIGINT, value STRING")
    counts = {r.word: r["count"] for r in word_count(lines, "value").collect()}
    assert len(counts) == 26 and sum(counts.values()) == 34
    assert counts["to"] == 4 and counts["the"] == 3 and "" not in counts
    assert all(counts[w] == 2 for w in ("be", "of", "or"))


def test_verse_running_count(spark):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(VERSE)], "line_id BIGINT, value STRING")
    rows = running_word_count(lines, "value", "line_id", block_size=2).collect()
    assert len(rows) == 34
    per_word = {}
    for r in sorted(rows, key=lambda r: (r.line_id, r.position)):
        per_word.setdefault(r.word, []).append(r["count"])
    assert all(c == list(range(1, len(c) + 1)) for c in per_word.values())


@pytest.mark.parametrize("pattern", [NON_WORD, WHITESPACE])
def test_null_text_gives_no_rows(spark, pattern):
    df = spark.createDataFrame([(1, None), (2, "")], "line_id BIGINT, value STRING")
    assert {(r.word, r["count"]) for r in word_count(df, "value", pattern).collect()} == {("", 1)}
    assert df.select(F.size(tokenize("value", pattern)).alias("n")).where("n > 0").count() == 1
