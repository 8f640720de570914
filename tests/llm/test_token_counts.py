"""Token counts against the libraries that define them."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from streamtally.llm.token_counts import Counter, count_tokens

PARTS = ["a", "b", " ", "  ", "\n", "'s", "1", "\xa0", "\x1c", "é", "😀", "<|endoftext|>", " <|endoftext|>", "!", "the ", " word",
         " x", "中文", "\t", "\x85", "'", "<|endo"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def _mixed_texts(n: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(200))) for _ in range(n)]


def test_small_chunks_of_odd_texts(folder):
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    counter = Counter(f"{folder}/byte_bpe_50k.json", chunk_chars=40, overlap_chars=4)
    for text in [*_mixed_texts(1500), "a" * 5000, " " * 700, "中" * 900]:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False)), repr(text)


def test_rank_file_agrees_on_texts_without_special_strings(folder):
    one, other = Counter(f"{folder}/byte_bpe_50k.json"), Counter(f"{folder}/byte_bpe_50k.tiktoken", 60, 8)
    for text in _mixed_texts(300):
        text = text.replace("<|endoftext|>", "")
        assert one.count(text) == other.count(text)


def test_other_tokenizers_are_refused(folder):
    with pytest.raises(ValueError, match="stable boundaries"):
        Counter(f"{folder}/word_bpe_49k.json")


def test_rows_pass_through(spark, folder):
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    long = " ".join(_mixed_texts(400))
    rows = [(1, None, 5), (1, "", 6), (None, "two words", 7), (3, long, None), (3, long, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    counted = count_tokens(spark, frame.withColumnRenamed("n_tokens", "id"), f"{folder}/byte_bpe_50k.json", carry=("id",))
    got = [tuple(r) for r in counted.collect()]
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)), x) for i, t, x in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert count_tokens(spark, frame.limit(0), f"{folder}/byte_bpe_50k.json").count() == 0
