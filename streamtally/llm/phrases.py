"""Phrases whose words occur together far more often than apart, counted over a dictionary of text chunks.

Texts are cut into chunks at places that their own words choose: a chunk ends where the hash of two
neighbouring words falls on a trigger, and takes these two along. Equal passages so give equal chunks,
and only the different ones are searched for phrases, each weighted by how often it occurs. A phrase
counts in the chunk where it starts; the two words that a chunk shares with the next one belong to that.

Nearly all pairs of words are rare, and so is every phrase that holds one. So pairs are counted by hash
first, and only phrases whose pairs may be frequent are counted by their words.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from streamtally.llm.common import Scratch

#: Words of a chunk, about, before the next one starts.
CHUNK_WORDS = 32
#: Words that neighbouring chunks share: a phrase of three that starts at the last own word has two more.
OVERLAP = 2
#: Counts that a task holds before it adds them up and hands them on.
COUNTED_AT_ONCE = 2_000_000
#: Bits of the map of frequent pairs, as a power of two. It has this size for any corpus; a full map only lets more rare phrases be counted.
MAP_BITS = 26
#: Words of 64 bits, as a power of two, in which the map comes to the driver.
_PAGE_BITS = 10
#: Characters of chunks that are looked through together.
_SLICE_CHARS = 1_000_000
#: Bits of a word's number while a task counts phrases, so that three of them fit into one.
_NUMBER_BITS = 21

_SPACES_AND_BREAKS = bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r", b" " + b"\xff" * 10)
#: Stands for the end of a piece of text, as no word holds it.
_BREAK = b"\n"
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def words_and_breaks(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A-Z in lower case, and a break for every mark or line end between pieces."""
    return text.lower().translate(_SPACES_AND_BREAKS).replace(b"\xff", b" \xff ").replace(b"\xff", _BREAK).split(b" ")


def _pair_hashes(codes: np.ndarray, seed: int = 0) -> np.ndarray:
    """A hash of each word's code and the next one's."""
    mixed = (codes[:-1] * _MIX[0] + codes[1:] + np.uint64(seed << 32)) * _MIX[1]
    return mixed ^ mixed >> np.uint64(32)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = zlib.crc32(word)
        return value


def chunks(words: list[bytes], hashes: dict[bytes, int]) -> Iterator[tuple[bytes, int]]:
    """The chunks of a text, each with the number of its own words; ``OVERLAP`` words of the next chunk, or breaks, follow them."""
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    cuts = np.flatnonzero(_pair_hashes(codes) % np.uint64(CHUNK_WORDS) == 0).tolist()
    words = [*words, *[_BREAK] * OVERLAP]
    start = 0
    for cut in [*(c for c in cuts if c), len(words) - OVERLAP]:
        yield b" ".join(words[start:cut + OVERLAP]), cut - start - words[start:cut].count(_BREAK)
        start = cut


def _parse(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, chunk, words, times) of texts, equal chunks of a batch counted together."""
    hashes = _WordHashes()
    for part in parts:
        found: Counter = Counter()
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
            words = [w for w in words_and_breaks(text) if w]
            if words:
                found.update((lang, *chunk) for chunk in chunks(words, hashes))
            if len(hashes) > 1 << _NUMBER_BITS:
                hashes.clear()
        yield _counted(((lang, chunk.decode("utf-8", "surrogatepass"), own, n) for (lang, chunk, own), n in found.items()), ("lang", "chunk", "words", "times"))


def _counted(rows: Iterator[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if name in ("words", "times") else pa.string()) for name, c in zip(names, columns, strict=True)], names=list(names))


class _Numbers(dict):
    """Numbers words in the order in which they are looked up; a break is 0."""

    def __init__(self):
        super().__init__({_BREAK.decode(): 0})
        self.words, self.codes = [""], [0]

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.codes.append(zlib.crc32(word.encode("utf-8", "surrogatepass")))
        return number


def _slices(part: pa.RecordBatch) -> Iterator[tuple[str, list[str], list[int]]]:
    """The chunks of a batch and their times, by language and in slices of bounded length."""
    langs, chunks_, times = (part.column(c).to_pylist() for c in ("lang", "chunk", "times"))
    held: dict[str, tuple[list[str], list[int]]] = {}
    size: Counter = Counter()
    for lang, chunk, n in zip(langs, chunks_, times, strict=True):
        own = held.setdefault(lang, ([], []))
        own[0].append(chunk)
        own[1].append(n)
        size[lang] += len(chunk)
        if size[lang] > _SLICE_CHARS:
            yield lang, *held.pop(lang)
            size[lang] = 0
    for lang, own in held.items():
        yield lang, *own


def _laid_out(found: list[str], times: list[int], numbers: _Numbers) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words of some chunks in a row, and how often each occurs; words that the next chunk counts have 0."""
    words = " ".join(found).split(" ")
    sizes = np.array([chunk.count(" ") + 1 for chunk in found])
    often = np.repeat(np.array(times), sizes)
    for k in range(1, OVERLAP + 1):
        often[np.cumsum(sizes) - k] = 0
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), often


def _added_up(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and how often they occur; a key is there twice if it has both single and repeated chunks."""
    all_keys, often = np.concatenate(keys), np.concatenate(times)
    once, counts = np.unique(all_keys[often == 1], return_counts=True)
    more, place = np.unique(all_keys[often > 1], return_inverse=True)
    return np.concatenate((once, more)), np.concatenate((counts, np.bincount(place, often[often > 1], len(more)).astype(np.int64)))


def _count_pairs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, times): hashes of the neighbouring words in a part of the dictionary, without those across a break."""
    numbers, keys, times = _Numbers(), [], []

    def counted() -> pa.RecordBatch:
        pairs, often = _added_up(keys, times)
        keys.clear(), times.clear()
        return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(often)], names=["pair", "times"])

    for part in parts:
        for lang, found, n in _slices(part):
            ids, often = _laid_out(found, n, numbers)
            there = (often[:-1] > 0) & (ids[:-1] > 0) & (ids[1:] > 0)
            keys.append(_pair_hashes(np.array(numbers.codes, np.uint64)[ids], zlib.crc32(lang.encode()))[there])
            times.append(often[:-1][there])
            if len(numbers) > 1 << _NUMBER_BITS - 1:
                numbers = _Numbers()
            if sum(map(len, keys)) > COUNTED_AT_ONCE:
                yield counted()
    if keys:
        yield counted()


def _count_phrases(frequent: np.ndarray):
    """Count words, and the phrases of two and three words whose pairs the map ``frequent`` has, as (lang, phrase, times)."""
    def rows(held: dict[str, tuple[list, list]], numbers: _Numbers) -> Iterator[pa.RecordBatch]:
        words = pa.array([None, *numbers.words[1:]], pa.string())
        for lang, (keys, times) in held.items():
            found, often = _added_up(keys, times)
            parts = (words.take(pa.array(found >> shift & (1 << _NUMBER_BITS) - 1)) for shift in (2 * _NUMBER_BITS, _NUMBER_BITS, 0))
            phrase = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(found)), phrase, pa.array(often)], names=["lang", "phrase", "times"])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = _Numbers(), {}, 0
        for part in parts:
            for lang, found, n in _slices(part):
                ids, often = _laid_out(found, n, numbers)
                at = _pair_hashes(np.array(numbers.codes, np.uint64)[ids], zlib.crc32(lang.encode())) & np.uint64((1 << MAP_BITS) - 1)
                known = (frequent[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool) & (ids[:-1] > 0) & (ids[1:] > 0)
                one, two = np.flatnonzero((often > 0) & (ids > 0)), np.flatnonzero(known & (often[:-1] > 0))
                three = two[np.append(known, False)[two + 1]]
                pairs = ids[:-1] << 2 * _NUMBER_BITS | ids[1:] << _NUMBER_BITS
                keys, times = held.setdefault(lang, ([], []))
                keys += [ids[one] << 2 * _NUMBER_BITS, pairs[two], pairs[three] | ids[three + 2]]
                times += [often[one], often[two], often[three]]
                size += len(one) + len(two) + len(three)
                if size > COUNTED_AT_ONCE or len(numbers) > 1 << _NUMBER_BITS - 1:
                    yield from rows(held, numbers)
                    numbers, held, size = _Numbers(), {}, 0
        yield from rows(held, numbers)

    return run


def _frequent_pairs(dictionary: DataFrame, least_count: int) -> np.ndarray:
    """The map of pairs that may occur ``least_count`` times: one bit for each value of their hash's last ``MAP_BITS`` bits."""
    pairs = dictionary.select("lang", "chunk", "times").mapInArrow(_count_pairs, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    at = F.col("pair").bitwiseAND((1 << MAP_BITS) - 1)
    bits = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(63).cast("int"))
    words = pairs.where(F.col("times") >= least_count).groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(bits).alias("bits"))

    def together(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        own = np.zeros(1 << _PAGE_BITS, np.int64)
        own[part.column("word").to_numpy() & (1 << _PAGE_BITS) - 1] = part.column("bits").to_numpy()
        return pa.table({"page": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([own.tobytes()], pa.binary())})

    out = np.zeros((1 << MAP_BITS - 6 - _PAGE_BITS, 1 << _PAGE_BITS), np.uint64)
    for row in words.groupBy(F.shiftright("word", _PAGE_BITS).alias("page")).applyInArrow(together, "page long, bits binary").collect():
        out[row["page"]] = np.frombuffer(row["bits"], np.uint64)
    return out.ravel()


def _scored(frequent: DataFrame) -> DataFrame:
    """(lang, phrase, words, a, l, r, score) of the phrases of two and three words, by their lowest-scoring cut."""
    cuts = frequent.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    for part, times, ends in (("first", "l", F.col("k")), ("rest", "r", F.col("k") - F.col("words"))):
        known = frequent.select(F.col("lang").alias("known_lang"), F.col("phrase").alias("known"), F.col("a").alias(times))
        cuts = cuts.withColumn(part, F.call_function("substring_index", "phrase", F.lit(" "), ends))
        cuts = cuts.join(known, (F.col("lang") == F.col("known_lang")) & (F.col(part) == F.col("known"))).drop("known_lang", "known", part)
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a).cast("decimal(31,0)"), l * r)
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(lowest).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def _first_of_each_language(scored: DataFrame, n: int, limit: int) -> DataFrame:
    """The ``limit`` best of ``n`` phrases by language, with their rank. Parts of a language are ranked first, so none is sorted in one task."""
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(max(1, math.isqrt(n // limit))))
    few = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("place") <= limit)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= limit)


def collocations(spark: SparkSession, docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_count: int = 10,
                 absorbed_percent: int = 50, per_language: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``per_language`` strongest phrases of two or three words of each language.

    Words end at spaces and tabs, A-Z count as lower case, and a phrase doesn't reach across ``. , ; : ! ?``
    or a line end. ``a`` is how often the phrase occurs, overlaps included, ``l`` and ``r`` how often its two parts do,
    ``n`` the words of its language, and ``score`` = a * a / (l * r) in whole millionths. A phrase of three words is cut
    where that is lowest. Phrases occur at least ``least_count`` times; one goes when a longer one that holds it occurs
    ``absorbed_percent`` as often or more. Ties go to more frequent phrases, then to smaller ones by their bytes.

    A null language counts as ``und``; null and empty texts have no words. Repeated rows count as often as they occur.
    Other columns don't matter. A table without frequent phrases gives an empty one.
    """
    scratch = Scratch(spark, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    parsed = texts.where("text is not null").mapInArrow(_parse, "lang string, chunk string, words long, times long")
    dictionary = scratch.keep(parsed.groupBy("lang", "chunk", "words").agg(F.sum("times").alias("times")))
    totals = scratch.keep(dictionary.groupBy("lang").agg(F.sum(F.col("words") * F.col("times")).alias("n")))

    counted = dictionary.mapInArrow(_count_phrases(_frequent_pairs(dictionary, least_count)), "lang string, phrase string, times long")
    frequent = scratch.keep(counted.groupBy("lang", "phrase").agg(F.sum("times").alias("a")).where(F.col("a") >= least_count)
                            .withColumn("words", F.size(F.split("phrase", " "))))
    scratch.drop(dictionary)

    within = frequent.where("words = 3").select("lang", F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    scored = scratch.keep(_scored(frequent).join(within, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < absorbed_percent * F.col("a"))))
    scratch.drop(frequent)
    ranked = _first_of_each_language(scored, scored.count(), per_language)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
