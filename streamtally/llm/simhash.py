"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Two 64-bit fingerprints that differ in at most ``2 r`` bits have a number between them that differs
from each in at most ``r`` bits. So every fingerprint stands for all numbers within half the radius,
and documents that share such a number are near copies. The numbers are dealt to tasks by some of
their bits: a fingerprint travels once to each bit pattern that its numbers can have there, and the
task makes the numbers of that pattern. That sends dozens of rows in place of thousands. Near copies
agree in most bits and crowd into few patterns, so crowded patterns are dealt on by further bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from streamtally.llm.common import Scratch
from streamtally.llm.components import components, local_components

BITS, SEED = 64, 42
#: Numbers that one task should hold at once, and at most twice as many; only the dealing depends on it, not the result.
NUMBERS_PER_TASK = 4_000_000
#: Further bits by which crowded patterns are dealt on at a time.
FURTHER_BITS = 8
#: Slots of the map that marks crowded patterns. Patterns of one slot are dealt on together, so its size never grows.
CROWD_SLOTS = 1 << 20
#: Words after which the texts so far are fingerprinted together.
_WORDS_TOGETHER = 50_000
#: The constants of XXH64.
_PRIMES = tuple(map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)))


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 of each span of ``data``, as the library gives it; short spans are hashed together."""
    p1, p2, p3, p4, p5 = _PRIMES
    lengths = ends - starts
    padded = np.frombuffer(data + bytes(8), dtype=np.uint8)
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    hashes = np.uint64(SEED) + p5 + lengths.astype(np.uint64)
    for k in range(3):
        some = np.flatnonzero(lengths >= 8 * k + 8)
        hashes[some] = _turned(hashes[some] ^ _turned(eights[starts[some] + 8 * k] * p2, 31) * p1, 27) * p1 + p4
    some = np.flatnonzero(lengths & 4)
    hashes[some] = _turned(hashes[some] ^ (eights[starts[some] + (lengths[some] & ~7)] & np.uint64(0xFFFFFFFF)) * p1, 23) * p2 + p3
    for k in range(3):
        some = np.flatnonzero(lengths & 3 > k)
        hashes[some] = _turned(hashes[some] ^ padded[starts[some] + (lengths[some] & ~3) + k] * p5, 11) * p1
    hashes = (hashes ^ hashes >> np.uint64(33)) * p2
    hashes = (hashes ^ hashes >> np.uint64(29)) * p3
    hashes ^= hashes >> np.uint64(32)
    some = np.flatnonzero(lengths >= 32)
    spans = zip(starts[some].tolist(), ends[some].tolist(), strict=True)
    hashes[some] = np.frombuffer(b"".join([xxhash.xxh64_digest(data[a:b], SEED) for a, b in spans]), dtype=">u8")
    return hashes


def _prints_together(texts: list[list[bytes]], shingle_words: int) -> np.ndarray:
    """SimHash of each text, given as its words, of which there are some."""
    data = b" ".join([w for words in texts for w in words])
    spaces = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == ord(" "))
    starts, ends = np.concatenate(([0], spaces + 1)), np.concatenate((spaces, [len(data)]))
    n_words = np.array([len(words) for words in texts])
    width = np.minimum(n_words, shingle_words)
    n = n_words - width + 1
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    first = place + np.repeat(np.cumsum(n_words) - n_words, n)
    hashes = hash_spans(data, starts[first], ends[first + np.repeat(width, n) - 1])
    # Every eighth bit is counted in a byte of its own, which holds the sum of up to 255 hashes.
    groups = np.flatnonzero(place % 255 == 0)
    of_text = np.flatnonzero(place[groups] == 0)
    ones = np.empty((len(texts), BITS // 8, 8), dtype=np.int64)
    for k in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(k) & np.uint64(0x0101010101010101), groups)
        ones[:, :, k] = np.add.reduceat(sums.view(np.uint8).reshape(-1, BITS // 8).astype(np.int64), of_text, axis=0)
    return np.packbits(2 * ones.reshape(-1, BITS) > n[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(texts: Iterable[str | None], shingle_words: int) -> np.ndarray:
    """SimHash of each text: a bit is 1 if more than half of the shingle hashes have it.

    A-Z count as lower case and words end at ASCII white space. A text of fewer words is one shingle;
    one without words has fingerprint 0. Texts are taken together up to ``_WORDS_TOGETHER`` words.
    """
    prints: list[np.ndarray] = []
    waiting: list[list[bytes]] = []
    n_waiting = 0

    def take() -> None:
        found, filled = np.zeros(len(waiting), dtype=np.uint64), [k for k, words in enumerate(waiting) if words]
        if filled:
            found[filled] = _prints_together([waiting[k] for k in filled], shingle_words)
        prints.append(found)
        waiting.clear()

    for text in texts:
        waiting.append((text or "").encode("utf-8", "surrogatepass").lower().split())
        n_waiting += len(waiting[-1])
        if n_waiting >= _WORDS_TOGETHER:
            take()
            n_waiting = 0
    take()
    return np.concatenate(prints)


def _flips(bits: list[int], most: int) -> list[np.ndarray]:
    """For k = 0..most: the masks that flip exactly k of ``bits``."""
    return [np.array([sum(1 << b for b in chosen) for chosen in combinations(bits, k)], dtype=np.uint64)
            for k in range(most + 1)]


def _slots(patterns: np.ndarray, n: int) -> np.ndarray:
    """The slot of each pattern in a map of ``n`` slots."""
    return (patterns * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(n)


def deal_numbers(prints: DataFrame, reach: int) -> tuple[DataFrame, list[list[int]]]:
    """The ``fingerprint``s dealt to the bit patterns of the numbers within ``reach`` bits of them, and the bits dealt at each depth.

    A row (depth, pattern, used, node, fingerprint) stands for the numbers that have ``pattern`` in the
    bits dealt down to ``depth``, where ``used`` bits differ from the fingerprint. Each number belongs to
    one pattern. Crowded patterns are marked in a map of ``CROWD_SLOTS`` slots for each depth. A pattern that shares
    the slot of a crowded one is dealt on as well, which costs rows but changes no result.
    """
    numbers = prints.count() * sum(math.comb(BITS, k) for k in range(reach + 1))
    n_first = min(24, max(8, math.ceil(math.log2(max(1, numbers / NUMBERS_PER_TASK)))))
    dealt = [[round(i * BITS / n_first) for i in range(n_first)]]
    rest = [b for b in range(BITS) if b not in dealt[0]]
    crowded: list[np.ndarray] = []
    n_slots = CROWD_SLOTS

    def deal(own: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For each depth: (index in ``own``, used, pattern) of the rows that end there."""
        at, used, pattern = np.arange(len(own)), np.zeros(len(own), dtype=np.int8), np.zeros(len(own), dtype=np.uint64)
        for depth, bits in enumerate(dealt):
            mask, flips, rows = np.uint64(sum(1 << b for b in bits)), _flips(bits, reach), []
            for spent in range(reach + 1):
                here = np.flatnonzero(used == spent)
                for more, masks in enumerate(flips[:reach - spent + 1]):
                    found = ((pattern[here] | own[at[here]] & mask)[:, None] ^ masks).ravel()
                    rows.append((np.repeat(at[here], len(masks)), np.full(len(found), spent + more, dtype=np.int8), found))
            at, used, pattern = (np.concatenate(x) for x in zip(*rows, strict=True))
            on = crowded[depth][_slots(pattern, n_slots)] if depth < len(crowded) else np.zeros(len(at), dtype=bool)
            yield at[~on], used[~on], pattern[~on]
            at, used, pattern = at[on], used[on], pattern[on]

    def slices(parts: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        for part in parts:
            for start in range(0, len(part), 2000):
                some = part.iloc[start:start + 2000]
                yield some, some["fingerprint"].to_numpy().view(np.uint64)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free = BITS - sum(map(len, dealt))
        made = np.array([sum(math.comb(free, k) for k in range(reach - spent + 1)) for spent in range(reach + 1)])
        for _, own in slices(parts):
            *_, (_, used, pattern) = deal(own)
            patterns, place = np.unique(pattern, return_inverse=True)
            yield pd.DataFrame({"pattern": patterns.view(np.int64), "n": np.bincount(place, made[used], len(patterns)).astype(np.int64)})

    def mark(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"slot": np.unique(_slots(part["pattern"].to_numpy().view(np.uint64), n_slots)).astype(np.int32)})

    def spread(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some, own in slices(parts):
            for depth, (at, used, pattern) in enumerate(deal(own)):
                yield pd.DataFrame({"depth": np.int8(depth), "pattern": pattern.view(np.int64), "used": used,
                                    "node": some["node"].to_numpy()[at], "fingerprint": own[at].view(np.int64)})

    lean = prints.select("node", "fingerprint")
    while rest:
        full = lean.mapInPandas(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).where(F.col("n") > 2 * NUMBERS_PER_TASK)
        slots = full.mapInPandas(mark, "slot int").distinct().toPandas()["slot"].to_numpy()
        if not len(slots):
            break
        marked = np.zeros(n_slots, dtype=bool)
        marked[slots] = True
        crowded.append(marked)
        dealt.append(rest[:FURTHER_BITS])
        rest = rest[FURTHER_BITS:]
    return lean.mapInPandas(spread, "depth byte, pattern long, used byte, node long, fingerprint long"), dealt


def near_links(spark: SparkSession, prints: DataFrame, max_bits: int, scratch: Scratch) -> DataFrame:
    """Links (high, low) that connect the ``node``s whose ``fingerprint``s differ in up to ``max_bits`` bits.

    Fingerprints must be distinct. Nodes within the radius of each other are always connected, some
    of them through others, so groups of near copies don't give all their pairs.

    Each number ties its owners to the closest one. That one is within the radius of all others if it differs
    from the number in at most half the radius, rounded down, as one of two linked fingerprints always does.
    """
    half = math.ceil(max_bits / 2)
    spread, dealt = deal_numbers(prints, half)

    def meet(part: pd.DataFrame) -> pd.DataFrame:
        own, used = part["fingerprint"].to_numpy().view(np.uint64), part["used"].to_numpy()
        known = [b for bits in dealt[:part["depth"].iloc[0] + 1] for b in bits]
        pattern, inner = np.uint64(sum(1 << b for b in known)), _flips([b for b in range(BITS) if b not in known], half)
        numbers, owner, away = [], [], []
        for spent in range(half + 1):
            at = np.flatnonzero(used == spent)
            masks = np.concatenate(inner[:half - spent + 1])
            numbers.append(((own[at] & ~pattern)[:, None] ^ masks).ravel())
            owner.append(np.repeat(at.astype(np.int32), len(masks)))
            if max_bits % 2:
                away.append(np.tile(np.bitwise_count(masks) + np.uint8(spent), len(at)))
        numbers, owner = np.concatenate(numbers), np.concatenate(owner)
        # Most numbers have one owner. Sorting them alone is quick, and leaves few to sort with their owners.
        ranked = np.sort(numbers)
        shared = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
        if not len(shared):
            return pd.DataFrame({"high": [], "low": []}, dtype=np.int64)
        some = np.flatnonzero(shared[np.minimum(np.searchsorted(shared, numbers), len(shared) - 1)] == numbers)
        numbers, owner = numbers[some], owner[some]
        # With an even radius all owners of a number are within reach of each other, so any can stand first.
        order = np.lexsort((np.concatenate(away)[some], numbers)) if away else np.argsort(numbers)
        numbers, owner = numbers[order], owner[order]
        same = np.concatenate(([False], numbers[1:] == numbers[:-1]))
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(numbers))))
        pairs = np.unique(np.stack((owner[first[same]], owner[same]), axis=1), axis=0)
        a, b = pairs[:, 0], pairs[:, 1]
        near = np.bitwise_count(own[a] ^ own[b]) <= max_bits
        nodes = part["node"].to_numpy()
        label = local_components(len(nodes), a[near], b[near])
        linked = label != np.arange(len(nodes))
        return pd.DataFrame({"high": nodes[linked], "low": nodes[label[linked]]})

    return scratch.keep(spread.groupBy("depth", "pattern").applyInPandas(meet, "high long, low long").distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or fewer; ``component_id``
    is the smallest id that links reach. Ids are integers. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Rows without an id get a fingerprint and a null
    component, and link nothing. Rows that share an id are each compared by their own text, and
    links through one are links through the other. Only the id and the text are read, so other
    columns can have any name. An empty table gives an empty table.
    """
    scratch = Scratch(spark, "simhash")

    def prints_of(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"id": part["id"], "fingerprint": fingerprints(part["text"], shingle_words).view(np.int64)})

    lean = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = scratch.keep(lean.mapInPandas(prints_of, "id long, fingerprint long"))
    known = prints.where("id is not null")
    distinct = scratch.keep(known.groupBy("fingerprint").agg(F.min("id").alias("node")))
    shared = known.groupBy("id").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a <> b")
    links = near_links(spark, distinct, max_bits, scratch)
    # Rows of one id with different texts tie their fingerprints together.
    tied = known.join(shared.select("id"), "id", "left_semi").join(distinct, "fingerprint").select(
        F.greatest("id", "node").alias("high"), F.least("id", "node").alias("low"))
    found = components(links.unionByName(tied), scratch)
    placed = scratch.keep(distinct.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")))
    scratch.drop(distinct, links)
    return prints.join(placed, "fingerprint", "left").select(
        "id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_first_of_each(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near copies, that of the smallest id.

    Of rows that share this id, one stays. Rows without an id belong to no group and all stay.
    """
    groups = near_duplicates(spark, docs, id_col, text_col, shingle_words, max_bits)
    first = groups.where("id = component_id").select(F.col("id").alias("first_id")).distinct()
    own = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"))
    known = own.where("id is not null").join(first.hint("shuffle_hash"), F.col("id") == F.col("first_id"), "left_semi")
    one = known.withColumn("n", F.row_number().over(Window.partitionBy("id").orderBy("version"))).where("n = 1")
    return one.select("row.*").unionByName(own.where("id is null").select("row.*"))
