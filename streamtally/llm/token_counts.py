"""Exact token counts of whole texts, long ones in overlapping chunks.

A byte-level tokenizer always starts a new piece at a single space between two visible characters,
whatever stands around it. Such a place is a stable boundary: tokens before it don't depend on the
text behind it, nor the other way round. Long texts are encoded in chunks that overlap. Two
neighbouring chunks are spliced at a stable boundary that both encodings have in the overlap, and
the overlap is widened until there is one. Pieces between stable boundaries recur all the time, so
each task remembers how many tokens the library gave for them.
"""

from __future__ import annotations

import base64
import json
import os
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of a chunk, and by how many neighbouring chunks overlap at first.
CHUNK_CHARS, OVERLAP_CHARS = 16_384, 256
#: Pieces that a task remembers before it starts afresh, and the longest that it remembers.
_MEMORY, _MEMORY_CHARS = 1_000_000, 64

_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
_WIDE_SPACE = re.compile(r"\s\s")


#: How the tokenizers of ``.tiktoken`` rank files split a text before they merge bytes.
RANK_FILE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _json_lengths(path: str) -> Callable[[list[str]], list[int]]:
    """Token numbers of texts as the ``tokenizers`` library gives them."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or any(
            " " in t["content"] or t["lstrip"] or t["rstrip"] for t in spec.get("added_tokens", [])):
        raise ValueError("stable boundaries are proven for plain byte-level tokenizers only")
    return lambda texts: [len(e) for e in library.encode_batch_fast(texts, add_special_tokens=False)]


def _rank_lengths(path: str) -> Callable[[list[str]], list[int]]:
    """Token numbers of texts as the ``tiktoken`` library gives them; no string is special."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    library = tiktoken.Encoding("ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: [len(library.encode_ordinary(t)) for t in texts]


class Counter:
    """Counts the tokens of whole texts, without added special tokens."""

    def __init__(self, path: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        self.lengths = _rank_lengths(path) if path.endswith(".tiktoken") else _json_lengths(path)
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars
        self.known: dict[str, int] = {}

    def _pieces(self, text: str) -> list[str]:
        """``text`` cut at its stable boundaries; every piece but the first has lost its leading space."""
        return _BOUNDARY.split(text) if _WIDE_SPACE.search(text) else text.split(" ")

    def _counts(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece; a piece that follows another gets its leading space back."""
        known = self.known
        counts = list(map(known.get, pieces))
        counts[0] = self.lengths(pieces[:1])[0]
        if None in counts:
            new = list(dict.fromkeys(p for p, n in zip(pieces, counts, strict=True) if n is None))
            found = dict(zip(new, self.lengths([" " + p for p in new]), strict=True))
            counts = [found[p] if n is None else n for p, n in zip(pieces, counts, strict=True)]
            if len(known) > _MEMORY:
                known.clear()
            known.update((p, n) for p, n in found.items() if len(p) <= _MEMORY_CHARS)
        return counts

    def _encode(self, text: str, start: int, end: int) -> tuple[list[int], list[int]]:
        """Offsets in ``text`` of the stable boundaries in a chunk, after its start, and tokens before each and in all."""
        pieces = self._pieces(text[start:end])
        ends = list(accumulate(map(len, pieces), lambda at, n: at + 1 + n, initial=start - 1))
        return ends[1:-1], list(accumulate(self._counts(pieces)))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(text) <= self.chunk_chars:
            return sum(self._counts(self._pieces(text)))
        total, start, end = 0, 0, self.chunk_chars
        offsets, tokens = self._encode(text, start, end)
        spliced = 0  # tokens of this chunk that an earlier chunk has counted
        while end < len(text):
            overlap = self.overlap_chars
            while True:
                next_start = max(start, end - overlap)
                next_end = min(len(text), end + self.chunk_chars)
                next_offsets, next_tokens = self._encode(text, next_start, next_end)
                # The last visible place of a chunk may be a stable boundary only because the chunk ends there.
                shared = [x for x in offsets[bisect_left(offsets, next_start + 1):] if x < end - 1
                          and (k := bisect_left(next_offsets, x)) < len(next_offsets) and next_offsets[k] == x]
                if shared:
                    at = shared[len(shared) // 2]
                    total += tokens[bisect_left(offsets, at)] - spliced
                    spliced = next_tokens[bisect_left(next_offsets, at)]
                    start, end, offsets, tokens = next_start, next_end, next_offsets, next_tokens
                    break
                if next_start == start:  # nothing to splice at: this chunk grows
                    end = min(len(text), 2 * end - start)
                    offsets, tokens = self._encode(text, start, end)
                    if end == len(text):
                        break
                    overlap = self.overlap_chars
                    continue
                overlap *= 4
        return total + tokens[-1] - spliced


_counters: dict[tuple, Counter] = {}


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS, carry: tuple[str, ...] = ()) -> DataFrame:
    """(id, n_bytes, n_tokens) and the columns named in ``carry`` for every row of ``docs``.

    ``tokenizer`` is the path of a byte-level tokenizer that the driver can read, either in the JSON format
    of ``tokenizers`` or as a ``.tiktoken`` rank file; Spark ships the file to the executors. Counts hold for the whole text without begin, end
    or padding tokens; the strings of special tokens inside a text count as the library takes them by
    default. A null text counts as empty: 0 bytes, 0 tokens. Ids of any kind, null and repeated ones too,
    pass through, one output row per input row. An empty table gives an empty table. No shuffle.
    """
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (name, chunk_chars, overlap_chars)
        if key not in _counters:
            _counters[key] = Counter(SparkFiles.get(name), chunk_chars, overlap_chars)
        count = _counters[key].count
        for part in parts:
            tokens = pa.array([count(t.as_py()) for t in part.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), tokens], names=[*kept, "n_tokens"])

    lean = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       *(F.col(c).alias(f"carried_{k}") for k, c in enumerate(carry)), F.col(text_col).alias("text"))
    kept = lean.columns[:-1]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lean.schema.fields[:-1])
    counted = lean.mapInArrow(run, f"{schema}, n_tokens long")
    return counted.select("id", "n_bytes", "n_tokens", *(F.col(f"carried_{k}").alias(c) for k, c in enumerate(carry)))
