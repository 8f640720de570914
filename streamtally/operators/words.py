"""Word-count operators: tokens, totals, running counts and per-window counts.

All of them take a DataFrame with a text column and work the same on batch and streaming input
where Spark allows it. Counting is a partial/final aggregation, so a very common word is summed
on every partition before one small row per word and partition is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import NON_WORD, split_raw, trim_tokens
from streamtally.functions.time import id_block, window_end, window_start
from streamtally.operators.prefix import running_aggregate


def tokens(df: DataFrame, text: str, keep: Sequence[str] = (), pattern: str = NON_WORD,
           position: str | None = "position", word: str = "word") -> DataFrame:
    """One row per token of ``text``: the ``keep`` columns, the 0-based ``position`` and ``word``.

    Rows whose text yields no token (null, or delimiters only) give no rows. The split is a
    projection of its own, so each text is split once however often the trimming reads it.
    """
    parts = df.select(*keep, split_raw(F.col(text), pattern).alias("_parts"))
    arr = trim_tokens("_parts")
    if position:
        return parts.select(*keep, F.posexplode(arr).alias(position, word))
    return parts.select(*keep, F.explode(arr).alias(word))


def word_count(df: DataFrame, text: str, pattern: str = NON_WORD) -> DataFrame:
    """``(word, count)``: occurrences of each distinct token over all rows of ``df``."""
    return (tokens(df, text, position=None, pattern=pattern)
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def windowed_word_count(df: DataFrame, text: str, ts: str, size_ms: int = 30_000,
                        pattern: str = NON_WORD, windows=None) -> DataFrame:
    """``(window_start, window_end, word, count)`` per epoch-aligned tumbling window of ``ts``.

    A row belongs to the window holding its ``ts`` however late it arrives; null ``ts`` rows are
    skipped. ``windows=functions.time.tumbling`` groups by Spark's window struct instead of plain
    arithmetic bounds: on a stream with a watermark that struct carries the event-time tag, which
    lets Spark emit closed windows and drop them from its state.
    """
    if windows is not None:
        timed = df.where(F.col(ts).isNotNull()).select(windows(ts, size_ms).alias("_w"), text)
        counted = (tokens(timed, text, keep=["_w"], position=None, pattern=pattern)
                   .groupBy("_w", "word").agg(F.count(F.lit(1)).alias("count")))
        return counted.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                              "word", "count")
    timed = df.where(F.col(ts).isNotNull()).select(
        window_start(ts, size_ms).alias("window_start"), window_end(ts, size_ms).alias("window_end"), text)
    return (tokens(timed, text, keep=["window_start", "window_end"], position=None, pattern=pattern)
            .groupBy("window_start", "window_end", "word").agg(F.count(F.lit(1)).alias("count")))


def running_word_count(df: DataFrame, text: str, line: str, pattern: str = NON_WORD,
                       block_size: int = 1 << 14) -> DataFrame:
    """One row per token occurrence: ``line``, ``position``, ``word`` and ``count`` so far.

    Occurrences are ordered by ``line`` (an increasing line id) then position. Lines are cut into
    blocks of ``block_size`` ids so that a word making up much of the text is still counted by
    many tasks (see ``operators.prefix``).
    """
    occ = tokens(df, text, keep=[line], pattern=pattern)
    counted = running_aggregate(
        occ, keys=["word"], order=[line, "position"], block=id_block(line, block_size),
        value=F.lit(1).cast("long"), fn="sum", through="count")
    return counted.select(line, F.col("position").cast("int").alias("position"), "word", "count")
