"""Tumbling-window aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.time import tumbling


def tumbling_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per epoch-aligned ``[start, end)`` window of ``ts`` and ``keys``.

    Output: ``window_start``, ``window_end``, the keys, then ``aggs``. Null ``ts`` rows have no
    window and are skipped. On a stream with a watermark the windows are emitted once closed
    (append mode) or as they change (update mode).
    """
    grouped = df.groupBy(tumbling(ts, size_ms).alias("w"), *keys).agg(*aggs)
    names = [c for c in grouped.columns if c != "w"]
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *names)
