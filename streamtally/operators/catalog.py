"""Latest version per key: the catalog a republishing feed converges to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, fields: Sequence[str], order: Sequence[str],
                   count_as: str | None = None) -> DataFrame:
    """One row per ``key``: ``fields`` of the row with the greatest ``order``.

    ``max_by`` is a partial/final aggregate, so a key republished millions of times is reduced on
    every partition before the shuffle. ``count_as`` adds the number of rows per key.
    """
    aggs = [F.max_by(F.struct(*fields), F.struct(*order)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"_latest.{f}").alias(f) for f in fields], *([count_as] if count_as else []))
