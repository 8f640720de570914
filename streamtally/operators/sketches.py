"""Approximate summaries that merge across partitions.

* Distinct counts use HyperLogLog sketches (Apache DataSketches, ``hll_sketch_agg``): a few KB per
  group whatever the data size, exact while a group has few distinct values, and mergeable, so a
  window's count is built from per-partition sketches.
* Quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna summaries, also mergeable); with
  accuracy ``a`` the rank error is at most ``n / a``.
* Heavy hitters are counted exactly with a partial/final aggregation: only one row per key and
  partition crosses the shuffle, which is already the size a sketch would have to reach to keep
  the same error bound, and the reported counts carry no error at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(col: Column | str, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-null values (relative standard error about 0.8% at 14).

    The sketch ignores empty strings; map them to a non-empty value first if they count.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def quantiles(col: str, probabilities: Sequence[float], accuracy: int = 10_000) -> Column:
    """Array of approximate quantiles of ``col``, each a value of the column."""
    return F.percentile_approx(F.col(col), list(probabilities), accuracy)


def heavy_hitters(df: DataFrame, key: str, fraction: float, out: str = "count") -> DataFrame:
    """Keys making up at least ``fraction`` of the non-null-key rows, with their counts.

    The total is the sum of the counts, so the rows are read once, and broadcast as one row.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))
    total = counts.agg(F.sum(out).alias("_n")).withColumn("_one", F.lit(1))
    return (counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .where(F.col(out) >= F.lit(fraction) * F.col("_n")).select(key, out))
