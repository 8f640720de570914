"""Data-quality operators: required-field checks and lateness against a watermark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.time import id_block
from streamtally.operators.prefix import running_aggregate


def first_missing(required: Sequence[str]):
    """Column: ``'null_<field>'`` for the first of ``required`` that is null, else null."""
    reason = F.lit(None).cast("string")
    for field in reversed(list(required)):
        reason = F.when(F.col(field).isNull(), F.lit(f"null_{field}")).otherwise(reason)
    return reason


def split_by_required(df: DataFrame, required: Sequence[str], reason: str = "reason") -> DataFrame:
    """Add ``reason`` (null when the row is valid) and ``table``: ``'clean'`` or ``'quarantine'``.

    Writing the result partitioned by ``table`` stores the clean and the quarantined rows in one
    pass over the input.
    """
    checked = df.withColumn(reason, first_missing(required))
    return checked.withColumn("table", F.when(F.col(reason).isNull(), "clean").otherwise("quarantine"))


def late_by_watermark(df: DataFrame, partition: str, offset: str, ts: str, delay_ms: int = 0,
                      block_size: int = 1 << 16) -> DataFrame:
    """Rows whose ``ts`` is before the watermark of their log partition.

    Within a partition rows arrive in ``offset`` order; a row's watermark is the greatest ``ts``
    of earlier rows minus ``delay_ms`` (the first row has none). Output adds ``lateness_ms``, how far
    the row is behind the greatest earlier ``ts``, in whole milliseconds rounded down. A topic has
    few partitions, so each is cut into offset blocks to keep the running maximum parallel.
    """
    ran = running_aggregate(df, [partition], [offset], id_block(offset, block_size), ts, fn="max",
                            before="_max_before")
    behind_us = F.unix_micros(F.col("_max_before")) - F.unix_micros(F.col(ts))
    late = ran.where(behind_us > F.lit(int(delay_ms) * 1000))
    return late.withColumn("lateness_ms", F.floor(behind_us / 1000).cast("long")).drop("_max_before")
