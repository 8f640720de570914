"""Time columns: tumbling windows, blocks and clock stamps.

Tumbling windows are epoch-aligned and half-open, ``[start, start + size)``, so a row exactly on a
boundary belongs to the next window. They are computed from integer microseconds, which keeps
them plain codegen'd arithmetic and identical on batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` milliseconds holding ``ts``."""
    size_us = int(size_ms) * 1000
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def window_end(ts: Column | str, size_ms: int) -> Column:
    """End (exclusive) of the tumbling window of ``size_ms`` milliseconds holding ``ts``."""
    size_us = int(size_ms) * 1000
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)) + F.lit(size_us))


def _floor_div(value: Column, divisor: int) -> Column:
    """Exact ``floor(value / divisor)`` for BIGINT ``value``, in integer arithmetic.

    ``value - pmod(value, divisor)`` is a multiple of ``divisor``, so the integral division
    ``div`` is exact and rounds down for negative values too.
    """
    d = F.lit(int(divisor)).cast("long")
    return F.call_function("div", value - F.pmod(value, d), d)


def time_block(ts: Column | str, block_ms: int) -> Column:
    """Integer block number of ``ts`` for blocks of ``block_ms``; grows with time.

    Used to split a hot key's ordered rows into bounded pieces (see ``operators.prefix``).
    """
    return _floor_div(F.unix_micros(_col(ts)), int(block_ms) * 1000)


def id_block(ident: Column | str, block_size: int) -> Column:
    """Integer block number of an increasing id, ``floor(id / block_size)``."""
    return _floor_div(_col(ident).cast("long"), block_size)


def stamp_clock(df, column: str = "ts"):
    """Stamp each row with the clock time at which the query processes it.

    On a stream the value is fixed per micro-batch (``current_timestamp`` is evaluated once per
    batch), which is ingestion/processing time as long as the trigger is short against the window.
    """
    return df.withColumn(column, F.current_timestamp())


def tumbling(ts: Column | str, size_ms: int) -> Column:
    """Spark's window struct ``(start, end)`` for tumbling windows of ``size_ms``.

    Prefer this on streams: Spark tracks the event-time watermark through it, which lets
    windowed aggregations emit closed windows and window joins drop state that can no longer
    match. Its bounds equal ``window_start`` and ``window_end``.
    """
    return F.window(_col(ts), f"{int(size_ms)} milliseconds")
