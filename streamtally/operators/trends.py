"""Per-key models over windowed totals: a trend forecast and a detector of departures.

Both work on sparse per-(key, window) rows, where a window with no rows means zero, without
building the dense key x window grid: sums over the missing windows are zero, so least squares
and running moments come straight from the rows present. All past windows count. Keys are
independent, so the work is a grouped aggregation (forecast) or a window over each key's time-ordered
windows, whose size is bounded by the time span, not by how many rows a hot key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trend_forecast(windowed: DataFrame, key: str, value: str, size_ms: int, horizon: int = 1) -> DataFrame:
    """Forecast ``value`` for the window ``horizon`` steps after the last window in the data.

    ``windowed`` has one row per ``key`` and ``window_start`` with that window's ``value``. Per key, a
    least-squares line is fitted to all windows from the first to the last of the data (missing windows
    count as zero) and extended; forecasts are clipped at zero. Output: ``key``, ``forecast_start``,
    ``forecast_end``, ``forecast``, ``last_value`` (the latest window's value) and ``history_total``.
    """
    size_us = int(size_ms) * 1000
    at = (F.unix_micros("window_start") / size_us).cast("long")
    y = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    per_key = windowed.withColumn("_at", at).groupBy(key).agg(
        F.sum(y).alias("_sy"), F.sum(F.col("_at") * y).alias("_say"), F.min("_at").alias("_first"), F.max("_at").alias("_last"),
        F.max_by(y, F.col("_at")).alias("_latest"))
    span = per_key.agg(F.min("_first").alias("_lo"), F.max("_last").alias("_hi"))
    n = (F.col("_hi") - F.col("_lo") + 1).cast("double")
    mean_x = (n - 1) / 2
    # Sum of (x - mean x) * y over that of (x - mean x) squared, x counting windows from the first.
    slope = F.when(n > 1, (F.col("_say") - (F.col("_lo") + mean_x) * F.col("_sy")) / (n * (n * n - 1) / 12)).otherwise(0.0)
    forecast = F.greatest(F.col("_sy") / n + slope * (n - 1 + horizon - mean_x), F.lit(0.0))
    start_us = (F.col("_hi") + horizon) * size_us
    return per_key.crossJoin(F.broadcast(span)).select(
        key, F.timestamp_micros(start_us).alias("forecast_start"), F.timestamp_micros(start_us + size_us).alias("forecast_end"),
        forecast.alias("forecast"), F.when(F.col("_last") == F.col("_hi"), F.col("_latest")).otherwise(0.0).alias("last_value"),
        F.col("_sy").alias("history_total"))


def departures(windowed: DataFrame, key: str, value: str, size_ms: int, threshold: float = 4.0,
               least_history: int = 120, least_value: float = 3.0) -> DataFrame:
    """Windows whose ``value`` is far above or below what the key's earlier windows lead to expect.

    The expected level is the mean of all windows since the key's first one (missing windows count as
    zero) and the spread their standard deviation; ``score = (value - mean) / sqrt(variance + 1)`` (the 1
    keeps sparse keys from scoring on noise). Rows with a score of ``threshold`` or more in either direction
    are returned with ``expected`` and ``score``, if the key has ``least_history`` earlier windows and the value
    or the expected one is at least ``least_value``. Windows without any row are not reported.
    """
    size_us = int(size_ms) * 1000
    earlier = Window.partitionBy(key).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    v = F.col(value).cast("double")
    known = windowed.withColumn("_at", (F.unix_micros("window_start") / size_us).cast("long")).withColumns({
        "_n": F.col("_at") - F.min("_at").over(earlier), "_s1": F.sum(v).over(earlier), "_s2": F.sum(v * v).over(earlier)})
    mean = F.col("_s1") / F.col("_n")
    variance = F.greatest(F.col("_s2") / F.col("_n") - mean * mean, F.lit(0.0))
    scored = known.where(F.col("_n") >= least_history).withColumns({"expected": mean, "score": (v - mean) / F.sqrt(variance + 1.0)})
    far = (F.abs("score") >= threshold) & (F.greatest(v, F.col("expected")) >= least_value)
    return scored.where(far).drop("_at", "_n", "_s1", "_s2")
