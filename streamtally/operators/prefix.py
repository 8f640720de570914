"""Running (prefix) aggregates per key that survive hot keys.

A running total is ``sum(value) OVER (PARTITION BY key ORDER BY ...)``, but that window puts every
row of a key in one task: a key holding a third of the data would run on one core. Here the rows
of each key are cut into *blocks* by a column that never decreases along the order: a range of rows
(``cut_by_rows``) or of ids. The job then

1. shuffles the rows once by (key, block) and computes the running value inside each block with
   a window whose partitions are bounded by the block size;
2. sums each (key, block) with a partial/final aggregation (map-side combine, small shuffle);
3. turns the per-block sums into "everything before this block" with a window over the
   per-block rows, which are few per key;
4. adds each block's offset through an equi-join on (key, block), shuffling only the small
   per-block side.

The result equals the plain window for any block choice; the block size only trades task size
against the number of per-block rows. Nulls follow SQL: they add nothing, and a total is null
until the first non-null value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.session import work_path
from streamtally.sinks.tables import remove_table, save_and_load

_BLOCK = "_prefix_block"
# Column with the block numbers that ``cut_by_rows`` gives.
ROW_BLOCK = "_row_block"
# Most rows of a block on average, and the least for which another task is worth starting.
BLOCK_ROWS, LEAST_ROWS = 1 << 19, 20_000


def even_tasks(spark: SparkSession, rows: int) -> int:
    """How many tasks share ``rows``: one per core if they are worth it, and more once a task would get over ``BLOCK_ROWS``."""
    return max(1, -(-rows // BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, rows // LEAST_ROWS))


def cut_by_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], path: str | None = None,
                blocks: int | None = None) -> DataFrame:
    """``df`` with a block number for ``running_aggregate`` that bounds the rows of a block.

    Rows are sorted into ranges of similar size by key and order, so a key with many rows spans many
    ranges however close together in time they are. The table is stored (at ``path``, by default in the
    work folder), because a range must hold the same rows each time it is read. ``blocks`` is their number; by default
    it grows with the rows, so that a block stays below ``BLOCK_ROWS`` or so.
    """
    spark, path = df.sparkSession, path or work_path(df.sparkSession, "row_blocks")
    # Finding the ranges reads the rows once more, which may be costly to make.
    rows = save_and_load(spark, df, f"{path}/rows")
    ranged = rows.repartitionByRange(blocks or even_tasks(spark, rows.count()), *(F.col(c) for c in (*keys, *order)))
    cut = save_and_load(spark, ranged.withColumn(ROW_BLOCK, F.spark_partition_id().cast("long")), f"{path}/blocks")
    remove_table(spark, f"{path}/rows")
    return cut


def _combine(fn: str, a: Column, b: Column) -> Column:
    if fn == "sum":
        return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    return F.greatest(a, b)


def _agg(fn: str, c: Column) -> Column:
    return F.sum(c) if fn == "sum" else F.max(c)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    value: Column | str,
    *,
    fn: str = "sum",
    through: str | None = None,
    before: str | None = None,
    first_of: dict[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates of ``value`` per ``keys`` in ``order``.

    ``fn`` is ``"sum"`` or ``"max"``. ``through`` names the column that includes the current row,
    ``before`` the one that covers only earlier rows. ``block`` must not decrease along ``order``
    within a key, and ``order`` must be a total order within a key for the result to be
    deterministic. ``first_of`` maps output names to columns whose value on the key's first row
    (in ``order``) is copied to every row of the key.
    """
    if fn not in ("sum", "max"):
        raise ValueError(f"unsupported running aggregate {fn!r}")
    keys = list(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    value_col = F.col(value) if isinstance(value, str) else value
    first_of = first_of or {}

    rows = df.withColumn(_BLOCK, block).withColumn("_prefix_value", value_col)

    # Running values inside each (key, block): the one shuffle of the full rows.
    in_block = Window.partitionBy(*keys, _BLOCK).orderBy(*order_cols)
    # Each block of ``cut_by_rows`` is a file. With as many tasks as files a task sorts about one block; Spark would
    # put blocks together by their compressed size, which may be many rows.
    files = len(df.inputFiles())
    many = files > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(files, *keys, _BLOCK) if files and (many or ROW_BLOCK in df.columns) else rows
    local = dealt.withColumn("_local_through", _agg(fn, F.col("_prefix_value")).over(
        in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if before:
        local = local.withColumn("_local_before", _agg(fn, F.col("_prefix_value")).over(
            in_block.rowsBetween(Window.unboundedPreceding, -1)))

    # Per-block totals: a partial/final aggregation, so only one small row per (key, block) and
    # task crosses the shuffle. Catalyst plans it straight from the input rows (the window's
    # outputs are not needed here), so an expensive input is evaluated once per branch; jobs with
    # such inputs write them to a table first.
    block_aggs = [_agg(fn, F.col("_prefix_value")).alias("_block_total")]
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    for out, src in first_of.items():
        block_aggs.append(F.min_by(F.col(src), order_struct).alias(f"_first_{out}"))
    per_block = rows.groupBy(*keys, _BLOCK).agg(*block_aggs)

    over_blocks = Window.partitionBy(*keys).orderBy(_BLOCK)
    offsets = per_block.withColumn(
        "_block_before",
        _agg(fn, F.col("_block_total")).over(over_blocks.rowsBetween(Window.unboundedPreceding, -1)),
    )
    for out in first_of:
        offsets = offsets.withColumn(
            out, F.first(F.col(f"_first_{out}")).over(
                over_blocks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    offsets = offsets.select(*keys, _BLOCK, "_block_before", *first_of.keys())

    out = local.join(offsets, on=[*keys, _BLOCK], how="inner")
    if through:
        out = out.withColumn(through, _combine(fn, F.col("_block_before"), F.col("_local_through")))
    if before:
        out = out.withColumn(before, _combine(fn, F.col("_block_before"), F.col("_local_before")))
    return out.drop(_BLOCK, "_prefix_value", "_block_before", "_local_through", "_local_before")
