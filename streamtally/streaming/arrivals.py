"""Joins of two streams within tumbling windows, right for any split and any lateness.

Both inputs are landed by time. Each micro-batch's new rows are joined with the landed rows of the
windows they fall in, so every pair comes out once, with the later of its two rows, and the join keeps
no state in memory. Copies of a message are recognised in the landed rows of its time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.time import time_block
from streamtally.operators.prefix import even_tasks
from streamtally.session import work_path
from streamtally.sinks.tables import PartedTable, remove_table, save_and_load
from streamtally.streaming.sinks import each_batch

_HOUR_MS = 3_600_000
# Column with the micro-batch that has landed a row.
ARRIVED = "_arrived"


def landed_tables(left: DataFrame, right: DataFrame, size_ms: int, root: str) -> dict[str, PartedTable]:
    """The tables below ``root`` in which ``land_arrivals`` keeps the rows of both streams, with ``ARRIVED``.

    They are parted by the hour, or by as many whole windows of ``size_ms`` as fill one.
    """
    return {side: PartedTable(frame.sparkSession, f"{root}/{side}", T.StructType([*frame.schema.fields, T.StructField(ARRIVED, T.StringType())]),
                              time_block("ts", size_ms * -(-_HOUR_MS // size_ms))) for side, frame in (("left", left), ("right", right))}


def land_arrivals(left: DataFrame, right: DataFrame, keys: tuple[Sequence[str], Sequence[str]], size_ms: int, root: str,
                  store: Callable[[str, dict[str, PartedTable], dict[str, list[int]], int], None], every: str | None = None) -> None:
    """Land the rows of two streams, each message once, and call ``store`` after each micro-batch.

    Both streams have a time ``ts``; ``keys`` name a message of either. ``store`` gets the name of the micro-batch, the
    landed tables, the parts of each that have new rows and the latest time in it, in microseconds.
    """
    spark = left.sparkSession
    landed = landed_tables(left, right, size_ms, root)
    both = left.select(F.struct("*").alias("left"), F.lit(None).cast(right.schema).alias("right")).unionByName(
        right.select(F.lit(None).cast(left.schema).alias("left"), F.struct("*").alias("right")))

    def step(batch: DataFrame, name: str) -> None:
        path = work_path(spark, "arrivals")
        rows = save_and_load(spark, batch, path)
        hours, latest = {}, []
        for (side, table), key in zip(landed.items(), map(list, keys), strict=True):
            own = rows.where(F.col(side).isNotNull()).select(f"{side}.*")
            spans = own.groupBy(table.part.alias("hour")).agg(F.max(F.unix_micros("ts")).alias("latest"), F.count("*").alias("rows")).collect()
            hours[side] = [r["hour"] for r in spans]
            latest += [r["latest"] for r in spans]
            table.tidy(hours[side], name)
            # As many tasks as the rows ask for, since each keeps its rows in memory to find copies.
            dealt = own.repartition(even_tasks(spark, sum(r["rows"] for r in spans)), *key)
            new = dealt.dropDuplicates(key).join(table.read(hours[side], name).select(*key), key, "left_anti")
            table.add(name, new.withColumn(ARRIVED, F.lit(name)))
        store(name, landed, hours, max(latest, default=0))
        remove_table(spark, path)

    each_batch(both, step, f"{root}/checkpoint", every=every)


def pair_arrivals(left: DataFrame, right: DataFrame, keys: tuple[Sequence[str], Sequence[str]], size_ms: int,
                  pair: Callable[[DataFrame, DataFrame], DataFrame], root: str, store: Callable[[str, DataFrame], None],
                  every: str | None = None) -> None:
    """Hand the pairs that ``pair`` finds between two streams to ``store``, with the name of each micro-batch.

    ``pair`` joins two frames within windows of ``size_ms``; the rest is as in ``land_arrivals``. A micro-batch is stored
    once, and reads the landed rows of its own hours, whatever came before.
    """
    def step(name: str, landed: dict[str, PartedTable], hours: dict[str, list[int]], _: int) -> None:
        new = {side: table.read_batch(name, hours[side]).drop(ARRIVED) for side, table in landed.items()}
        old_left, old_right = (landed[side].read(hours[other], name).drop(ARRIVED) for side, other in (("left", "right"), ("right", "left")))
        store(name, pair(new["left"], new["right"].unionByName(old_right)).unionByName(pair(old_left, new["right"])))

    land_arrivals(left, right, keys, size_ms, root, step, every)
