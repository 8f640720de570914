"""Blocked running aggregates equal the plain analytic window, whatever the block size."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamtally.operators import prefix
from streamtally.operators.messages import distinct_messages
from streamtally.operators.prefix import ROW_BLOCK, cut_by_rows, running_aggregate

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.integers(1, 7))
def test_sum_and_max_match_window(spark, rows, block_size):
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], "k STRING, o BIGINT, v BIGINT")
    got = running_aggregate(df, ["k"], ["o"], F.floor(F.col("o") / block_size), "v", fn="sum",
                            through="s", before="b", first_of={"first_v": "v"})
    got = running_aggregate(got, ["k"], ["o"], F.floor(F.col("o") / block_size), "v", fn="max", through="m")
    w = Window.partitionBy("k").orderBy("o")
    want = df.select(
        "k", "o", "v",
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("b"),
        F.first("v").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("first_v"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"))
    cols = ["k", "o", "v", "s", "b", "first_v", "m"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(map(tuple, want.select(*cols).collect()), key=repr)


def test_hot_key_is_spread_over_tasks(spark):
    # One key holds a third of the rows. The full rows are shuffled by (key, block), so the hot
    # key's rows land in as many shuffle partitions as it has blocks, not in one.
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string")))
        .alias("k"), F.col("id").alias("o"), F.lit(1).cast("long").alias("v"))
    out = running_aggregate(df, ["k"], ["o"], F.floor(F.col("o") / 1000), "v", fn="sum", through="s")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert any("hashpartitioning(k#" in line and "_prefix_block" in line and "Exchange" in line
               for line in plan.splitlines())
    rows = out.where(F.col("k") == "hot").select("o", "s").collect()
    assert len({r.o // 1000 for r in rows}) == 30
    assert all(r.s == r.o // 3 + 1 for r in rows)


def test_one_busy_minute_is_spread_over_blocks(spark):
    """One song has most plays, all within a minute, so only a bound on rows can split them."""
    n = 20_000
    df = spark.range(n).selectExpr("if(id % 10 < 8, 0, id % 97) AS k", "timestamp_millis(id * 60000 div 20000) AS ts", "id AS o", "1L AS v")
    cut = cut_by_rows(df, ["k"], ["ts", "o"], blocks=16)
    sizes = {r[ROW_BLOCK]: r["count"] for r in cut.where("k = 0").groupBy(ROW_BLOCK).count().collect()}
    assert len(sizes) >= 10 and max(sizes.values()) < n / 8
    ran = running_aggregate(cut, ["k"], ["ts", "o"], F.col(ROW_BLOCK), "v", through="s").where("k = 0").orderBy("o")
    assert [r.s for r in ran.select("s").collect()] == list(range(1, ran.count() + 1))


def test_blocks_grow_with_the_rows(spark, monkeypatch):
    """Twelve blocks where Spark makes four tasks by default: each block still has a task of its own."""
    monkeypatch.setattr(prefix, "BLOCK_ROWS", 1000)
    cut = cut_by_rows(spark.range(12_000).selectExpr("id % 2 AS k", "id AS o", "1L AS v"), ["k"], ["o"])
    sizes = [r["count"] for r in cut.groupBy(ROW_BLOCK).count().collect()]
    assert len(sizes) == 12 and max(sizes) < 2000
    ran = running_aggregate(cut, ["k"], ["o"], F.col(ROW_BLOCK), "v", through="s")
    assert "_prefix_block" in (plan := ran._jdf.queryExecution().executedPlan().toString()) and ", 12), REPARTITION_BY_NUM" in plan
    assert all(r.s == r.o // 2 + 1 for r in ran.collect())


def test_each_block_has_a_task_however_few(spark):
    """Three blocks where Spark makes four tasks by default and would put small ones together."""
    cut = cut_by_rows(spark.range(3_000).selectExpr("id % 2 AS k", "id AS o", "1L AS v"), ["k"], ["o"], blocks=3)
    ran = running_aggregate(cut, ["k"], ["o"], F.col(ROW_BLOCK), "v", through="s")
    assert ", 3), REPARTITION_BY_NUM" in ran._jdf.queryExecution().executedPlan().toString()
    assert all(r.s == r.o // 2 + 1 for r in ran.collect())


def test_copies_are_removed_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(prefix, "BLOCK_ROWS", 1000)
    found = distinct_messages(spark.range(10_000).selectExpr("id % 5000 AS seq", "id % 5000 * 2 AS v"), ["seq"])
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and sum(sizes) == 5000 and max(sizes) < 1000
