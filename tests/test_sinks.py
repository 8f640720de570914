"""Growing tables: merges and inserts change nothing when repeated; interrupted writes stay unseen."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from streamtally.sinks import tables
from streamtally.sinks.tables import BatchTable, KeyedTable, PartedTable, insert_new, save_and_load
from streamtally.streaming.sinks import run_until_done

CHANGES = "k BIGINT, v BIGINT, o BIGINT, gone BOOLEAN"


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_merging_any_earlier_batch_again_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_AFTER", 2)
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="merge-") + "/t", CHANGES, ["k"], ["o"], deleted="gone")
    batches = [[(1, 10, 1, False), (2, 20, 1, False), (1, 11, 2, False)], [(2, 20, 3, True), (3, 30, 3, False)], [(3, 31, 4, False)]]
    for batch in batches:
        table.merge(spark.createDataFrame(batch, CHANGES))
    want = [(1, 11, 2, False), (3, 31, 4, False)]
    assert _rows(table.read()) == want
    for batch in [*batches, *batches]:
        table.merge(spark.createDataFrame(batch, CHANGES))
        assert _rows(table.read()) == want
    assert any(b.startswith("upto-") for own in table.table._folders(None).values() for b in own)


def test_files_level_off_however_many_batches_come(spark, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_AFTER", 3)
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="level-") + "/t", "k BIGINT, o BIGINT", ["k"], ["o"])
    files = []
    for n in range(16):
        table.merge(spark.createDataFrame([(k, n) for k in range(20)], "k BIGINT, o BIGINT"))
        files.append(sum(f.endswith(".parquet") for _, _, names in os.walk(table.table.path) for f in names))
    assert _rows(table.read()) == [(k, 15) for k in range(20)]
    assert max(files[8:]) <= max(files[:8]) + tables.KEY_PARTS


def test_parts_are_read_on_their_own_and_batches_replaced(spark, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_AFTER", 2)
    table = PartedTable(spark, tempfile.mkdtemp(prefix="parted-") + "/t", "k BIGINT, v BIGINT", F.col("k") % 3)

    def rows(*found):
        return spark.createDataFrame(found, table.schema)

    assert table.read().count() == table.read([1, 7]).count() == table.read([]).count() == 0
    for n in range(6):
        table.tidy([0, 1], str(n))
        table.add(str(n), rows((n, 99), (1, -1)))  # an attempt that failed later on
        table.add(str(n), rows((n, n), (1, n)))
        assert _rows(table.read_batch(str(n))) == sorted([(n, n), (1, n)]), "the last attempt counts"
    want = [(n, n) for n in range(6)] + [(1, n) for n in range(6)]
    assert _rows(table.read([1])) == sorted((k, v) for k, v in want if k % 3 == 1)
    assert _rows(table.read([1, 2], before="5")) == sorted((k, v) for k, v in want if k % 3 and v < 5)
    table.forget(1)
    assert table.read([0]).count() == 0 and table.read([2]).count() == 2


def test_insert_new_keeps_stored_rows(spark):
    table = BatchTable(spark, tempfile.mkdtemp(prefix="insert-") + "/t", "k BIGINT, at BIGINT, v STRING")
    for n, rows in enumerate([[(1, 5, "a"), (2, 6, "b"), (2, 6, "b")], [(2, 6, "changed"), (3, 7, "c")], [(2, 6, "changed"), (3, 7, "c")], []]):
        insert_new(table, str(n), spark.createDataFrame(rows, table.schema), ["k"], "at")
    assert _rows(table.read()) == [(1, 5, "a"), (2, 6, "b"), (3, 7, "c")]


def test_a_batch_is_stored_once_and_only_when_complete(spark):
    table = BatchTable(spark, tempfile.mkdtemp(prefix="batches-") + "/t", "k BIGINT, p BIGINT", ["p"])
    os.makedirs(f"{table.path}/batch=1/try=0/p=1")  # a write that never committed
    assert table.read().count() == 0
    table.add("1", spark.createDataFrame([(1, 1)], table.schema))
    table.add("1", spark.createDataFrame([(2, 1)], table.schema))
    table.add("2", spark.createDataFrame([(3, 2)], table.schema))
    assert _rows(table.read()) == [(1, 1), (3, 2)] and _rows(table.read(before="2")) == [(1, 1)] and _rows(table.read(only="2")) == [(3, 2)]


def test_partition_without_rows_reads_as_empty(spark):
    df = spark.createDataFrame([(1, "clean")], "k BIGINT, t STRING")
    stored = save_and_load(spark, df, tempfile.mkdtemp(prefix="parts-") + "/t", partition_by=["t"])
    assert stored.where("t = 'bad'").count() == 0 and save_and_load(spark, df.limit(0), tempfile.mkdtemp(prefix="parts-") + "/t", ["t"]).count() == 0


def test_single_writer_takes_a_share_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(tables, "WRITER_BYTES", 3000)
    monkeypatch.setattr(tables, "STAGED_ROWS", 500)
    root = tempfile.mkdtemp(prefix="turns-")
    stored = save_and_load(spark, spark.range(6000).repartition(3), f"{root}/t", single_writer=True)
    assert sorted(r.id for r in stored.collect()) == list(range(6000))
    assert len(stored.inputFiles()) > 3 and os.listdir(root) == ["t"]
    assert save_and_load(spark, spark.range(0), f"{root}/none", single_writer=True).count() == 0


def test_streams_run_without_a_time_limit():
    class Query:
        name = "made-up query"

        def awaitTermination(self, *limit):
            assert not limit
            return True

        def exception(self):
            return None

    class Writer:
        def trigger(self, availableNow):
            return self

        def start(self):
            return Query()

    assert run_until_done(Writer()).name == "made-up query"


def test_a_large_part_is_written_by_several_tasks(spark):
    """All rows fall in one part, so dealing rows by their part alone would give them to one task."""
    table = PartedTable(spark, tempfile.mkdtemp(prefix="large-") + "/t", "k BIGINT", F.lit(7))
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "10KB")
    try:
        table.add("000000000000", spark.range(0, 40_000, 1, 4).selectExpr("id AS k"))
    finally:
        spark.conf.unset(key)
    assert len(table.read().inputFiles()) == 4
    assert table.read().distinct().count() == table.read().count() == 40_000
