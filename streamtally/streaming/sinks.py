"""Streaming sinks that survive restarts.

* ``append_files``: Parquet file sink in append mode. Its metadata log makes each micro-batch's
  files visible exactly once, even when a batch is re-run after a failure; read it back with
  ``read_file_sink`` (the root folder, so the log is honoured).
* ``upsert_table``: update-mode results merged into a keyed table; a merge writes what changed.
* ``each_batch``: a function called with every micro-batch and its name. Functions that store their
  results in a ``sinks.tables.BatchTable`` under that name store a repeated batch once.

All queries run with a checkpoint folder (offsets, commits and state) under the caller's path. With an
``availableNow`` trigger they process everything that is there, in as many micro-batches as the source
limits ask for, and stop; with ``every`` they keep running. Nothing limits how long that takes.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from streamtally.sinks.tables import KeyedTable, batch_name

# Column that numbers the micro-batch of each change in an upserted table.
_VERSION = "_version"
# Most waiting rows for each state partition of a new stream.
STATE_ROWS = 1 << 20


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None, backlog: DataFrame | None = None):
    """Start the streams of this block with ``partitions`` shuffle (and state) partitions.

    A stream fixes its state partitions when its checkpoint is created, and a restart keeps them.
    By default there is one for each core of the cluster, and more if the rows of ``backlog``, which wait for the
    first run, would be over ``STATE_ROWS`` in each. Give more for state that outgrows the executors. The session's setting is restored when the block ends.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    waiting = backlog.count() if backlog else 0
    spark.conf.set(key, str(int(partitions or max(spark.sparkContext.defaultParallelism, -(-waiting // STATE_ROWS)))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_until_done(writer: DataStreamWriter, every: str | None = None, timeout_s: float | None = None):
    """Start ``writer`` and wait until it has processed all available input.

    ``every`` (e.g. ``"5 seconds"``) keeps the query running with a processing-time trigger; the
    call then returns the running query for the caller to stop. Only a caller's ``timeout_s`` ends a
    run early.
    """
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception():
        raise query.exception()
    return query


def append_files(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (), every: str | None = None):
    """Append the stream ``df`` to Parquet files at ``path``; ``every`` as in ``run_until_done``."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_until_done(writer, every)


def wait_for_sink_log(spark: SparkSession, path: str) -> None:
    """Wait until the file sink at ``path`` has its commit log.

    A stream that reads a file sink's folder honours the commit log (and so sees only committed
    files) only if the log exists when the reading stream starts.
    """
    log = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_spark_metadata")
    fs = log.getFileSystem(spark._jsc.hadoopConfiguration())
    while not fs.exists(log):
        failed = [q.exception() for q in spark.streams.active if q.exception()]
        if failed:
            raise failed[0]
        time.sleep(0.5)


def start_at_latest(df: DataFrame, path: str, checkpoint: str) -> None:
    """Position a new file-sink stream of ``df`` (sink ``path``) at the end of its source.

    Everything present now is recorded in ``checkpoint`` as consumed, and no row is written;
    ``append_files`` later started on the same sink and checkpoint reads only what arrives
    afterwards, and a restart resumes where it stopped, as a consumer group resumes from its
    committed offsets. Does nothing when the checkpoint already exists.
    """
    ck = df.sparkSession._jvm.org.apache.hadoop.fs.Path(checkpoint)
    if not ck.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).exists(ck):
        append_files(df.where(F.lit(False)), path, checkpoint)


def print_stream(df: DataFrame, mode: str = "append", rows: int = 20, every: str | None = "5 seconds"):
    """Print each micro-batch's rows on the driver's console (for looking, not for storing)."""
    return run_until_done(df.writeStream.format("console").outputMode(mode).option("numRows", rows).option("truncate", False), every)


def read_file_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows committed by a file sink at ``path``."""
    return spark.read.schema(schema).parquet(path)


def each_batch(df: DataFrame, step: Callable[[DataFrame, str], None], checkpoint: str, mode: str = "append",
               every: str | None = None):
    """Call ``step`` with every micro-batch of ``df`` and the batch's name.

    Spark plans streams without adaptive execution, as their state needs fixed partitions. What ``step`` does with a
    micro-batch is batch work, so it gets the caller's setting.
    """
    key = "spark.sql.adaptive.enabled"
    adaptive = df.sparkSession.conf.get(key)

    def run(batch: DataFrame, number: int) -> None:
        conf = batch.sparkSession.conf
        planned = conf.get(key)
        conf.set(key, adaptive)
        try:
            step(batch, batch_name(number))
        finally:
            conf.set(key, planned)

    writer = df.writeStream.outputMode(mode).foreachBatch(run)
    return run_until_done(writer.option("checkpointLocation", checkpoint), every)


def _upserts(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> KeyedTable:
    return KeyedTable(spark, path, T.StructType([*schema.fields, T.StructField(_VERSION, T.StringType())]), keys, [_VERSION])


def upsert_table(df: DataFrame, path: str, checkpoint: str, keys: Sequence[str], every: str | None = None):
    """Merge the changed rows of each micro-batch (update mode) into the keyed table at ``path``."""
    table = _upserts(df.sparkSession, path, df.schema, keys)
    return each_batch(df, lambda batch, name: table.merge(batch.withColumn(_VERSION, F.lit(name)), name), checkpoint, "update", every)


def read_upserts(spark: SparkSession, path: str, schema, keys: Sequence[str]) -> DataFrame:
    """Current rows of a table written by ``upsert_table``."""
    return _upserts(spark, path, spark.createDataFrame([], schema).schema, keys).read().drop(_VERSION)
