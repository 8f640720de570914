"""Table sinks: write a result as Parquet and hand back the written table.

Reading the written table back cuts the lineage of a long job, and what a caller sees is exactly
what was stored. Three kinds of table grow over time, all as plain Parquet folders:

* ``BatchTable``: results added batch by batch, each batch once, however often it is repeated;
* ``PartedTable``: rows partitioned by what jobs look them up by, such as their hour. A batch touches only its
  own parts, and parts that many batches have added to are merged into few files;
* ``KeyedTable``: the latest row per key, partitioned by a hash of the key, so an old batch merged again
  changes nothing, and the table's size doesn't depend on how many batches it has seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Batches in a part of a table after which they are merged.
MERGE_AFTER = 12
# Parts of a keyed table. A table keeps the number that it was made with.
KEY_PARTS = 16
# What a single writer takes at a time, and the most rows in a file staged for it.
WRITER_BYTES, STAGED_ROWS = 256 << 20, 5_000_000


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), single_writer: bool = False,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``.

    With ``single_writer`` one task at a time writes, one file after another. The rows are made in parallel and
    staged first, and each file takes a bounded share of them, so no task reads them all.
    """
    if single_writer:
        _write_in_turn(df, path, partition_by, mode)
        return
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _write_in_turn(df: DataFrame, path: str, partition_by: Sequence[str], mode: str) -> None:
    spark, staged = df.sparkSession, f"{path}-staged-{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", STAGED_ROWS).parquet(staged)
    shares: list[list[str]] = [[]]
    size = 0
    for file, length in _files(spark, f"{staged}/*.parquet"):
        if size + length > WRITER_BYTES and shares[-1]:
            shares.append([])
            size = 0
        shares[-1].append(file)
        size += length
    for k, files in enumerate(shares):
        rows = spark.read.schema(df.schema).parquet(*files) if files else spark.createDataFrame([], df.schema)
        write_table(rows.coalesce(1), path, partition_by, mode="append" if k else mode)
    remove_table(spark, staged)


def save_and_load(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  single_writer: bool = False) -> DataFrame:
    """Write ``df`` to a new table at ``path`` and return the table as stored.

    The schema is declared on reading, so a table or partition without any row reads as empty.
    """
    write_table(df, path, partition_by=partition_by, single_writer=single_writer)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def remove_table(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that the caller wrote in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Paths that match a Hadoop file pattern, and their bytes."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return [(s.getPath().toString(), s.getLen()) for s in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []]


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a Hadoop file pattern."""
    return [path for path, _ in _files(spark, pattern)]


def batch_name(number: int) -> str:
    """Name of a numbered batch; names sort like their numbers."""
    return f"{int(number):012d}"


class BatchTable:
    """Rows added in named batches at ``path``; a batch that is stored is never stored again.

    An attempt writes to a folder of its own and counts once it is complete, so an interrupted
    one leaves nothing that a reader sees.
    """

    def __init__(self, spark: SparkSession, path: str, schema, partition_by: Sequence[str] = ()):
        self.spark, self.path, self.partition_by = spark, path, list(partition_by)
        self.schema = spark.createDataFrame([], schema).schema

    def batches(self, batch: str = "*") -> dict[str, str]:
        """Folders of the stored batches by name, in the order of their names, or of one ``batch``."""
        found = sorted(_matching(self.spark, f"{self.path}/batch={batch}/try=*/_SUCCESS"))
        folders = [f.rpartition("/")[0] for f in found]
        return {folder.split("/batch=")[-1].split("/")[0]: folder for folder in reversed(folders)}

    def add(self, batch: str, rows: DataFrame) -> None:
        """Store ``rows`` as ``batch`` unless that batch is stored already."""
        if not self.batches(batch):
            write_table(rows.select(*self.schema.names), f"{self.path}/batch={batch}/try={uuid.uuid4().hex}", self.partition_by)

    def read(self, after: str = "", before: str = "~", only: str | None = None) -> DataFrame:
        """Rows of the batches named between ``after`` and ``before``, both excluded, or of one batch."""
        folders = [f for name, f in self.batches().items() if (name == only if only else after < name < before)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)


# Batches that this process has stored, by table: the only ones whose files it deletes.
_own_batches: dict[str, set[str]] = {}
_MERGED = "upto-"


class PartedTable:
    """Rows added in named batches and partitioned by ``part``, a BIGINT expression of their columns.

    Batches are added in the order of their names. One that is added again, with rows of the
    same parts, takes the place of its earlier attempt. Reads name the parts and the batch ``before`` which they look, so neither their cost nor the files they
    list depend on the rest of the table. ``merge`` brings the rows of several batches together, by default all.
    """

    def __init__(self, spark: SparkSession, path: str, schema, part: Column, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.path, self.part, self.merge = spark, path, part, merge
        self.schema = spark.createDataFrame([], schema).schema
        self.stored = T.StructType([*self.schema.fields, T.StructField("_part", T.LongType()), T.StructField("_in_batch", T.StringType())])

    def _folders(self, parts: Iterable[int] | None) -> dict[int, dict[str, str]]:
        """Folders of the batches in each of ``parts``, or in all, by the batches' names."""
        chosen = "*" if parts is None else "{" + ",".join(map(str, parts)) + "}"
        found: dict[int, dict[str, str]] = {}
        for folder in _matching(self.spark, f"{self.path}/_part={chosen}/_in_batch=*") if chosen != "{}" else []:
            part, batch = folder.rpartition("/_part=")[2].split("/_in_batch=")
            found.setdefault(int(part), {})[batch] = folder
        return found

    @staticmethod
    def _current(batches: Iterable[str], before: str) -> list[str]:
        """The merged batch, if there is one, and those after it that together hold a part's rows as of ``before``."""
        merged = max((b for b in batches if b.startswith(_MERGED) and b <= _MERGED + before), default="")
        since = merged.removeprefix(_MERGED)
        return [merged] * bool(merged) + [b for b in batches if not b.startswith(_MERGED) and since <= b < before]

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.stored).option("basePath", self.path).parquet(*folders).select(*self.schema.names)

    def read(self, parts: Iterable[int] | None = None, before: str = "~") -> DataFrame:
        """The rows in ``parts``, by default in all, of the batches named before ``before``."""
        found = self._folders(parts)
        return self.merge(self._load([own[b] for own in found.values() for b in self._current(own, before)]))

    def read_batch(self, batch: str, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows that ``batch`` has added, as long as it is not merged."""
        return self._load([own[batch] for own in self._folders(parts).values() if batch in own])

    def _write(self, batch: str, rows: DataFrame) -> None:
        rows = rows.select(*self.schema.names).withColumn("_part", self.part.cast("long")).withColumn("_in_batch", F.lit(batch))
        # Rows of a part come together, but a large part is shared by several tasks.
        rows.hint("rebalance", "_part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_part", "_in_batch").parquet(self.path)
        _own_batches.setdefault(self.path, set()).add(batch)

    def add(self, batch: str, rows: DataFrame) -> None:
        """Add ``rows`` as ``batch``."""
        self._write(batch, rows)

    def tidy(self, parts: Iterable[int] | None, before: str) -> None:
        """Merge the batches named before ``before`` in those of ``parts`` that have many.

        What an earlier merge had replaced is deleted now, so a reader that has just opened a part still finds
        its files. Files of earlier runs stay.
        """
        full = {part: own for part, own in self._folders(parts).items() if len(self._current(own, before)) > MERGE_AFTER}
        if not full:
            return
        self._write(_MERGED + before, self.merge(self._load([own[b] for own in full.values() for b in self._current(own, before)])))
        for own in full.values():
            merged = max((b for b in own if b.startswith(_MERGED)), default=_MERGED)
            old = [b for b in own if (b < merged if b.startswith(_MERGED) else _MERGED + b < merged)]
            for batch in _own_batches[self.path].intersection(old):
                remove_table(self.spark, own[batch])

    def forget(self, below: int) -> None:
        """Delete the parts numbered ``below`` this one or less, as far as this process has stored them."""
        for part, own in self._folders(None).items():
            if part < below:
                for batch in _own_batches.get(self.path, set()).intersection(own):
                    remove_table(self.spark, own[batch])


class KeyedTable:
    """The latest row per key of all changes merged into ``path``.

    A change is later than another if its ``order`` columns are greater. Keys whose latest change has a true
    ``deleted`` column are absent, but their position is kept, so earlier changes stay without effect.
    """

    def __init__(self, spark: SparkSession, path: str, schema, keys: Sequence[str], order: Sequence[str],
                 deleted: str | None = None):
        self.keys, self.order, self.deleted = list(keys), list(order), deleted
        self.table = PartedTable(spark, path, schema, self.part_of(), self._latest)

    def part_of(self) -> Column:
        """The part of the table that holds a row's key."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(KEY_PARTS))

    def _latest(self, rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), F.struct(*self.order)).alias("_latest"))
        return latest.select(*self.keys, *(F.col(f"_latest.`{c}`").alias(c) for c in rest)).select(*rows.columns)

    def merge(self, changes: DataFrame, batch: str | None = None) -> None:
        """Merge ``changes``, as a new batch or as the one named ``batch``, whose earlier attempt they replace."""
        if batch is None:
            known = [b.removeprefix(_MERGED) for own in self.table._folders(None).values() for b in own]
            batch = batch_name(int(max(known)) + 1 if known else 0)
        self.table.tidy(None, batch)
        self.table.add(batch, self._latest(changes.select(*self.table.schema.names)))

    def read(self, before: str = "~", parts: Iterable[int] | None = None) -> DataFrame:
        """The current row of each key that is not deleted, as of the batches named before ``before``; of all ``parts`` or some."""
        stored = self.table.read(parts, before)
        return stored.where(~F.coalesce(F.col(self.deleted), F.lit(False))) if self.deleted else stored


def insert_new(table: BatchTable, batch: str, rows: DataFrame, keys: Sequence[str], same_range: str) -> None:
    """Add the ``rows`` whose ``keys`` the table lacks; stored rows stay as they are.

    Copies of a row agree in ``same_range``, so only stored rows within the range that the batch
    spans are compared, which Parquet's statistics find without reading the others.
    """
    span = rows.agg(F.min(same_range), F.max(same_range)).first()
    stored = table.read().where(F.col(same_range).between(span[0], span[1])) if span[0] is not None else table.read()
    table.add(batch, rows.dropDuplicates(list(keys)).join(stored.select(*keys), list(keys), "left_anti"))
