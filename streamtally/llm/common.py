"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.session import work_path


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The table stored as ``<base>/<table>.parquet``."""
    return spark.read.parquet(f"{base}/{table}.parquet")


class Scratch:
    """Intermediate tables in the shared work folder, which cut lineage and outlive lost executors.

    ``keep`` writes a table and returns it as stored. ``drop`` deletes tables that this object wrote
    and that no later step reads; the others belong to the result, which reads them lazily.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label = spark, label
        self.paths: dict[DataFrame, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        path = work_path(self.spark, self.label)
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[stored] = path
        return stored

    def drop(self, *stored: DataFrame) -> None:
        for df in stored:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(df))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def about(df: DataFrame, rows: int) -> DataFrame:
    """A random sample of about ``rows`` rows of ``df``, drawn where they lie, or all if there are fewer."""
    n = df.count()
    return df if n <= rows else df.sample(rows / n, seed=1)
