"""Connected components of a link table, as repeated joins of a shrinking set of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.common import Scratch


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by the index pairs (a, b): the smallest node of each one's component."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, up := label[label]):
            label = up
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def _linked_to_lowest(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Each node's neighbours (and the node) linked to the lowest of them, as (high, low)."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.select(F.col("high").alias("node"), F.col("low").alias("near"))
    lowest = scratch.keep(both.groupBy("node").agg(F.min("near").alias("lowest"))
                          .select("node", F.least("node", "lowest").alias("lowest")))
    linked = both.join(lowest, "node").where("near > node or near = lowest")
    linked = linked.select(F.when(F.col("near") > F.col("node"), F.col("near")).otherwise(F.col("node")).alias("high"),
                           F.col("lowest").alias("low"))
    out = scratch.keep(linked.where("high <> low").distinct())
    scratch.drop(lowest)
    return out


def _flattened(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Each node's lower neighbours, and the node, linked to the lowest of them."""
    lowest = scratch.keep(links.groupBy("high").agg(F.min("low").alias("lowest")))
    linked = links.join(lowest, "high").where("low <> lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    out = scratch.keep(linked.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct())
    scratch.drop(lowest)
    return out


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``links``(high, low) that is not its component's lowest.

    Alternates two steps until every component is a star around its lowest node: link the higher
    neighbours of each node to its lowest one, then the lower ones. The number of rounds grows with
    the logarithm of the longest chain. Links stay distributed; the driver sees one count per round.
    """
    links = scratch.keep(links.where("high <> low").select(F.greatest("high", "low").alias("high"),
                                                           F.least("high", "low").alias("low")).distinct())
    while True:
        inner = links.select(F.col("high").alias("low")).distinct()
        chained = links.join(inner, "low", "left_semi").limit(1).count()
        repeated = chained or links.groupBy("high").count().where("count > 1").limit(1).count()
        if not repeated:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        wide = _linked_to_lowest(links, scratch)
        scratch.drop(links)
        links = _flattened(wide, scratch)
        scratch.drop(wide)
