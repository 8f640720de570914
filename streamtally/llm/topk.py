"""Exact top-k search by inner product, one term at a time.

A vector of whole numbers is a sparse row of weighted terms, the terms being its positions. Items and
queries are dealt into blocks, and each task scores one block of queries against one of items: it
inverts the items into postings by term, and for each term of a query adds the weighted postings to a
dense array of scores. The best of each block are merged into the best of all. Nothing is skipped.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Items whose scores a task holds at once, and queries that it scores against them.
BLOCK_ITEMS, BLOCK_QUERIES = 16_384, 4_096
_NEVER = np.iinfo(np.int64).min


def _terms(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every non-zero entry."""
    lists = column.combine_chunks()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    widths, weight = np.diff(offsets), lists.flatten().to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(lists)), widths)
    term = np.arange(len(weight)) - np.repeat(offsets[:-1] - offsets[0], widths)
    some = weight != 0
    return row[some], term[some], weight[some]


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones at the edge, the first."""
    if len(scores) <= k:
        return np.flatnonzero(scores != _NEVER)
    edge = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > edge)
    return np.concatenate((above, np.flatnonzero((scores == edge) & (scores != _NEVER))[:k - len(above)]))


def _search_block(k: int):
    def run(queries: pa.Table, items: pa.Table) -> pa.Table:
        if not queries.num_rows or not items.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "version", "vec_id", "score")})
        items = items.sort_by("id")
        ids, n = items.column("id").to_numpy(), items.num_rows
        row, term, weight = _terms(items.column("weights"))
        order = np.argsort(term, kind="stable")
        row, weight = row[order], weight[order]
        terms, starts = np.unique(term[order], return_index=True)
        postings = {t: (row[a:b], weight[a:b]) for t, a, b in zip(terms.tolist(), starts, [*starts[1:], len(row)], strict=True)}
        query_ids = queries.column("id").to_numpy()
        query_row, query_term, query_weight = _terms(queries.column("weights"))
        bounds = np.searchsorted(query_row, np.arange(len(query_ids) + 1))
        found = []
        for q in range(len(query_ids)):
            scores = np.zeros(n, dtype=np.int64)
            for at in range(bounds[q], bounds[q + 1]):
                if (posting := postings.get(int(query_term[at]))) is not None:
                    scores[posting[0]] += query_weight[at] * posting[1]
            scores[np.searchsorted(ids, query_ids[q]):np.searchsorted(ids, query_ids[q], side="right")] = _NEVER
            best = _best(scores, k)
            found.append((np.full(len(best), q), ids[best], scores[best]))
        q, vec, score = map(np.concatenate, zip(*found, strict=True))
        return pa.table({"query_id": query_ids[q], "version": queries.column("version").to_numpy()[q], "vec_id": vec, "score": score})

    return run


def top_k(items: DataFrame, queries: DataFrame, k: int, id_col: str = "id", weights_col: str = "weights") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products, ranks from 1.

    Weights are arrays of whole numbers; a missing position counts as zero. Items of the query's own
    id take no part, equal scores go to the smaller id, and a query with fewer than ``k`` other items gets
    them all. Rows with a null id or weights, or a null weight, take no part. Rows that repeat an id and
    its weights count once; an id with several weights is several queries, or several items, of that
    id. An empty side gives an empty table.
    """
    def lean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(weights_col).cast("array<long>").alias("weights"))
        rows = rows.where(F.col("id").isNotNull() & F.coalesce(F.forall("weights", lambda w: w.isNotNull()), F.lit(False)))
        return rows.withColumn("version", F.xxhash64("weights")).dropDuplicates(["id", "version"])

    items, queries = lean(items), lean(queries)
    item_blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    query_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def deal(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("id", "version"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    blocks = (F.col("item_block").cast("long"), F.col("query_block").cast("long"))
    found = deal(queries, "query_block", query_blocks, "item_block", item_blocks).groupBy(*blocks).cogroup(
        deal(items, "item_block", item_blocks, "query_block", query_blocks).groupBy(*blocks)).applyInArrow(
        _search_block(k), "query_id long, version long, vec_id long, score long")
    best = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
