"""Near-duplicate embeddings by hashing to cells of the E8 lattice.

Each table projects the unit vectors onto eight random directions and finds the E8 lattice points close
to the result. Vectors that share a point in some table are compared by cosine. Eight dimensions suit
this lattice: its cells are nearly round, so close vectors fall into one cell more often than in a grid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import Scratch
from streamtally.llm.components import components, local_components

#: Tables, lattice points taken in each, and the size of the lattice against unit vectors of width 64. With these,
#: over 95 % of random pairs at cosine 0.9 and nearly all closer ones share a cell.
TABLES, PROBES, CELL = 6, 4, 0.15
#: Vectors of a cell that one task compares with as many others; fuller cells are dealt out in blocks.
BLOCK_VECTORS = 2048
#: Vectors, about, that a task takes at a time, of many small cells together.
CALL_VECTORS = 20_000
_SEED = 8


def nearest_points(x: np.ndarray, probes: int) -> np.ndarray:
    """For each row of ``x`` (n, 8): its ``probes`` (up to 4) close E8 points, doubled to be integers, nearest first.

    E8 is the integer points of even sum together with those moved by a half in every direction.
    Either part has a nearest point, and a next one that steps aside in the two worst directions.
    """
    found, rows = [], np.arange(len(x))
    for shift in (0.0, 0.5):
        y = x - shift
        point = np.rint(y)
        side = np.where(y >= point, 1.0, -1.0)
        worst = np.argsort(-np.abs(y - point), axis=1)
        odd = point.sum(axis=1) % 2 != 0
        near, next_ = point.copy(), point.copy()
        near[rows[odd], worst[odd, 0]] += side[odd, worst[odd, 0]]
        # With an even sum two steps keep it even; with an odd one a single other step does.
        next_[rows, worst[:, 1]] += side[rows, worst[:, 1]]
        next_[rows[~odd], worst[~odd, 0]] += side[~odd, worst[~odd, 0]]
        found += [near + shift, next_ + shift]
    points = np.stack(found, axis=1)
    order = np.argsort(((points - x[:, None]) ** 2).sum(axis=2), axis=1, kind="stable")[:, :probes]
    return np.rint(2 * np.take_along_axis(points, order[:, :, None], axis=1)).astype(np.int64)


@cache
def _tables(width: int) -> tuple[np.ndarray, np.ndarray]:
    """For vectors of ``width``: eight directions for each table, and odd factors that number lattice points."""
    rng = np.random.default_rng((_SEED, width))
    directions = rng.normal(size=(TABLES, width, 8))
    if width >= 8:
        directions = np.linalg.qr(directions)[0]
    return directions, rng.integers(1 << 62, size=(TABLES, 9), dtype=np.int64) * 2 + 1


def cell_size(width: int) -> float:
    """Size of the lattice for unit vectors of ``width``: projections are the shorter the more dimensions they leave out."""
    return CELL * math.sqrt(64 / width if width >= 8 else 64)


def cells(units: np.ndarray) -> np.ndarray:
    """The cells of each unit vector, (n, tables, probes), as 64-bit numbers that differ between tables."""
    directions, factors = _tables(units.shape[1])
    out = np.empty((len(units), TABLES, PROBES), dtype=np.int64)
    size = cell_size(units.shape[1])
    for t in range(TABLES):
        points = nearest_points(units @ directions[t] / size, PROBES)
        with np.errstate(over="ignore"):
            out[:, t] = points @ factors[t, :8] + factors[t, 8]
    return out


def _units(column: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _to_cells(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per vector and cell: (cell, number, node, copies, vector)."""
    for part in parts:
        widths = np.diff(part.column("vector").offsets.to_numpy())
        for width in np.unique(widths):
            own = part.take(pa.array(np.flatnonzero(widths == width)))
            found = cells(_units(own.column("vector"), own.num_rows)).reshape(own.num_rows, -1)
            for at in range(found.shape[1]):
                fresh = (found[:, :at] != found[:, at:at + 1]).all(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, at]), *own.columns], names=["cell", *own.schema.names]).filter(pa.array(fresh))


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cell at which a pair counts: the lowest shared one of the first table that has one."""
    first, none = np.zeros(len(a), dtype=np.int64), np.iinfo(np.int64).max
    open_ = np.ones(len(a), dtype=bool)
    for t in range(TABLES):
        shared = np.where(a[:, t, :, None] == b[:, t, None, :], a[:, t, :, None], none).min(axis=(1, 2))
        now = open_ & (shared != none)
        first[now] = shared[now]
        open_ &= ~now
    return first


def _near_pairs(units: np.ndarray, group: np.ndarray, block: np.ndarray, crossed: np.ndarray, least_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows in one group at ``least_cosine`` or above; ``group`` is sorted.

    In ``crossed`` groups only rows of different blocks are compared. Small groups are compared all at once,
    each row with the one behind it, then with the next; large ones by matrix products.
    """
    starts, sizes = np.unique(group, return_index=True, return_counts=True)[1:]
    small = np.flatnonzero(np.repeat(sizes, sizes) <= 64)
    ahead = 1
    while len(small := small[small + ahead < len(group)]):
        small = small[group[small] == group[small + ahead]]
        a = small[~crossed[small] | (block[small] != block[small + ahead])]
        for at in range(0, len(a), 50_000):
            x = a[at:at + 50_000]
            near = np.einsum("ij,ij->i", units[x], units[x + ahead]) >= least_cosine
            yield x[near], x[near] + ahead
        ahead += 1
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
        for at in range(start, start + size, 256):
            a, b = np.nonzero(units[at:min(at + 256, start + size)] @ units[at:start + size].T >= least_cosine)
            a, b = a + at, b + at
            once = (a < b) & (~crossed[a] | (block[a] != block[b]))
            yield a[once], b[once]


def _compare(least_cosine: float):
    """Compare the vectors in each pair of blocks of each cell.

    Returns the links of each vector that count there (``number``, ``links``), and ties (``high``,
    ``low``) that connect what is linked, so a large group doesn't give all its pairs.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("one", "ascending"), ("two", "ascending")])
        n, (cell, one, two, block, copies, number, node) = table.num_rows, (
            table.column(c).to_numpy() for c in ("cell", "one", "two", "block", "copies", "number", "node"))
        group = np.cumsum(np.concatenate(([False], (cell[1:] != cell[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1]))))
        units, links, tied = _units(table.column("vector"), n), np.zeros(n, dtype=np.int64), []
        for a, b in _near_pairs(units, group, block, one != two, least_cosine):
            for at in range(0, len(a), 100_000):
                x, y = a[at:at + 100_000], b[at:at + 100_000]
                rows, place = np.unique(np.concatenate((x, y)), return_inverse=True)
                own = cells(units[rows])
                here = _first_shared(own[place[:len(x)]], own[place[len(x):]]) == cell[x]
                np.add.at(links, x[here], copies[y[here]])
                np.add.at(links, y[here], copies[x[here]])
                # One tie for each row at most is kept of these pairs.
                lowest = local_components(len(rows), place[:len(x)], place[len(x):])
                joined = np.flatnonzero(lowest != np.arange(len(rows)))
                tied.append((rows[joined], rows[lowest[joined]]))
        label = local_components(n, *(np.concatenate(t) for t in zip(*tied, strict=True))) if tied else np.arange(n)
        linked, counted = np.flatnonzero(label != np.arange(n)), np.flatnonzero(links)
        counts = {"number": number[counted], "links": links[counted]}
        ties = {"high": node[linked], "low": node[label[linked]]}
        return pa.table({**{k: pa.array([*v.tolist(), *[None] * len(linked)], pa.int64()) for k, v in counts.items()},
                         **{k: pa.array([*[None] * len(counted), *v.tolist()], pa.int64()) for k, v in ties.items()}})

    return run


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _deal(spread: DataFrame, full: DataFrame, n_vectors: int) -> DataFrame:
    """The rows of ``spread`` dealt to the pairs of blocks of their cell, and these by hash to calls of about ``CALL_VECTORS`` rows.

    A row of a ``full`` cell goes to as many pairs as the cell has blocks.
    """
    blocks = F.coalesce("blocks", F.lit(1))
    more = full.agg(F.sum(F.col("count") * (F.col("blocks") - 1))).first()[0] or 0
    calls = max(1, math.ceil((n_vectors * TABLES * PROBES + more) / CALL_VECTORS))
    dealt = spread.join(full.select("cell", "blocks"), "cell", "left").withColumn("block", F.pmod(F.xxhash64("number"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "cell", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "number", "node", "copies", "vector")
    return dealt.withColumn("call", F.pmod(F.xxhash64("cell", "one", "two"), F.lit(calls)))


def near_vectors(spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 least_cosine: float = 0.9) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other rows found at ``least_cosine`` or above; no pair below it counts.
    ``component_id`` is the smallest id that links reach and ``kept`` marks that row. Equal vectors
    are compared once, as one vector of many copies. Vectors of different lengths don't link, nor do
    null or zero vectors and those with null or non-finite components: they are kept, without links.
    Rows without an id link nothing, have no component and are kept. Rows that repeat an id count as
    rows of their own, of one component. An empty table gives an empty table.
    """
    scratch = Scratch(spark, "lattice")
    lean = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("wide"), F.col(vector_col).alias("vector"))
    lean = lean.select("id", "vector", F.when(F.col("id").isNotNull() & _usable(F.col("wide")), F.struct(
        F.xxhash64("wide").alias("a"), F.hash("wide").alias("b"))).alias("same"))
    rows = scratch.keep(lean.select("id", "same"))
    alike = scratch.keep(lean.where("same is not null").groupBy("same").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
        .withColumn("number", F.monotonically_increasing_id()))

    item = alike.schema["vector"].dataType.simpleString()
    spread = alike.select("number", "node", "copies", "vector").mapInArrow(
        _to_cells, f"cell long, number long, node long, copies long, vector {item}")
    full = scratch.keep(spread.groupBy("cell").count().where(F.col("count") > BLOCK_VECTORS)
                        .select("cell", "count", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("blocks")))
    found = scratch.keep(_deal(spread, full, alike.count()).groupBy("call", F.size("vector").alias("width")).applyInArrow(
        _compare(least_cosine), "number long, links long, high long, low long"))

    ties = components(found.where("high is not null").select("high", "low"), scratch)
    links = found.where("number is not null").groupBy("number").agg(F.sum("links").alias("links"))
    placed = scratch.keep(alike.select("same", "node", "number", "copies").join(links, "number", "left").join(ties, "node", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    scratch.drop(alike, full, found)
    done = rows.join(placed, "same", "left").select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                                                    F.coalesce("component_id", "id").alias("component_id"))
    return done.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
