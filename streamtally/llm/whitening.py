"""Whitening of vectors: uncorrelated components of variance one, largest variance first.

The centred rows are factored as Q R with orthonormal Q by shifted CholeskyQR. Each pass over the data
sums the products of the columns, whose Cholesky factor makes the rows more orthogonal by a triangular
solve. The first pass adds a small shift to the diagonal, so that nearly dependent columns have a factor
too; two more passes remove its effect. The R factors together have the singular values and directions
of the rows, at full precision, where an eigendecomposition of the covariance keeps half the digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.common import Scratch

PASSES = 3
#: Directions whose deviation is a smaller part of the largest one's are rounding errors of constant or dependent columns.
LEAST_DEVIATION = 1e-10


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learns. ``identity_error`` is how far the covariance of the whitened rows is from the identity, as measured."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.rows, self.sums)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def finite(vector: str) -> Column:
    """Whether a vector is there and has neither null nor non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; whole numbers are subtracted exactly and rounded once."""
    return (n * x - sums) / n if x.dtype.kind == "i" else x - sums / n


def _rows(column: pa.Array, n: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1)


def _summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the array ``of(rows)`` over all blocks of rows. Each task sends one array, and these are added up by place."""
    def partial(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            if part.num_rows:
                found = of(_rows(part.column(0), part.num_rows)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["at", "value"])

    summed = vectors.mapInArrow(partial, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at")
    return np.array([r["value"] for r in summed.collect()])


def _upper_factor(products: np.ndarray, shifted: bool) -> np.ndarray:
    """The triangular R with R'R = ``products``, after a shift just above the rounding errors if asked for or needed."""
    width = len(products)
    shift = 11 * width * (width + 1) * np.finfo(float).eps * np.trace(products) * np.eye(width)
    try:
        return np.linalg.cholesky(products + shift * shifted).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(products + shift).T


def fit(spark: SparkSession, vectors: DataFrame, vector_col: str, n_components: int) -> Whitening:
    """Learn up to ``n_components`` components from all rows of ``vectors``.

    Null vectors and those with null or non-finite components don't count, nor do those of another length
    than most (of the longer ones at a tie). Constant and dependent columns have no component of their own,
    so there can be fewer than asked for, and there are none without two different vectors. Repeated rows
    weigh as often as they occur. The driver holds a matrix of the vectors' width, whatever their number.
    """
    usable = vectors.where(finite(vector_col)).select(F.col(vector_col).alias("vector"))
    whole = isinstance(usable.schema["vector"].dataType.elementType, T.IntegralType)
    kind = "long" if whole else "double"
    scratch = Scratch(spark, "whitening")
    stored = scratch.keep(usable.select(F.col("vector").cast(f"array<{kind}>")))
    widths = stored.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = (widths["width"], widths["count"]) if widths else (0, 0)
    if not width:
        scratch.drop(stored)
        return Whitening(n, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    rows = stored.where(F.size("vector") == width)
    sums = _summed(rows, lambda x: x.sum(axis=0), kind)

    factors: list[np.ndarray] = []

    def products(x: np.ndarray) -> np.ndarray:
        q = _centred(x, n, sums).T
        for factor in factors:
            q = np.linalg.solve(factor.T, q)
        return q @ q.T

    composed = np.eye(width)
    for k in range(PASSES):
        found = _summed(rows, products, "double").reshape(width, width)
        if not found.any():
            break
        factors.append(_upper_factor(found, shifted=k == 0))
        composed = factors[-1] @ composed
    deviations, directions = np.linalg.svd(composed)[1:] if factors else (np.zeros(width), np.eye(width))
    kept = np.flatnonzero(deviations > LEAST_DEVIATION * deviations[0])[:n_components]
    model = Whitening(n, sums, directions[kept].T, deviations[kept] ** 2 / n, float((deviations ** 2).sum() / n), 0.0)
    if not len(kept):
        scratch.drop(stored)
        return model

    def spread(x: np.ndarray) -> np.ndarray:
        white = model.whitened(x)
        return white.T @ white

    covariance = _summed(rows, spread, "double").reshape(len(kept), -1) / n
    scratch.drop(stored)
    return Whitening(n, sums, model.directions, model.variances, model.total_variance, float(np.abs(covariance - np.eye(len(kept))).max()))


def whiten(items: DataFrame, model: Whitening, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, whitened) for the rows of ``items`` whose vector has the model's width and only finite components.

    Other rows are left out. Ids pass through, null and repeated ones too. An empty table gives an empty table. No shuffle.
    """
    lean = items.where(finite(vector_col) & (F.size(vector_col) == len(model.sums))).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                white = model.whitened(_rows(part.column("vector"), part.num_rows))
                ends = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], names=["id", "vector", "whitened"])

    return lean.mapInArrow(run, T.StructType([*lean.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))]))
