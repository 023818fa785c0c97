"""Whiten vectors: turn them so that their components are uncorrelated and have variance one.

The covariance is summed on Spark.  Its eigenvectors are found in single precision and then
corrected by Ogita and Aishima's iteration, which needs only matrix products in a higher
precision and doubles the number of right digits each time.  Where eigenvalues lie too close
together for that, they are taken as a cluster: the products find the space that their
vectors span, and a small eigenproblem within it parts them.

Each task sums one matrix.  The driver holds matrices with a row and a column for each
dimension, whatever the number of vectors.  The entries are centred before they are
multiplied; if they are whole numbers, all sums are exact, so the result does not depend on
how the rows are spread.

:func:`usable` tells which vectors are complete and finite; the others have to be left out.
All vectors must have the same length.  Repeated rows count as often as they occur.  Few or
repeated vectors have directions without variance, which get no component; an empty table
has none at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOST_COMPONENTS = 32
#: Components whose variance is a smaller part of the first one's have none but rounding errors.
LEAST_VARIANCE = 1e-12
_ITERATIONS = 10
#: Rounding errors of ``longdouble`` in a matrix whose largest entry is one.
_SETTLED = 1e-17


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def _total(rows: DataFrame, vector: str, figures: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of ``figures``, which gets the vectors of a batch as a matrix."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + figures(_matrix(batch.column(vector)))
        total = np.ravel(total).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])

    parts = rows.select(vector).mapInArrow(add_up, "place int, value double")
    total = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return total.column("value").to_numpy()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _products(vectors: np.ndarray) -> np.ndarray:
    """Sums of the entries, then of the products of each two of them."""
    return np.concatenate([vectors.sum(0), (vectors.T @ vectors)[np.triu_indices(vectors.shape[1])]])


def covariance(rows: DataFrame, vector: str, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the entries, and their covariance (divisor ``n``)."""
    centre = np.round(_total(rows, vector, lambda v: v.sum(0, dtype=float)) / n)
    found = _total(rows, vector, lambda v: _products((v - centre).astype(float))).astype(np.longdouble)
    rest, products = found[:size], np.zeros((size, size), np.longdouble)
    products[np.triu_indices(size)] = found[size:]
    products += np.triu(products, 1).T
    return centre * np.longdouble(n) + rest, (products - np.outer(rest, rest) / n) / n


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors, the ``sums`` of their entries, and what turns centred vectors into components."""

    n: int
    sums: np.ndarray
    turn: np.ndarray
    #: Share of the whole variance that each component explains.
    explained: np.ndarray

    def apply(self, rows: DataFrame, vector: str) -> DataFrame:
        """``rows`` with the array ``whitened`` in place of ``vector``."""
        n, sums, turn = self.n, self.sums, self.turn
        others = [c for c in rows.columns if c != vector]
        schema = T.StructType([*rows.select(*others).schema, T.StructField("whitened", T.ArrayType(T.DoubleType()))])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    # n times the entry less the sum keeps all digits of whole numbers.
                    found = ((_matrix(batch.column(vector)) * n - sums) / n).astype(float) @ turn
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))
                    yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), lists], names=schema.names)

        return rows.select(*others, vector).mapInArrow(run, schema)


def fit(rows: DataFrame, vector: str, most: int = MOST_COMPONENTS) -> Whitening:
    """Whitening with the ``most`` components of highest variance, of a stored table of usable vectors."""
    n, size, longest = rows.agg(F.count("*"), F.min(F.size(vector)), F.max(F.size(vector))).first()
    if size != longest:
        raise ValueError(f"vectors have {size} to {longest} entries")
    if not size:
        return Whitening(n, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    sums, spread = covariance(rows, vector, n, size)
    values, vectors = refined_eigenvectors(spread)
    values = values[:most][values[:most] > values[0] * LEAST_VARIANCE]
    turn = vectors[:, : len(values)] / np.sqrt(values)
    return Whitening(n, sums, turn.astype(float), (values / np.trace(spread)).astype(float))


def identity_error(whitened: DataFrame) -> float:
    """The largest entry of the covariance of ``whitened``, less that of uncorrelated components."""
    n, size = whitened.agg(F.count("*"), F.max(F.size("whitened"))).first()
    if not size:
        return 0.0
    return float(np.abs(covariance(whitened, "whitened", n, size)[1] - np.eye(size)).max())


def _norm(matrix: np.ndarray) -> float:
    return float(np.sqrt((matrix * matrix).sum()))


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, the highest first, and eigenvectors (columns) of a symmetric matrix, in ``longdouble``."""
    matrix = np.asarray(matrix, np.longdouble)
    scale = np.abs(matrix).max() or np.longdouble(1)
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(_ITERATIONS):
        overlap = np.eye(len(matrix), dtype=np.longdouble) - vectors.T @ vectors
        turned = vectors.T @ (matrix @ vectors)
        values = np.diag(turned) / (1 - np.diag(overlap))
        near = 2 * (_norm(turned - np.diag(values)) + _norm(matrix) * _norm(overlap))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > near
        # Vectors of one cluster are only made orthogonal here.
        step = np.where(apart, (turned + values[None, :] * overlap) / np.where(apart, gap, 1), overlap / 2)
        vectors = vectors + vectors @ step
        if np.abs(step).max() < _SETTLED:
            break
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    for cluster in np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > near) + 1):
        basis = vectors[:, cluster]
        # Less their mean, close eigenvalues differ in their leading digits.
        middle = values[cluster].mean()
        within = basis.T @ (matrix @ basis - middle * basis)
        if len(cluster) > 1 and np.abs(within).max() > _SETTLED:
            differences, turn = refined_eigenvectors((within + within.T) / 2)
            values[cluster], vectors[:, cluster] = middle + differences, basis @ turn
    for _ in range(2):  # what close eigenvalues left of overlap
        vectors = vectors + vectors @ (np.eye(len(matrix), dtype=np.longdouble) - vectors.T @ vectors) / 2
    return values * scale, vectors
