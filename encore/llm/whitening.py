"""Whitening of embeddings: project on the leading components, each scaled to
unit variance.

Entries are whole numbers (see ``fixed_point``), so the sums and the products
behind the covariance are exact however large the common part of all vectors
is.  The components come from spectrum slicing (``encore.llm.eigen``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.eigen import leading_eigenpairs
from encore.llm.exact_sums import EXACT, matrix, summed_arrays
from encore.llm.rows import packed

COMPONENTS = 32


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the given ``sums`` per dimension; variances along the
    components (columns), largest first, and the total variance ``trace``."""

    n: int
    sums: tuple[int, ...]
    variances: np.ndarray
    components: np.ndarray
    trace: float

    def center(self) -> np.ndarray:
        """The mean, rounded to whole numbers."""
        return np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], dtype=np.int64)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Rows of whole numbers (m, dimensions) to (m, components)."""
        center = self.center()
        rest = np.array([(s - int(c) * self.n) / self.n for s, c in zip(self.sums, center)])
        return ((x - center) - rest) @ (self.components / np.sqrt(self.variances))


def _products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers, as exact Python integers."""
    largest = int(np.abs(x).max(initial=1))
    rows = EXACT // max(largest, 1) ** 2
    if rows == 0:
        own = x.astype(object)
        return own.T @ own
    total = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    for at in range(0, len(x), rows):
        part = x[at:at + rows].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def _sum_by_length(batches) -> dict:
    """Per length of vector: how many there are, then their sums per dimension."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        lengths = batch.column(1).to_numpy()
        for length in np.unique(lengths):
            x = matrix(batch.column(0).filter(pa.array(lengths == length)))
            own = np.concatenate([[len(x)], x.astype(object).sum(axis=0)])
            totals[int(length)] = totals.get(int(length), 0) + own
    return totals


def _centred_products(center: np.ndarray, batches) -> dict:
    """Row 0: sums per dimension of the centred vectors; row i: products of dimension i - 1."""
    d = len(center)
    total = np.zeros((d + 1, d), dtype=object)
    for batch in batches:
        x = matrix(batch.column(0)) - center
        total[0] += x.astype(object).sum(axis=0)
        total[1:] += _products(x)
    return dict(enumerate(total))


def _white_products(model: Whitening, batches) -> dict:
    k = len(model.variances)
    total = np.zeros((k + 1, k))
    for batch in batches:
        white = model.whiten(matrix(batch.column(0)))
        total[0] += white.sum(axis=0)
        total[1:] += white.T @ white
    return dict(enumerate(total))


def usable_vectors(vectors: DataFrame, length: int | None, vector_col: str = "vector") -> DataFrame:
    """The rows with a vector of ``length`` entries, none of them NULL."""
    column = F.col(vector_col)
    return vectors.where(column.isNotNull() & ~F.exists(column, lambda x: x.isNull())
                         & (F.size(column) == length if length else F.size(column) > 0))


def fit_whitening(vectors: DataFrame, vector_col: str = "vector",
                  components: int = COMPONENTS) -> Whitening | None:
    """Fit to all vectors (``array<bigint>``) of the most frequent length, the
    greater one among equals.

    A vector that is NULL, empty or holds a NULL does not count, repeated
    vectors count each time, and a table without any vector gives None.  There
    are fewer components than asked for where the vectors vary in fewer
    directions, and none where all are equal.  Only sums reach the driver:
    one number per pair of dimensions.
    """
    usable = usable_vectors(vectors, None, vector_col).select(F.col(vector_col).alias("x"))
    totals = summed_arrays(usable.select("x", F.size("x").alias("length")), _sum_by_length)
    if not totals:
        return None
    length = max(totals, key=lambda size: (totals[size][0], size))
    n, *sums = totals[length]
    mean = Whitening(n, tuple(sums), np.zeros(0), np.zeros((length, 0)), 0.0)
    rows = summed_arrays(usable_vectors(usable, length, "x"), partial(_centred_products, mean.center()))
    off = rows[0]
    # Python divides whole numbers of any size to the nearest double.
    covariance = np.array([[(n * rows[i + 1][j] - off[i] * off[j]) / n ** 2 for j in range(length)]
                           for i in range(length)])
    variances, directions = leading_eigenpairs(covariance, components)
    return Whitening(n, tuple(sums), variances, directions, float(np.trace(covariance)))


def whitening_error(vectors: DataFrame, model: Whitening, vector_col: str = "vector") -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity."""
    k = len(model.variances)
    if k == 0:
        return 0.0
    usable = usable_vectors(vectors, len(model.sums), vector_col).select(F.col(vector_col).alias("x"))
    rows = summed_arrays(usable, partial(_white_products, model), "double")
    mean = np.array(rows[0]) / model.n
    covariance = np.array([rows[i + 1] for i in range(k)]) / model.n - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(k)).max())


def _whiten_rows(model, batches):
    for batch in batches:
        white = model.whiten(matrix(batch.column(1)))
        lists = pa.ListArray.from_arrays(
            np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc", "whitened"])


def whiten_vectors(vectors: DataFrame, model: Whitening | None,
                   vector_col: str = "vector") -> DataFrame:
    """Each usable row in the struct ``doc`` and beside it ``whitened``, one
    number per component.

    Rows whose vector is NULL, holds a NULL or has another length than the model
    are left out, as is every row when there is no model.  Ids are not looked
    at, so they may repeat or be missing.
    """
    usable = usable_vectors(vectors, len(model.sums) if model else 0, vector_col)
    rows = packed(usable if model else usable.limit(0))
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, whitened array<double>"
    return (rows.select("doc", F.col(f"doc.`{vector_col}`").alias("x"))
            .mapInArrow(partial(_whiten_rows, model), schema))
