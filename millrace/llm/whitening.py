"""Whitening vectors: uncorrelated components of variance one, the strongest first.

Shifted CholeskyQR finds them. A pass over the centred rows sums up their Gram matrix, whose Cholesky factor makes
them nearly orthogonal by triangular solves; a shift keeps the first factorisation stable, and further passes repair what
it leaves. The product R of all factors has the singular values and right singular vectors of the centred rows, at
their full precision, though no more than a square matrix of the dimension ever leaves the tasks.

Vectors are whole numbers (see ``quantised``), so that sums are exact and rows are centred before anything is rounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Orthogonal enough: the last Gram matrix, which the result takes into account, is this close to the identity.
CLOSE = 1e-10
#: Singular values below this share of the largest are rounding, not spread.
NO_SPREAD = 1e-12


class Whitening(NamedTuple):
    """Fitted on ``rows`` vectors with the exact ``sums``: unit eigenvectors of their covariance as rows of
    ``components``, with falling ``variances``, and the ``total`` variance."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def quantised(vector: Column, scale: int, offset: int) -> Column:
    """A vector's entries as whole numbers, rounded down after scaling."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x).cast("long") + F.lit(offset))


def columns_of(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Vectors of an Arrow column as the columns of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension).T


def summed(vectors: DataFrame, dimension: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part``, a matrix made from a batch of columns, over all vectors.

    Tasks add up their own batches; their matrices are added row by row in further tasks, in the order of
    their bytes, so that reruns agree in every bit.
    """
    kind: np.dtype = part(np.zeros((dimension, 1), np.int64)).dtype

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(columns_of(batch.column(0), dimension)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.record_batch({"row": pa.array(range(len(total)), pa.int32()), "sums": pa.array([row.tobytes() for row in total], pa.binary())})

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row, kind) for row in sorted(rows["sums"].to_pylist()))
        return pa.table({"row": pa.array([key[0].as_py()], pa.int32()), "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "row int, sums binary"
    rows = vectors.select("vector").mapInArrow(own, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([np.frombuffer(row["sums"], kind) for row in sorted(rows, key=lambda row: row["row"])])


def centred(columns: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Columns minus their mean; the only rounding is that of the result."""
    return (rows * columns - sums[:, None]) / rows


def solve(columns: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The columns times the inverse of an upper triangular factor, by substitution."""
    solved = np.empty_like(columns)
    for i in range(len(factor)):
        solved[i] = (columns[i] - factor[:i, i] @ solved[:i]) / factor[i, i]
    return solved


def fit(vectors: DataFrame, rows: int, dimension: int, most: int) -> Whitening:
    """Fit at most ``most`` components to a table of ``rows`` vectors (array<long>) of one dimension.

    Directions without spread can't be whitened and are left out, so equal vectors, or none, give no components.
    """
    none = np.zeros((0, dimension)), np.zeros(0), 0.0
    if not rows:
        return Whitening(0, np.zeros(dimension, np.int64), *none)
    sums = summed(vectors, dimension, lambda columns: columns.sum(axis=1)[None, :])[0]
    factors: list[np.ndarray] = []

    def gram(columns: np.ndarray) -> np.ndarray:
        columns = centred(columns, rows, sums)
        for factor in factors:
            columns = solve(columns, factor)
        return columns @ columns.T

    while True:
        product = summed(vectors, dimension, gram)
        values, directions = np.linalg.eigh(product)
        if values[-1] <= 0:
            return Whitening(rows, sums, *none)
        if factors and np.all(np.minimum(np.abs(values), np.abs(values - 1)) < CLOSE):
            break
        least = 11 * (rows * dimension + dimension * (dimension + 1)) * np.finfo(float).eps / 2 * values[-1]
        shift = least if not factors or values[0] < least else 0.0
        factors.append(np.linalg.cholesky(product + shift * np.eye(dimension)).T)

    composed = np.sqrt(np.maximum(values, 0))[:, None] * directions.T
    for factor in reversed(factors):
        composed = composed @ factor
    _, spread, components = np.linalg.svd(composed)
    kept = np.flatnonzero(spread > NO_SPREAD * spread[0])[:most]
    components = components[kept]
    strongest = components[np.arange(len(kept)), np.abs(components).argmax(axis=1)]
    return Whitening(rows, sums, components * np.sign(strongest)[:, None], spread[kept] ** 2 / rows, float((spread**2).sum() / rows))


def project(columns: np.ndarray, model: Whitening) -> np.ndarray:
    """Whitened vectors, one column each."""
    return model.components @ centred(columns, model.rows, model.sums) / np.sqrt(model.variances)[:, None]


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity at most, measured in a pass of its own."""
    if not len(model.variances):
        return 0.0

    def gram(columns: np.ndarray) -> np.ndarray:
        columns = project(columns, model)
        return columns @ columns.T

    covariance = summed(vectors, len(model.sums), gram) / model.rows
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def squared_deviations(columns: np.ndarray, model: Whitening) -> pa.Array:
    """Each vector's squared distance from the mean times the squared number of rows, exactly."""
    scaled = model.rows * columns - model.sums[:, None]
    if float(np.abs(scaled).max()) ** 2 * len(scaled) < 2**62:
        return pa.array((scaled**2).sum(axis=0)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(int(x)) for x in (scaled.astype(object) ** 2).sum(axis=0)], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Each vector's components: id, deviation (see ``squared_deviations``) and whitened, an array."""

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = columns_of(batch.column(1), len(model.sums))
                whitened = np.ascontiguousarray(project(columns, model).T)
                ends = np.arange(0, whitened.size + 1, whitened.shape[1]) if whitened.size else np.zeros(batch.num_rows + 1)
                yield pa.record_batch(
                    {
                        "id": batch.column(0),
                        "deviation": squared_deviations(columns, model),
                        "whitened": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(whitened.ravel())),
                    }
                )

    return vectors.select("id", "vector").mapInArrow(transform, "id long, deviation decimal(38,0), whitened array<double>")
