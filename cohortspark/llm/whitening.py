"""Whitening of embeddings by repeated orthogonalisation of their rows.

Squaring a covariance's condition number loses small components, so the
components are taken from a triangular factor R of the centred rows instead.
R comes from shifted Cholesky QR: a pass sums the Gram matrix of the rows, its
Cholesky factor orthogonalises them, and further passes repeat this on the
result until nothing is left to correct.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A pass is the last once the rows are orthonormal to this accuracy.
ORTHONORMAL = 1e-12
MAX_PASSES = 12


@dataclass
class Whitening:
    """What maps a vector to its whitened components.

    ``n`` and ``sums``: number of fitted vectors, and their sum in each
    dimension.  ``components``: unit vectors as columns; ``variances``: of the
    vectors along them, falling; ``explained``: their shares of all variance.
    A variance of nothing but rounding error counts as 0.
    """
    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def matrix(cells: pa.Array, width: int) -> np.ndarray:
    return cells.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """x minus the mean, with a single rounding."""
    return (x * n - np.array(sums, np.int64)) / n


def summed_products(vectors: DataFrame, width: int, rows_of) -> np.ndarray:
    """Sum over all rows q of the outer products of q, where ``rows_of`` makes
    the rows q from a batch of vectors.  Each task sums its own batches."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for b in batches:
            q = rows_of(b.column(0))
            total += q.T @ q
        yield pa.RecordBatch.from_pydict({"i": np.arange(width), "values": list(total)})

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for i, v in zip(b.column("i").to_pylist(), matrix(b.column("values"), width)):
                total[i] = total.get(i, 0) + v
        yield pa.RecordBatch.from_pydict({"i": pa.array(total, pa.int64()), "values": pa.array(list(total.values()), pa.list_(pa.float64()))})

    row = "i long, values array<double>"
    found = vectors.mapInArrow(own, row).repartition("i").mapInArrow(together, row).collect()  # one row for each dimension
    return np.array([r["values"] for r in sorted(found, key=lambda r: r["i"])])


def fit(vectors: DataFrame, n_components: int = 8) -> Whitening | None:
    """Principal components of all rows of ``vectors``, a table with one column
    of integer vectors of equal length.  None for an empty table."""
    name = vectors.columns[0]
    sums = vectors.select(F.posexplode(name).alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.count("x").alias("n")).orderBy("i").collect()
    if not sums:
        return None
    n, total, width = sums[0]["n"], [r["s"] for r in sums], len(sums)
    factors: list[np.ndarray] = []

    def rows_of(cells: pa.Array) -> np.ndarray:
        q = centred(matrix(cells, width), n, total) / np.sqrt(n)
        for r in factors:
            q = np.linalg.solve(r.T, q.T).T
        return q

    for _ in range(MAX_PASSES):
        gram = summed_products(vectors, width, rows_of)
        if not factors:
            variance = np.trace(gram)
        # directions in which the rows don't spread stay at 0, so the product is a projection then
        if factors and np.abs(gram @ gram - gram).max() < ORTHONORMAL:
            break
        shift = max(11 * width * (width + 1) * np.finfo(float).eps * np.trace(gram), np.finfo(float).tiny)
        factors.append(np.linalg.cholesky(gram + shift * np.eye(width)).T)
    r = factors[0]
    for later in factors[1:]:
        r = later @ r
    _, scale, directions = np.linalg.svd(r)
    variances = np.where(scale > scale[0] * width * 1e-14 if variance else False, scale, 0)[:n_components] ** 2
    share = variances / variance if variance else np.full(len(variances), np.nan)
    return Whitening(n, total, directions[:n_components].T, variances, share)


def projected(model: Whitening, cells: pa.Array) -> np.ndarray:
    """Whitened components; NaN along components without variance."""
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = np.where(model.variances > 0, 1 / np.sqrt(model.variances), np.nan)
    return centred(matrix(cells, len(model.sums)), model.n, model.sums) @ model.components * scale


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """Largest entry of the covariance of all whitened rows minus the identity,
    over the components that have variance.  None if none has."""
    full = model.variances > 0
    if not full.any():
        return None

    def rows_of(cells: pa.Array) -> np.ndarray:
        q = projected(model, cells)[:, full]
        return np.c_[q, np.ones(len(q))]

    k = int(full.sum())
    total = summed_products(vectors, k + 1, rows_of) / model.n
    return float(np.abs(total[:k, :k] - np.outer(total[k, :k], total[k, :k]) - np.eye(k)).max())


def squared_deviation(x: Column, model: Whitening) -> Column:
    """Sum over dimensions of (n * x - sum) ** 2 in whole numbers; null where it passes 64 bits."""
    part = F.zip_with(x, F.array(*[F.lit(s).cast("long") for s in model.sums]), lambda a, s: F.try_subtract(F.try_multiply(a, F.lit(model.n).cast("long")), s))
    return F.aggregate(part, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str) -> DataFrame:
    """All columns of ``vectors`` and ``whitened``, an array of its components.
    A component without variance is null."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = projected(model, b.column(vector_col))
            flat = pa.array(values.ravel(), mask=np.isnan(values.ravel()))
            at = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
            yield b.append_column("whitened", pa.ListArray.from_arrays(at, flat))

    return vectors.mapInArrow(project, vectors.select("*", F.lit(None).cast("array<double>").alias("whitened")).schema)
