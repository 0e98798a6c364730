"""Whiten embeddings: uncorrelated components, each with variance 1.

Entries are first put on a grid of whole numbers, so that sums over all rows are
exact and do not depend on how the rows are partitioned.  Spark sums the
products; the principal components come from the covariance matrix by spectral
divide and conquer, each split given by the polar decomposition of the matrix
less a shift.  Only this matrix, whose size is that of one vector squared, is
held by the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by the QR-based dynamically weighted Halley iteration."""
    n = len(a)
    x, low = a / (np.linalg.norm(a) or 1.0), _EPS
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        parts, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
        last, x = x, (q / r) * x + (p - q / r) / np.sqrt(r) * parts[:n] @ parts[n:].T
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if low > 1 - 1e-12 and np.linalg.norm(x - last) < 1e-10 * np.sqrt(n):
            break
    return x


def eigenvectors(a: np.ndarray, scale: float | None = None) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix, as columns in no set order.

    The polar factor of ``a`` less a shift is 1 on the space of the eigenvalues
    above the shift and -1 on the rest; both halves are split on their own.
    Eigenvalues closer than rounding allows to tell share a space, of which any
    basis will do.
    """
    n = len(a)
    scale = np.linalg.norm(a) if scale is None else scale
    middle = np.trace(a) / max(n, 1)
    width = np.linalg.norm(a - middle * np.eye(n)) / np.sqrt(max(n, 1))
    if np.linalg.norm(a - np.diag(np.diag(a))) <= 4 * n * _EPS * scale:
        return np.eye(n)
    for off in (0.0, 0.31, -0.31, 0.17, -0.17, 0.05, -0.05):  # another shift if this one is an eigenvalue
        sign = polar_factor(a - (middle + off * width) * np.eye(n))
        above = round((np.trace(sign) + n) / 2)
        if 0 < above < n and np.linalg.norm(sign @ sign - np.eye(n)) < 1e-9 * n:
            break
    else:
        return np.eye(n)
    projector = (sign + sign.T) / 4 + np.eye(n) / 2
    start = projector @ np.random.default_rng(0).standard_normal((n, above))
    basis, _ = np.linalg.qr(projector @ np.linalg.qr(start)[0], mode="complete")
    parts = []
    for half in (basis[:, :above], basis[:, above:]):
        inner = half.T @ a @ half
        parts.append(half @ eigenvectors((inner + inner.T) / 2, scale))
    return np.hstack(parts)


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a column of arrays that are all equally long."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _covariance(rows: DataFrame, n: int, size: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean product of each two entries of ``centred`` vectors, less that of their means.

    Each task sends one row per pair of entries, whatever the number of vectors.
    """

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                y = np.hstack([centred(_matrix(batch.column("grid"))), np.ones((batch.num_rows, 1))])
                total += y.T @ y
        i, j = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])

    out = np.zeros((size + 1, size + 1))
    for i, j, total in rows.select("grid").mapInArrow(summed, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        out[i, j] = out[j, i] = total
    mean = out[:size, size] / n
    return out[:size, :size] / n - np.outer(mean, mean)


@dataclass
class Whitening:
    """What :func:`fit_whitening` found in ``n`` vectors of whole numbers."""

    n: int
    sums: list[int]  #: of each dimension
    components: np.ndarray  #: one column each, by falling variance
    variances: np.ndarray
    explained: np.ndarray  #: share of the total variance

    def project(self, grid: np.ndarray) -> np.ndarray:
        """The whitened components of each row of ``grid``."""
        whole = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((grid - whole) - rest) @ (self.components / np.sqrt(self.variances))

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add ``whitened``, an array with one double per component, to rows of :func:`on_grid`."""
        fields = pa.list_(pa.float64())

        def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    z = self.project(_matrix(batch.column("grid")))
                    starts = np.arange(0, z.size + 1, z.shape[1], dtype=np.int32)
                    column = pa.ListArray.from_arrays(pa.array(starts), pa.array(z.ravel())).cast(fields)
                    yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "whitened"])

        kept = vectors.where(F.size("grid") == len(self.sums))
        if not len(self.variances):
            return kept.limit(0).withColumn("whitened", F.array().cast("array<double>"))
        return kept.mapInArrow(whiten, kept.withColumn("whitened", F.array().cast("array<double>")).schema)

    def identity_error(self, vectors: DataFrame) -> float:
        """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
        k = len(self.variances)
        if not k:
            return 0.0
        kept = vectors.where(F.size("grid") == len(self.sums))
        return float(np.abs(_covariance(kept, self.n, k, self.project) - np.eye(k)).max())


def on_grid(vectors: DataFrame, vector: str, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Replace column ``vector`` by ``grid``: each entry in whole steps of ``1 / steps``, plus ``offset``.

    Rows whose vector is null, empty, or has a null or non-finite entry are dropped.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    grid = F.transform(vector, lambda c: F.floor(steps * c.cast("double")) + offset)
    others = [F.col(f"`{c}`") for c in vectors.columns if c not in (vector, "grid")]
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(*others, grid.alias("grid"))


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Principal components of the rows of :func:`on_grid`, or null if there are none.

    Vectors of the commonest length count, the longer if two are as common; the
    others are left out here and by :meth:`Whitening.apply`.  Equal vectors all
    count.  Components without variance, which no scale could make 1, are left out,
    so a table of equal vectors has no component at all.
    """
    entries = vectors.select(F.size("grid").alias("length"), F.posexplode("grid").alias("at", "x"))
    sums = entries.groupBy("length", "at").agg(F.count("*").alias("n"), F.sum("x").alias("total"))
    found = sums.groupBy("length").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "total"))).alias("sums")).orderBy(F.desc("n"), F.desc("length")).first()
    if found is None:
        return None
    n, totals = found.n, [s.total for s in found.sums]
    centre = np.array([round(s / n) for s in totals])
    covariance = _covariance(vectors.where(F.size("grid") == len(totals)), n, len(totals), lambda grid: (grid - centre).astype(float))
    basis = eigenvectors(covariance)
    variances = np.einsum("ij,ij->j", basis, covariance @ basis)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > len(totals) * _EPS * max(variances.max(), 0)]
    return Whitening(n, totals, basis[:, order], variances[order], variances[order] / np.trace(covariance))


def squared_deviation(grid: Column, model: Whitening) -> Column:
    """Squared distance from the mean, times ``n`` squared, exact; null if a long cannot hold it."""
    exact = F.zip_with(grid, F.lit(model.sums), lambda x, s: (model.n * x - s).cast("decimal(19,0)"))
    total = F.aggregate(exact, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    return F.when(total <= 2**63 - 1, total.cast("long"))
