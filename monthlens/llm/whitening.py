"""Whitening of embeddings: uncorrelated components of equal spread.

The covariance of all distinct vectors is added up over the tasks. Its eigenvectors
are computed in single precision and then refined in double precision by a few
matrix products (Ogita and Aishima, 2018). Where eigenvalues lie too close for that
to separate them, the small matrix that the cluster's vectors span is solved by
itself, shifted so that single precision sees their differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthlens.session import materialize

#: Beyond this share of the greatest eigenvalue a component counts as without spread.
FLAT = 1e-13
LONGEST = (1 << 63) - 1


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and every component a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (x < float("inf")) & (x > float("-inf"))
    return F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0), F.lit(False))


def rows_of(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def exact(values: np.ndarray, factor: int) -> np.ndarray:
    """The integers in a type that holds ``factor`` times each of them: long if it can, Python's own if not."""
    largest = max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))))
    return values if largest * factor <= LONGEST else values.astype(object)


def dimension_sums(vectors: DataFrame, column: str, dims: int) -> list[int]:
    """The exact sum of every dimension over all vectors of whole numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [0] * dims
        for batch in batches:
            rows = rows_of(batch.column(0), dims)
            sums = [a + int(b) for a, b in zip(sums, exact(rows, max(len(rows), 1)).sum(axis=0))]
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(sums, pa.decimal128(38, 0))], names=["dim", "total"])

    totals = vectors.select(column).mapInArrow(add, "dim int, total decimal(38,0)").groupBy("dim").agg(F.sum("total").alias("total"))
    found = {r.dim: int(r.total) for r in totals.collect()}  # a row per dimension
    return [found.get(dim, 0) for dim in range(dims)]


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of all vectors with divisor n; the mean is taken off before anything is multiplied."""
    dims = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            centred = rows_of(batch.column(0), dims) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["dim", "products"])

    parts = vectors.select(column).mapInArrow(multiply, "dim int, products array<double>").select("dim", array_to_vector("products").alias("products"))
    rows = parts.groupBy("dim").agg(vector_to_array(Summarizer.sum(F.col("products"))).alias("products")).collect()  # a row per dimension
    return np.array([r.products for r in sorted(rows)]) / n


def clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Places of eigenvalues, each within ``gap`` of the next of its cluster; those that stand alone are left out."""
    order = np.argsort(-values)
    cuts = np.flatnonzero(-np.diff(values[order]) > gap) + 1
    return [c for c in np.split(order, cuts) if len(c) > 1]


def orthogonal(x: np.ndarray) -> np.ndarray:
    """Columns that are nearly orthogonal and of unit length, made so to double precision."""
    return 1.5 * x - 0.5 * x @ (x.T @ x)


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of a symmetric matrix, to double precision."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    a = (matrix + matrix.T) / (2 * scale)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    size = np.linalg.norm(a, 2)
    best = np.inf
    for _ in range(rounds):
        r = np.eye(len(a)) - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        gap = 2 * (np.linalg.norm(off, 2) + size * np.linalg.norm(r, 2))
        apart = values[None, :] - values[:, None]
        far = np.abs(apart) > gap
        step = np.where(far, (s + values[None, :] * r) / np.where(far, apart, 1.0), r / 2)
        x = x + x @ step
        for c in clusters(values, gap):
            middle = values[c].mean()
            inner = x[:, c].T @ (a @ x[:, c] - middle * x[:, c])
            inner = (inner + inner.T) / 2
            spread = np.abs(inner).max()
            if spread > 0:
                x[:, c] = x[:, c] @ orthogonal(np.linalg.eigh((inner / spread).astype(np.float32))[1].astype(np.float64))
        error = np.abs(off - np.diag(np.diag(off))).max(initial=0) + np.abs(r).max(initial=0)
        if error >= best / 2 and error < 1e-12:
            break
        best = min(best, error)
    x = orthogonal(x)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The first ``components`` whitened components of every vector, fitted on all distinct ones.

    A component c counts as x = floor(scale * c). Returns ``key``, ``component``
    (from 1, by falling eigenvalue), ``n`` (distinct vectors), ``deviation`` (sum
    over the dimensions of (n * x - their sum) squared, exact; null beyond a long),
    ``whitened``, ``explained`` (share of all spread) and ``identity_error`` (how far
    the whitened covariance is from the identity).

    Vectors that are null, empty or hold null or non-finite components give no
    rows. Repeated rows give repeated results, but are fitted once. Vectors of
    each length are whitened among themselves. ``whitened`` is null for a
    component without spread, as with one distinct vector; ``explained`` and
    ``identity_error`` are null where there is no spread at all. Components beyond
    a long's range count as its ends.
    """
    spark = vectors.sparkSession
    whole = F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")))
    rows = materialize(spark, vectors.where(usable(F.col(vector))).select(F.col(key).alias("key"), whole.alias("x")))
    lengths = sorted(r.d for r in rows.select(F.size("x").alias("d")).distinct().collect())
    results = [whiten_length(rows.where(F.size("x") == d), d, components) for d in lengths]
    kind = vectors.schema[key].dataType.simpleString()
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    found = results[0] if results else spark.createDataFrame([], f"key {kind}, {columns}")
    for more in results[1:]:
        found = found.unionByName(more)
    return found.withColumnRenamed("key", key)


def whiten_length(rows: DataFrame, dims: int, components: int) -> DataFrame:
    fit = materialize(rows.sparkSession, rows.select("x").distinct())
    n = fit.count()
    sums = dimension_sums(fit, "x", dims)
    mean = np.array([total / n for total in sums])
    values, axes = refined_eigenvectors(covariance(fit, "x", mean, n))
    trace = float(values.sum())
    used = min(components, dims)
    spread = int((values[:used] > FLAT * max(values[0], 0)).sum()) if values[0] > 0 else 0
    to_white = axes[:, :spread] / np.sqrt(values[:spread])
    totals = np.array(sums, object)
    longs = max(map(abs, sums)) <= LONGEST // 2

    def project(column: pa.Array) -> np.ndarray:
        return (rows_of(column, dims) - mean) @ to_white

    def only_white(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(project(batch.column(0))), pa.list_(pa.float64()))], names=["w"])

    error = None
    if spread:
        white = fit.mapInArrow(only_white, "w array<double>")
        middle = white.select(vector_to_array(Summarizer.mean(array_to_vector("w")))).first()[0]
        error = float(np.abs(covariance(white, "w", np.array(middle), n) - np.eye(spread)).max())
    explained = [float(v / trace) if trace > 0 else None for v in values[:used]]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1)
            whole = exact(rows_of(x, dims), 2 * n if longs else LONGEST)
            away = whole * n - (totals if whole.dtype == object else totals.astype(np.int64))
            away = exact(away, max(1, int(np.abs(away).max(initial=0)) * dims))
            deviation = [int(v) if v <= LONGEST else None for v in (away * away).sum(axis=1)]
            whitened = np.full((len(batch), used), np.nan)
            whitened[:, :spread] = project(x)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), used))),
                    pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(len(batch) * used, n)),
                    pa.array([v for v in deviation for _ in range(used)], pa.int64()),
                    pa.array(whitened.ravel(), from_pandas=True),  # no spread: null
                    pa.array(explained * len(batch), pa.float64()),
                    pa.array([error] * (len(batch) * used), pa.float64()),
                ],
                names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(add, f"key {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
