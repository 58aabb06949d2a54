"""Embedding whitening: vectors along their principal components, each scaled to variance one.

Spark sums up the covariance of the distinct vectors, which are centred before
they are multiplied.  The matrix has as many rows as a vector has dimensions,
so the driver can find its leading eigenvectors: Householder reflections make
it tridiagonal, counting sign changes of the Sturm sequence brackets each
eigenvalue, and inverse iteration gives its vector.  Neighbouring eigenvalues
need their vectors made orthogonal to each other.  All rows are then projected
where they lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.tables import stored

#: Components returned.
COMPONENTS = 16

#: Eigenvalues below this share of the trace are zero but for rounding; nothing varies along their components.
MIN_SHARE = 1e-12

#: Eigenvalues closer than this share of the largest one are a cluster.
CLUSTER = 1e-3

#: Partial matrices are first summed in so many groups, then together.
SUM_GROUPS = 64


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector is there and holds no NULL, NaN or infinite number."""
    number = lambda x: x.cast("double")
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) < float("inf"))), F.lit(False))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of q.T @ matrix @ q, and the orthogonal q, by Householder reflections."""
    a, n = matrix.copy(), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1:, :] -= 2 * np.outer(v, v @ a[k + 1:, :])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest ``count`` eigenvalues of a tridiagonal matrix, falling, all bracketed at once."""
    n = len(diagonal)
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).tiny
    squares = np.append(0, beside**2)
    above = np.arange(1, count + 1)  # the i-th largest has fewer than i eigenvalues above it
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        negative, ratio = np.zeros(count, int), np.ones(count)
        for d, square in zip(diagonal, squares):
            ratio = d - middle - square / ratio
            ratio = np.where(np.abs(ratio) < tiny, -tiny, ratio)
            negative += ratio < 0
        right = n - negative >= above
        low, high = np.where(right, middle, low), np.where(right, high, middle)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (tridiagonal - shift) x = right by elimination, exchanging neighbouring rows for the larger pivot."""
    n = len(diagonal)
    smallest = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) or 1.0
    d, x = (diagonal - shift).tolist(), right.tolist()
    lower, upper, second = [*beside.tolist(), 0.0], [*beside.tolist(), 0.0], [0.0] * n
    for i in range(n - 1):
        if abs(lower[i]) > abs(d[i]):
            d[i], upper[i], second[i], below, after = lower[i], d[i + 1], upper[i + 1], d[i], upper[i]
            x[i], x[i + 1] = x[i + 1], x[i]
        else:
            below, after = lower[i], d[i + 1]
            d[i] = d[i] or smallest
            d[i + 1] = after - below / d[i] * upper[i]
            x[i + 1] -= below / d[i] * x[i]
            continue
        factor = below / d[i]
        d[i + 1], upper[i + 1] = after - factor * upper[i], -factor * second[i]
        x[i + 1] -= factor * x[i]
    for i in reversed(range(n)):
        known = (upper[i] * x[i + 1] if i + 1 < n else 0.0) + (second[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - known) / (d[i] if abs(d[i]) > smallest else smallest)
    return np.array(x)


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, beside, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    rng, vectors = np.random.default_rng(0), []
    first = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * abs(values[0]):
            first = i
        vector = rng.normal(size=len(diagonal))
        for _ in range(4):
            vector = solve_shifted(diagonal, beside, value, vector / np.linalg.norm(vector))
            for _ in range(2):
                for other in vectors[first:]:
                    vector -= (other @ vector) * other
        vectors.append(vector / np.linalg.norm(vector))
    return values, q @ np.array(vectors).T


def summed(rows: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum over all partitions of an array that ``partial`` computes from the batches of one partition.

    Arrays are added up in two steps on Spark, so the driver receives one, however many partitions there are.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((part.values.to_numpy() for b in batches for part in b.column(0)), np.zeros(1))  # [0] from idle tasks

    def one_row(make: Callable) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_arrays([pa.array([make(batches).ravel()], pa.list_(pa.float64()))], ["part"])
        return run

    parts = rows.mapInArrow(one_row(partial), "part array<double>").repartition(SUM_GROUPS)
    parts = parts.mapInArrow(one_row(add), "part array<double>").repartition(1)
    return np.array(parts.mapInArrow(one_row(add), "part array<double>").first().part)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, of whole numbers if they are."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    values = values.astype(np.int64 if values.dtype.kind in "iu" else np.float64)
    return values.reshape(len(vectors), -1)


@dataclass
class Whitening:
    """What :func:`fit_whitening` learnt from ``n`` distinct vectors.

    ``origin`` is one of the vectors and ``sums`` the sum of all vectors' differences from it, so that
    nothing is lost to rounding where all numbers are large.  ``components`` are unit vectors in columns.
    """

    n: int
    origin: np.ndarray
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the vectors' differences from the mean, exact for whole numbers."""
        return self.n * (vectors - self.origin.astype(vectors.dtype)) - self.sums.astype(vectors.dtype)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) / self.n @ self.components / np.sqrt(self.eigenvalues)


def distinct_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Each usable vector once, as column ``x``: finite, and as long as most distinct ones."""
    distinct = stored(vectors.where(is_finite_vector(F.col(vector)) & (F.size(vector) > 0)).select(F.col(vector).alias("x")).distinct(),
                      "distinct-vectors")
    return distinct.where(F.size("x") == (distinct.agg(F.mode(F.size("x"), deterministic=True)).first()[0] or 0))


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Mean, covariance (divided by the number of vectors) and leading components of :func:`distinct_vectors`.

    Components along which nothing varies are left out.  None without any vector.
    """
    some = distinct.first()
    if some is None:
        return None
    origin = np.array(some.x)

    def count_and_sum(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((np.append(b.num_rows, (as_matrix(b.column(0)) - origin).sum(axis=0)) for b in batches), np.zeros(len(origin) + 1))

    n, *sums = summed(distinct, count_and_sum)
    model = Whitening(int(n), origin, np.array(sums), np.empty(0), np.empty(0), np.empty(0))
    variance = covariance(distinct, lambda x: model.centred(x) / model.n, len(origin), model.n)
    values, vectors = leading_components(variance, components)
    varies = values > MIN_SHARE * np.trace(variance)
    model.eigenvalues, model.components = values[varies], vectors[:, varies]
    model.explained = model.eigenvalues / np.trace(variance)
    return model


def covariance(distinct: DataFrame, centred: Callable[[np.ndarray], np.ndarray], dims: int, n: int) -> np.ndarray:
    """Mean product of each two of the ``dims`` numbers that ``centred`` makes of every vector."""
    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        rows = (centred(as_matrix(b.column(0))) for b in batches)
        return sum((x.T @ x for x in rows), np.zeros((dims, dims)))

    return summed(distinct, products).reshape(dims, dims) / n


def whitened_vectors(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``vectors`` with their coordinates along the leading principal components, each of variance one.

    Added columns, replacing earlier ones of these names: ``whitened`` (one
    number per component, by falling variance), ``explained`` (each component's
    share of the total variance), ``deviation`` (squared distance from the mean
    times the square of ``n``, exact for whole numbers), ``n`` (distinct vectors
    that the mean and components come from) and ``identity_error`` (the most by
    which the covariance of the whitened distinct vectors misses the identity).

    Repeated vectors count once in the fit, but every row is returned.  Rows
    without a vector, with NULL or non-finite numbers in it, or with another
    length than most distinct vectors are left out.  Vectors that are all equal have no
    component, and an empty table gives an empty result.
    """
    whole = vectors.schema[vector].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = pa.int64() if whole else pa.float64()
    added = f"deviation {'long' if whole else 'double'}, whitened array<double>"
    kept = vectors.select([c for c in vectors.columns if c.lower() not in
                           ("whitened", "explained", "deviation", "n", "identity_error")])
    distinct = distinct_vectors(vectors, vector)
    model = fit_whitening(distinct, components)
    if model is None:
        return kept.where("false").selectExpr("*", "0L as n", *[f"cast(null as {t}) as {c}" for c, t in (
            part.split() for part in added.split(", "))], "array(0D) as explained", "0D as identity_error")
    count = len(model.eigenvalues)
    error = np.abs(covariance(distinct, model.project, count, model.n) - np.eye(count)).max(initial=0.0) if count else 0.0

    @F.arrow_udf(f"struct<{added.replace('deviation ', 'deviation: ').replace('whitened ', 'whitened: ')}>")
    def project(x: pa.Array) -> pa.Array:
        x = as_matrix(x)
        away = (model.centred(x)**2).sum(axis=1)
        turned = pa.array(model.project(x).ravel())
        starts = pa.array(np.arange(len(x) + 1) * count, pa.int32())
        return pa.StructArray.from_arrays([pa.array(away, kind), pa.ListArray.from_arrays(starts, turned)], ["deviation", "whitened"])

    usable = kept.where(is_finite_vector(F.col(vector)) & (F.size(vector) == len(model.origin)))
    return usable.withColumn("projected", project(vector)).select(
        *[F.col(c) for c in kept.columns], F.lit(model.n).cast("long").alias("n"), "projected.*",
        F.lit(model.explained.tolist()).cast("array<double>").alias("explained"), F.lit(float(error)).alias("identity_error"))
