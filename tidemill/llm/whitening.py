"""Embedding whitening: the leading principal components, each scaled to variance one.

Spark sums the centred products of all distinct vectors.  The covariance matrix,
whose size depends only on the vectors' length, is then reduced to tridiagonal
form by Householder reflections.  Bisection on Sturm counts finds its largest
eigenvalues, and inverse iteration their vectors.  Every row is projected with
the broadcast result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import saved

EPS = np.finfo(float).eps
LAST_SUMS = 8
CLUSTER = 1e-3              # eigenvalues this close, as a share of the matrix's norm, get their vectors made orthogonal


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit reflection vectors that bring a symmetric matrix to that form."""
    a, reflections = matrix.astype(float), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflections.append(v)
        rest = a[k + 1:, k + 1:]
        p = 2 * (rest @ v)
        w = p - (v @ p) * v
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * (v @ a[k + 1:, k]) * v
    return a.diagonal().copy(), a.diagonal(-1).copy(), reflections


def smaller_eigenvalues(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each value of ``at``: the sign changes of the Sturm sequence."""
    tiny = EPS * EPS * max(1e-280, float(np.abs(diagonal).max()) + float(np.abs(off).max(initial=0)))
    q = diagonal[0] - at
    count = (q < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        q = d - at - e * e / np.where(np.abs(q) < tiny, -tiny, q)
        count += q < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection of the interval that holds all of them."""
    reach = np.r_[0, np.abs(off)] + np.r_[np.abs(off), 0]
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    high += EPS * np.abs(high)
    wanted = len(diagonal) - 1 - np.arange(count)               # eigenvalues below the one sought
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = smaller_eigenvalues(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of falling eigenvalues as rows; those of a cluster are made orthogonal in every step."""
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm = np.abs(matrix).sum(0).max()
    random, found, first = np.random.default_rng(7), [], 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * norm:
            first = i
        shifted = matrix - (value + 2 * EPS * norm * (i - first + 1)) * np.eye(len(matrix))
        v = random.standard_normal(len(matrix))
        for _ in range(4):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            v /= np.linalg.norm(v)
            for _ in range(2):
                for earlier in found[first:]:
                    v -= (earlier @ v) * earlier
        found.append(v / np.linalg.norm(v))
    return np.array(found)


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows; none without variance."""
    diagonal, off, reflections = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(count, len(covariance)))
    values = values[values > len(covariance) * EPS * max(0.0, np.trace(covariance))]
    if not len(values):
        return values, np.zeros((0, len(covariance)))
    vectors = eigenvectors(diagonal, off, values)
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ v, v)
    largest = vectors[np.arange(len(vectors)), np.abs(vectors).argmax(1)]
    return values, vectors * np.sign(largest)[:, None]


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``n`` distinct vectors, their exact or floating ``sums``, and the components found."""

    n: int
    sums: list
    variance: float                 # of all dimensions together
    eigenvalues: np.ndarray
    components: np.ndarray          # one unit vector per row
    identity_error: float           # largest entry by which the whitened covariance misses the identity

    def project(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T


def _centred(x: np.ndarray, n: int, sums: list) -> np.ndarray:
    return x - np.array([s / n for s in sums])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _total(vectors: DataFrame, size: int, summed, kind: str = "double") -> np.ndarray:
    """Sum the array that ``summed`` makes of each batch's matrix over all rows.

    Tasks add up their own batches, a few more tasks add up those sums, and the
    driver gets ``LAST_SUMS`` arrays at most.
    """
    def adding(of_batch):
        def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(of_batch(b) for b in batches if b.num_rows)
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])
        return of_partition

    parts = vectors.select("vector").mapInArrow(adding(lambda b: summed(_matrix(b.column("vector"), size))), f"part array<{kind}>")
    last = parts.repartition(LAST_SUMS).mapInArrow(adding(lambda b: np.sum(b.column("part").to_numpy(zero_copy_only=False))), parts.schema)
    return sum(np.array(r["part"]) for r in last.collect())


def sound_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector is not null or empty and holds only finite numbers."""
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    return (embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
            .where((F.size("vector") > 0) & F.coalesce(finite, F.lit(False))))


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit a whitening to the distinct vectors of a table made by :func:`sound_vectors`; None for an empty one.

    Repeated vectors count once.  Where lengths differ, the most common one is
    fitted (of equally common ones the longest).  Sums of integer vectors are exact.
    """
    distinct = saved(vectors.select("vector").distinct())
    lengths = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    size, n = lengths["size"], lengths["count"]
    distinct = distinct.where(F.size("vector") == size)
    if distinct.schema["vector"].dataType.elementType.typeName() in ("float", "double"):
        sums = _total(distinct, size, lambda x: x.sum(0, dtype=float)).tolist()
    else:                           # in halves of 32 bits, whose sums fit a long
        low = _total(distinct, size, lambda x: (x.astype(np.int64) & 0xFFFFFFFF).sum(0), "bigint")
        high = _total(distinct, size, lambda x: (x.astype(np.int64) >> 32).sum(0), "bigint")
        sums = [int(a) + (int(b) << 32) for a, b in zip(low, high)]

    def products(x: np.ndarray) -> np.ndarray:
        centred = _centred(x, n, sums)
        return centred.T @ centred

    covariance = _total(distinct, size, products).reshape(size, size) / n
    values, vectors_ = principal_components((covariance + covariance.T) / 2, components)
    found = Whitening(n, sums, float(np.trace(covariance)), values, vectors_, 0.0)
    if not len(values):
        return found

    def moments(x: np.ndarray) -> np.ndarray:
        y = np.c_[np.ones(len(x)), found.project(x)]
        return y.T @ y

    second = _total(distinct, size, moments).reshape(len(values) + 1, -1) / n
    error = np.abs(second[1:, 1:] - np.outer(second[0, 1:], second[0, 1:]) - np.eye(len(values))).max()
    return Whitening(n, sums, found.variance, values, vectors_, float(error))


def whitened(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """Each vector with ``whitened``, its coordinates on the model's components.

    Vectors of another length than the model's are left out.  There are fewer
    coordinates than asked for where the fitted vectors vary in fewer directions.
    """
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, vector {vectors.schema['vector'].dataType.simpleString()}, whitened array<double>"
    size = len(model.sums) if model else 0
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = shared.value.project(_matrix(batch.column("vector"), size))
            ends = pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, y.ravel())], ["vec_id", "vector", "whitened"])

    return vectors.where((F.size("vector") == size) & F.lit(size > 0)).mapInArrow(project, schema)
