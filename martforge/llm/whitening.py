"""Whitening of embedding vectors along their principal components.

Tasks reduce their centred vectors to triangles by QR, triangles of many tasks
to one, and `bidiagonal` finds the components from that. No product of the
vectors with themselves is formed, so small components keep their precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.bidiagonal import principal_directions
from martforge.runtime import stored

#: Rows reduced at once, in times the dimension, and tasks that reduce the triangles of all others.
BLOCK = 16
MERGERS = 8


@dataclass(frozen=True)
class Whitening:
    """What `fit` found: `n` distinct vectors and their `sums`; `values` are the components' variances, falling.

    `directions` has a unit vector in each column. `total` is the variance in
    all directions. `identity_error` is the largest entry, without sign, of the
    whitened vectors' covariance minus the identity.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The mean goes in two parts, so that whole numbers lose nothing by it."""
        whole = np.floor(self.sums / max(self.n, 1))
        return vectors - whole - (self.sums - self.n * whole) / max(self.n, 1)

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.directions / np.sqrt(self.values))


def usable(vector: str = "vector"):
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of `of(vectors)`, `size` numbers, over all tasks."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += of(_matrix(batch.column("vector"))).ravel()
        yield pa.record_batch({"place": np.arange(size), "value": total})

    sums = np.zeros(size)
    for place, value in rows.select("vector").mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        sums[place] = value
    return sums


def _triangle(rows: DataFrame, size: int, before: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> DataFrame:
    """The rows of each task as at most `size` rows with the same products between columns."""

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros((0, size))
        for batch in batches:
            vectors = before(_matrix(batch.column("vector"))) if batch.num_rows else top[:0]
            for k in range(0, len(vectors), BLOCK * size):
                top = np.linalg.qr(np.concatenate([top, vectors[k : k + BLOCK * size]]), mode="r")
        flat = pa.array(top.ravel())
        yield pa.record_batch({"vector": pa.ListArray.from_arrays(np.arange(0, top.size + 1, size, dtype=np.int32), flat)})

    return rows.select("vector").mapInArrow(reduce, "vector array<double>")


def fit(rows: DataFrame, components: int = 16) -> Whitening:
    """Principal components of the distinct vectors of `rows` (vector: array of numbers).

    Vectors that are null or empty, or hold a null or non-finite entry, take no
    part, nor do those of another length than most. Directions without variance
    are no components, so there may be fewer than asked for, or none. The
    vectors' sums are exact if they are whole numbers below 2**53.
    """
    vectors = rows.where(usable()).select(F.transform("vector", lambda x: x.cast("double")).alias("vector"))
    vectors = stored(vectors.distinct(), "distinct-vectors")
    most = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not most:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    size, n = most
    vectors = vectors.where(F.size("vector") == size)
    found = Whitening(n, _summed(vectors, lambda x: x.sum(0), size), np.zeros(0), np.zeros((size, 0)), 0.0)
    triangles = _triangle(_triangle(vectors, size, found.centred).repartition(MERGERS), size)
    last = np.linalg.qr(np.array([[0.0] * size] * size + [row.vector for row in triangles.collect()]), mode="r")
    squares, directions = principal_directions(last, components)
    found = Whitening(n, found.sums, squares / n, directions, float((last**2).sum() / n))
    k = len(squares)
    products = _summed(vectors, lambda x: found.whitened(x).T @ found.whitened(x), k * k).reshape(k, k) if k else np.eye(0)
    error = float(np.abs(products / n - np.eye(k)).max(initial=0))
    return Whitening(n, found.sums, found.values, directions, found.total, error)


def whiten(rows: DataFrame, found: Whitening) -> DataFrame:
    """`rows` with the column `whitened`: the vector along each component, in units of its deviation.

    Rows whose vector could not take part in `fit` are left out. An input column
    of this name is replaced.
    """
    rows = rows.drop("whitened").where(usable() & (F.size("vector") == len(found.sums)))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = found.whitened(_matrix(batch.column("vector")))
                at = np.arange(0, flat.size + 1, max(flat.shape[1], 1), dtype=np.int32) if flat.size else np.zeros(batch.num_rows + 1, np.int32)
                yield batch.append_column("whitened", pa.ListArray.from_arrays(at, pa.array(flat.ravel())))

    return rows.mapInArrow(work, rows.withColumn("whitened", F.lit(None).cast("array<double>")).schema)
