"""Whitens embeddings: uncorrelated components of unit variance.

The covariance comes from variances alone. For two dimensions a and b, the variance of a + b is
var(a) + var(b) + 2 cov(a, b), so sums of squares for every dimension and for the sum of every two
give all covariances. Entries are whole numbers, and their sums are exact however Spark splits
the rows. Only these sums, whose number depends on the dimension alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.vectors import as_lists, finite_vectors, matrix

#: Entries are counted in steps of 1/64, from -1,000,000 steps on. Those beyond LARGEST count as LARGEST.
STEPS, ZERO, LARGEST = 64, 1_000_000, 2**40
#: Components whose variance is below this share of the largest one are rounding noise.
LEAST_VARIANCE = 1e-11

WHOLE, REAL = "decimal(38,0)", "double"


@dataclass(frozen=True)
class Whitening:
    """rows: (row, deviation, whitened). explained: each component's share of the whole variance."""

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(STEPS * vectors), -LARGEST, LARGEST).astype(np.int64) + ZERO


def _exact(x: np.ndarray, bound: int) -> np.ndarray:
    """x for sums that reach ``bound``: as Python's unbounded numbers where 64 bits don't hold them."""
    return x if bound < 2**63 else x.astype(object)


def _sums(rows: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Adds up what ``measure`` returns for each batch, a number per position, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                found = measure(matrix(batch.column("vector"), size))
                total = total + (found if kind == REAL else found.astype(object))
        if np.ndim(total):
            values = pa.array(total) if kind == REAL else pa.array([int(v) for v in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], names=["position", "total"])

    parts = rows.select("vector").mapInArrow(run, f"position long, total {kind}")
    found = parts.groupBy("position").agg(F.sum("total").alias("total")).collect()
    return [r["total"] if kind == REAL else int(r["total"]) for r in sorted(found)]


def covariance(rows: DataFrame, size: int) -> tuple[int, list[int], list[list[int]]]:
    """The number of rows n, each dimension's sum, and n * n times the covariances, all exact."""

    def plain(vectors: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(vectors)], _exact(_whole(vectors), len(vectors) * (LARGEST + ZERO)).sum(axis=0)])

    n, *sums = _sums(rows, size, plain, WHOLE) or [0]
    if not n:
        return 0, [], []
    centre = np.array([s // n for s in sums])

    def squares(vectors: np.ndarray) -> np.ndarray:
        x = _whole(vectors) - centre
        x = _exact(x, 4 * len(x) * int(np.abs(x).max()) ** 2)
        return np.concatenate([(x * x).sum(axis=0), *[((x[:, a : a + 1] + x[:, a + 1 :]) ** 2).sum(axis=0) for a in range(size - 1)]])

    squared = _sums(rows, size, squares, WHOLE)
    # The centres are whole numbers, so a rest of each mean remains to be taken off.
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    scaled = [[0] * size for _ in range(size)]
    for a in range(size):
        scaled[a][a] = n * squared[a] - rest[a] ** 2
    pairs = iter(squared[size:])
    for a in range(size):
        for b in range(a + 1, size):
            of_sum = n * next(pairs) - (rest[a] + rest[b]) ** 2
            scaled[a][b] = scaled[b][a] = (of_sum - scaled[a][a] - scaled[b][b]) // 2
    return n, sums, scaled


def whiten(embeddings: DataFrame, keep: list[str], vector_col: str = "embedding", components: int = 32) -> Whitening:
    """Projects each vector on the components of largest variance, scaled to unit variance.

    ``rows`` has ``row`` (a struct of the columns ``keep``), ``deviation`` (the sum over dimensions
    of the squared distance from the mean in steps, times n * n, exact; null beyond 38 digits) and
    ``whitened``. A component's largest entry is positive, so reruns agree. ``identity_error`` is the
    largest difference between the covariance of the whitened values and the identity.

    Rows whose vector is null, of another dimension than most, or not finite are left out. Repeated
    rows count as often as they occur. Without any variance there are no components.
    """
    rows, size = finite_vectors(embeddings, keep, vector_col)
    n, sums, scaled = covariance(rows, size)
    schema = StructType([rows.schema["row"], *StructType.fromDDL(f"deviation {WHOLE}, whitened array<double>").fields])
    if not n:
        return Whitening(rows.sparkSession.createDataFrame([], schema), 0, [], 0.0)
    variances, vectors = np.linalg.eigh(np.array([[v / n**2 for v in line] for line in scaled]))
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > max(variances.max(), 0) * LEAST_VARIANCE]
    variances, vectors = variances[order], vectors[:, order]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    trace = sum(scaled[a][a] for a in range(size)) / n**2

    centre = np.array([s // n for s in sums])
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)])

    def project(given: np.ndarray) -> np.ndarray:
        return (_whole(given) - centre - rest / n) @ vectors / np.sqrt(variances)

    def products(given: np.ndarray) -> np.ndarray:
        values = np.column_stack([np.ones(len(given)), project(given)])
        return (values.T @ values).ravel()

    moments = np.array(_sums(rows, size, products, REAL)).reshape(len(order) + 1, -1) / n
    error = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(len(order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = matrix(batch.column("vector"), size)
            apart = _whole(given) - centre
            apart = _exact(apart, size * (n * (int(np.abs(apart).max(initial=0)) + 1)) ** 2) * n - rest
            squared = [int(v) for v in (apart * apart).sum(axis=1)]
            deviation = pa.array([v if v < 10**38 else None for v in squared], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column("row"), deviation, as_lists(project(given))], names=["row", "deviation", "whitened"])

    return Whitening(rows.mapInArrow(run, schema), n, [float(v / trace) for v in variances], float(np.abs(error).max(initial=0)))
