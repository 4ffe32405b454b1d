"""Whitening against numpy on the same whole numbers, and against fractions for exact sums."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from ledgerloom.llm.vectors import finite_vectors
from ledgerloom.llm.whitening import covariance, whiten


@pytest.fixture
def table(spark):
    def make(vectors, parts=3):
        rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate(vectors)]
        return spark.createDataFrame(rows, "vec_id long, embedding array<float>, row string").repartition(parts)

    return make


def mixed(n: int, size: int) -> np.ndarray:
    rng = np.random.default_rng(7)
    return (rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) + rng.normal(size=size) * 50).astype(np.float32)


def test_whitened_values_equal_numpy(table):
    given = mixed(300, 6)
    x = np.floor(64 * given.astype(float)) + 1_000_000
    v = np.cov(x.T, bias=True)
    e, u = np.linalg.eigh(v)
    found = whiten(table(given), ["vec_id", "row"], components=4)
    rows = {r.row.vec_id: r for r in found.rows.collect()}
    got = np.array([rows[i].whitened for i in range(300)])
    want = (x - x.mean(axis=0)) @ u[:, ::-1][:, :4] / np.sqrt(e[::-1][:4])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-6)
    assert np.allclose(found.explained, e[::-1][:4] / np.trace(v))
    assert (found.n, found.identity_error < 1e-9) == (300, True)
    whole = x.astype(int)
    assert [int(rows[i].deviation) for i in range(300)] == [sum(int(300 * a - s) ** 2 for a, s in zip(row, whole.sum(axis=0))) for row in whole]


@pytest.mark.parametrize("scale", [1, 2.0**24])
def test_covariances_are_exact(table, scale):
    given = (mixed(50, 3) * scale).astype(np.float32)
    x = [[int(np.floor(64 * float(c))) + 1_000_000 for c in row] for row in given]
    rows, size = finite_vectors(table(given), ["vec_id"], "embedding")
    n, sums, scaled = covariance(rows, size)
    mean = [Fraction(sum(c), n) for c in zip(*x)]
    assert sums == [sum(c) for c in zip(*x)]
    for a in range(size):
        for b in range(size):
            assert Fraction(scaled[a][b], n * n) == sum((row[a] - mean[a]) * (row[b] - mean[b]) for row in x) / n


def test_odd_vectors(table):
    nan, inf = float("nan"), float("inf")
    odd = [[1, 2], None, [None, 1], [nan, 1], [inf, 1], [1, 2, 3], [], [3, 5], [3, 5], [4, 0]]
    found = whiten(table(odd), ["vec_id"])
    assert sorted(r.row.vec_id for r in found.rows.collect()) == [0, 7, 8, 9]
    assert (found.n, len(found.explained)) == (4, 2)
    same = whiten(table([[1, 2]] * 5), ["vec_id"])
    assert (same.n, same.explained, {len(r.whitened) for r in same.rows.collect()}) == (5, [], {0})
    line = whiten(table([[1, 2], [2, 4], [5, 10]]), ["vec_id"])
    assert (len(line.explained), line.explained[0]) == (1, pytest.approx(1))
    none = whiten(table([None, []]), ["vec_id"])
    assert (none.n, none.rows.count(), none.explained) == (0, 0, [])
