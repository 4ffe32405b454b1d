"""The neighbour search against a comparison with all vectors."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import neighbours
from ledgerloom.llm.neighbours import nearest_neighbours


def table(spark, vectors: dict):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v]) for i, v in vectors.items()], "vec_id long, embedding array<float>")


def answers(found) -> dict:
    lists = defaultdict(list)
    for r in sorted(found.collect()):
        assert r["rank"] == len(lists[r["query"]]) + 1
        lists[r["query"]].append((r["id"], r["score"]))
    return lists


def exact(vectors: dict, query: int, k: int) -> list:
    score = {i: float((np.float32(vectors[query]).astype(float) * np.float32(v).astype(float)).sum()) for i, v in vectors.items() if i != query}
    return sorted(score.items(), key=lambda item: (-item[1], item[0]))[:k]


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BIN_ROWS", 300)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 12))
    vectors = {i: centres[i % 30] * rng.uniform(0.5, 2) + rng.normal(size=12) * 0.4 for i in range(1500)}
    vectors |= {i: vectors[7] for i in range(1500, 2100)}  # one vector owns over a fourth of the rows
    got = answers(nearest_neighbours(table(spark, vectors).repartition(5), F.col("id") % 20 == 0, k=10, sample_rows=800, leaf_rows=20))
    queries = [i for i in vectors if i % 20 == 0]
    assert sorted(got) == queries
    hits = 0
    for q in queries:
        want = exact(vectors, q, 10)
        assert len(got[q]) == 10 and q not in dict(got[q])
        assert [s for _, s in got[q]] == sorted((s for _, s in got[q]), reverse=True)
        hits += len(dict(want).keys() & dict(got[q]).keys())
    assert hits / (10 * len(queries)) > 0.9
    # Copies tie, so the smallest ids come first, but for the query's own.
    assert [i for i, _ in got[1500]] == [i for i, _ in exact(vectors, 1500, 10)]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    vectors = {0: [1, 0], 1: [1, 0], 2: [0, 1], 3: [0, 0], 4: None, 5: [None, 1], 6: [nan, 1], 7: [inf, 1], 8: [1], 20: [-1, 0], None: [9, 9], 40: [0, 0]}
    rows = table(spark, vectors)
    got = answers(nearest_neighbours(rows.union(rows), F.col("id") % 20 == 0))
    assert got == {0: [(1, 1.0), (2, 0.0), (20, -1.0)], 20: [(2, 0.0), (0, -1.0), (1, -1.0)]}
    assert nearest_neighbours(rows.limit(0), F.col("id") % 20 == 0).count() == 0
    assert nearest_neighbours(rows, F.col("id") == 99).count() == 0
    assert nearest_neighbours(table(spark, {20: [1, 2]}), F.col("id") % 20 == 0).count() == 0
