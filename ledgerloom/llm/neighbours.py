"""Approximate nearest neighbours by inner product, through a tree of k-means clusters.

The tree is learned from a bounded sample; every vector then goes down to its leaf. A query visits
leaves best bin first: a priority queue holds the clusters seen so far, the closest is opened
next. How many leaves to visit is calibrated: some queries are compared with all vectors, and the
visits widen until they reach the wanted share of the true neighbours.

A vector with one more coordinate, chosen so that all have the same length, is the closer to a
query the larger their inner product, so clusters by distance serve the inner product too.

Copies of a vector count as one until the end, with their smallest ids. Leaves are packed into
bins of similar size, and a leaf with very many vectors is split over several bins, so no task gets
more than BIN_ROWS vectors and QUERY_ROWS queries on average, whatever the data.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import written
from ledgerloom.llm.vectors import finite_vectors, matrix

BIN_ROWS, QUERY_ROWS = 8192, 8192
#: Products this close to the last place, relative to the vectors' lengths, are worked out again in a fixed order.
ROUNDING = 1e-12


@dataclass
class Tree:
    """Cluster centres of a hierarchical k-means; node 0 is the root, and a node without children a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    @property
    def leaves(self) -> list[int]:
        """Nodes without children, from left to right."""
        found, open_nodes = [], [0]
        while open_nodes:
            node = open_nodes.pop()
            if not self.children[node]:
                found.append(node)
            open_nodes += reversed(self.children[node])
        return found


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def grow_tree(points: np.ndarray, branches: int, leaf_rows: int, steps: int = 8, seed: int = 0) -> Tree:
    """Splits the points into ``branches`` clusters, and each of these again, down to ``leaf_rows`` points."""
    rng, tree, todo = np.random.default_rng(seed), Tree(), []

    def add(members: np.ndarray) -> int:
        tree.centres.append(points[members].mean(axis=0))
        tree.children.append([])
        todo.append((len(tree.centres) - 1, members))
        return len(tree.centres) - 1

    add(np.arange(len(points)))
    while todo:
        node, members = todo.pop()
        if len(members) <= leaf_rows:
            continue
        inside = points[members]
        centres = inside[rng.choice(len(members), min(branches, len(members)), replace=False)]
        for _ in range(steps):
            cluster = _nearest(inside, centres)
            centres = np.array([inside[cluster == c].mean(axis=0) for c in np.unique(cluster)])
        cluster = _nearest(inside, centres)
        if len(np.unique(cluster)) > 1:
            tree.children[node] = [add(members[cluster == c]) for c in np.unique(cluster)]
    return tree


def leaf_of(tree: Tree, points: np.ndarray) -> np.ndarray:
    """The leaf that each point reaches by always taking the nearest child, as a place in ``tree.leaves``."""
    place = {node: k for k, node in enumerate(tree.leaves)}
    found, todo = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
    while todo:
        node, members = todo.pop()
        below = tree.children[node]
        if not below:
            found[members] = place[node]
        elif len(members):
            child = _nearest(points[members], np.array([tree.centres[c] for c in below]))
            todo += [(c, members[child == k]) for k, c in enumerate(below)]
    return found


def best_bins(tree: Tree, points: np.ndarray, visits: int) -> list[list[int]]:
    """For each point, the first ``visits`` leaves (as places in ``tree.leaves``), closest cluster first."""
    place = {node: k for k, node in enumerate(tree.leaves)}
    centres = np.array(tree.centres)
    distances = (centres**2).sum(axis=1) - 2 * points @ centres.T
    found = []
    for distance in distances.tolist():
        queue, visited = [(distance[0], 0)], []
        while queue and len(visited) < visits:
            _, node = heapq.heappop(queue)
            if tree.children[node]:
                for child in tree.children[node]:
                    heapq.heappush(queue, (distance[child], child))
            else:
                visited.append(place[node])
        found.append(visited)
    return found


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.maximum(longest**2 - (vectors**2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def _directions(queries: np.ndarray, longest: float) -> np.ndarray:
    """Queries as long as the longest vector, as places in the space of the clusters."""
    scale = longest / np.sqrt((queries**2).sum(axis=1, keepdims=True))
    return np.column_stack([queries * scale, np.zeros(len(queries))])


def _closest(products: np.ndarray, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector number and inner product of each query's k best, ties to smaller ids.

    The fast products only choose who may be among the best: equal vectors can differ in the last
    digit there. Products of minus infinity are left out.
    """
    slack = ROUNDING * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0)
    least = np.partition(products, -k, axis=1)[:, -k] if products.shape[1] > k else np.full(len(products), -np.inf)
    q, v = np.nonzero((products >= (least - slack)[:, None]) & (products > -np.inf))
    score = (queries[q] * vectors[v]).sum(axis=1)
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], v[rank < k], score[rank < k]


def _top(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def distinct_vectors(vectors: DataFrame, k: int, is_query: Column) -> DataFrame:
    """One row per different vector: its smallest id, its k smallest ids, and whether a query has it."""
    same = Window.partitionBy("key", "vector").orderBy("id")
    keyed = vectors.withColumn("key", F.xxhash64("vector"))
    first = keyed.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k)
    first = first.groupBy("key", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    asked = keyed.where(is_query).select("key", "vector").distinct().withColumn("asked", F.lit(True))
    return first.join(asked, ["key", "vector"], "left").select(F.col("ids")[0].alias("id"), "ids", "key", "vector", F.coalesce("asked", F.lit(False)).alias("asked"))


def visits_needed(vectors: DataFrame, tree: Tree, size: int, longest: float, k: int, recall: float, trials: int) -> int:
    """How many leaves to visit so that ``trials`` queries find the share ``recall`` of their k neighbours.

    These queries are compared with every vector.
    """
    rows = vectors.where("asked").orderBy(F.xxhash64("id"), "id").limit(trials).select("id", "vector").collect()
    asked, queries = np.array([r.id for r in rows]), np.array([r.vector for r in rows])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given, ids = matrix(batch.column("vector"), size), batch.column("id").to_numpy()
            products = queries @ given.T
            products[asked[:, None] == ids] = -np.inf
            q, v, score = _closest(products, queries, given, ids, k)
            leaf = leaf_of(tree, _lengthened(given, longest))
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (asked[q], ids[v], score, leaf[v])], names=["query", "id", "score", "leaf"])

    true = _top(vectors.select("id", "vector").mapInArrow(run, "query long, id long, score double, leaf long"), k).select("query", "leaf").collect()
    leaves = len(tree.leaves)
    visit = {q: {leaf: n for n, leaf in enumerate(order, 1)} for q, order in zip(asked.tolist(), best_bins(tree, _directions(queries, longest), leaves))}
    widths = sorted(visit[r["query"]][r["leaf"]] for r in true)
    return widths[min(int(np.ceil(recall * len(widths))), len(widths)) - 1] if widths else 1


def _bins(counts: dict[int, int], leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """First bin and number of bins of each leaf. Small neighbouring leaves share one."""
    first, parts, current, filled = np.zeros(leaves, np.int64), np.ones(leaves, np.int64), 0, 0
    for leaf in range(leaves):
        rows = counts.get(leaf, 0)
        if filled and filled + rows > BIN_ROWS:
            current, filled = current + 1, 0
        first[leaf] = current
        if rows > BIN_ROWS:
            parts[leaf] = -(-rows // BIN_ROWS)
            current, filled = current + parts[leaf], 0
        else:
            filled += rows
    return first, parts


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    recall: float = 0.95,
    sample_rows: int = 20_000,
    branches: int = 8,
    leaf_rows: int = 64,
    trials: int = 256,
) -> DataFrame:
    """Finds for each query row the k other rows with the largest inner product.

    is_query: a condition on the column ``id``, the row's id. Returns ``query``, ``rank`` (from 1),
    ``id`` and ``score``, nearest first, ties to the smaller id; all others where there are fewer
    than k. The score is exact; ``recall`` is the share of true neighbours that the calibration asks
    for. The tree learns from ``sample_rows`` vectors at most; all are indexed.

    Rows without an id, and vectors that are null, zero, not finite or of another dimension than
    most, take no part. Of several rows with one id, the smallest vector counts.
    """
    spark = embeddings.sparkSession
    usable, size = finite_vectors(embeddings, [id_col], vector_col)
    usable = usable.where(F.exists("vector", lambda c: c != 0)).select(F.col("row")[id_col].cast("long").alias("id"), "vector")
    single = written(usable.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector")))
    vectors = written(distinct_vectors(single, k + 1, is_query))
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, c: s + c * c)))).first()[0]
    empty = spark.createDataFrame([], "query long, rank int, id long, score double")
    if longest is None or vectors.where("asked").isEmpty():
        return empty

    sample = vectors.select("vector").orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow().column("vector").combine_chunks()
    tree = grow_tree(_lengthened(matrix(sample, size), longest), branches, leaf_rows)
    visits = visits_needed(vectors, tree, size, longest, k, recall, trials)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaf_of(tree, _lengthened(matrix(batch.column("vector"), size), longest))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    indexed = written(vectors.select("id", "ids", "vector").mapInArrow(place, "id long, ids array<long>, vector array<double>, leaf long"))
    counts = {r["leaf"]: r["count"] for r in indexed.groupBy("leaf").count().collect()}
    first, parts = _bins(counts, len(tree.leaves))
    queries = vectors.where("asked")
    blocks = -(-queries.count() // QUERY_ROWS)

    def dispatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sends each query once to every bin that holds a leaf on its way."""
        for batch in batches:
            given = matrix(batch.column("vector"), size)
            rows, bins, leaves = [], [], []
            for row, visited in enumerate(best_bins(tree, _directions(given, longest), visits)):
                by_bin: dict[int, list[int]] = {}
                for leaf in visited:
                    for part in range(parts[leaf]):
                        by_bin.setdefault(int(first[leaf]) + part, []).append(leaf)
                rows += [row] * len(by_bin)
                bins += by_bin.keys()
                leaves += by_bin.values()
            sent = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(bins, pa.int64()), pa.array(leaves, pa.list_(pa.int64()))], names=["id", "vector", "bin", "leaves"])

    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    sent = queries.select("id", "vector").mapInArrow(dispatch, "id long, vector array<double>, bin long, leaves array<long>").withColumn("block", block)
    of_leaf = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("leaf").cast("int") + 1)
    stored = indexed.withColumn("bin", of_leaf(first) + F.pmod(F.xxhash64("id"), of_leaf(parts)))
    stored = stored.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, given, leaf = held.column("id").to_numpy(), matrix(held.column("vector").combine_chunks(), size), held.column("leaf").to_numpy()
        members = {int(value): np.flatnonzero(leaf == value) for value in np.unique(leaf)}
        found = []
        for part in asked.to_batches(max_chunksize=512):
            queries = matrix(part.column("vector"), size)
            visitors: dict[int, list[int]] = {}
            for row, leaves in enumerate(part.column("leaves").to_pylist()):
                for value in leaves:
                    visitors.setdefault(value, []).append(row)
            products = np.full((len(queries), len(ids)), -np.inf)
            for value in visitors.keys() & members.keys():
                products[np.ix_(visitors[value], members[value])] = queries[visitors[value]] @ given[members[value]].T
            q, v, score = _closest(products, queries, given, ids, k + 1)
            found.append(pa.table({"query": part.column("id").take(pa.array(q)), "id": ids[v], "score": score, "ids": held.column("ids").take(pa.array(v)).combine_chunks()}))
        empty = pa.schema([("query", pa.int64()), ("id", pa.int64()), ("score", pa.float64()), ("ids", pa.list_(pa.int64()))])
        return pa.concat_tables([part.cast(empty) for part in found]) if found else empty.empty_table()

    near = sent.groupBy("bin", "block").cogroup(stored.groupBy("bin", "block")).applyInArrow(search, "query long, id long, score double, ids array<long>")
    each = F.transform("ids", lambda i: F.struct((-F.col("score")).alias("far"), i.alias("id")))
    answers = _top(near, k + 1).groupBy("query").agg(F.sort_array(F.flatten(F.collect_list(each))).alias("near"))

    # Every query row gets the answers of its vector, without itself.
    askers = single.where(is_query).withColumn("key", F.xxhash64("vector"))
    of_vector = queries.select("key", "vector", F.col("id").alias("query")).join(answers, "query", "left").select("key", "vector", "near")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    listed = askers.join(of_vector, ["key", "vector"]).select(F.col("id").alias("query"), F.posexplode(others))
    return listed.select("query", (F.col("pos") + 1).alias("rank"), "col.id", (-F.col("col.far")).alias("score"))
