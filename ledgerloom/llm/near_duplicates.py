"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates.

Each document's set of word shingles is hashed once. The hash range is cut into bins, and the
smallest hash in each bin is the document's signature; an empty bin borrows from the first filled
bin of its own fixed random order (optimal densification), so that each position still matches
with the probability of the sets' Jaccard similarity. Documents that agree on a band of the
signature share a bucket.

``stars`` links the members of the buckets after a comparison of their whole sets. Documents with
equal sets are represented by the first of them from the start.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.stars import crowded, linked_groups
from ledgerloom.llm.storage import leaves_only_its_result, written
from ledgerloom.llm.words import annotate, mix, run_hash, words_of

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
SKETCH_BITS = 512
SKETCH = [f"bits_{k}" for k in range(SKETCH_BITS // 64)]


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct shingle, sorted by both.

    A text of fewer words is one shingle; one without words has none.
    """
    found = words_of(texts)
    at, hashes = found.runs(words)
    rows = found.row[at]
    for n in range(1, words):
        short = np.flatnonzero(found.counts == n)
        first = found.first[short]
        rows = np.concatenate([rows, short])
        hashes = np.concatenate([hashes, run_hash([found.hash[first + k] for k in range(n)])])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


@functools.cache
def _lenders(bins: int) -> np.ndarray:
    """For each bin, all bins in the order in which it borrows from them."""
    return np.argsort(mix(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins), axis=1)


def signatures(rows: np.ndarray, hashes: np.ndarray, n: int, bins: int) -> np.ndarray:
    """One row of ``bins`` minima for each of ``n`` sets; the rows of empty sets stay EMPTY."""
    cell = rows * bins + ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    new = np.ones(len(cell), bool)
    new[1:] = cell[1:] != cell[:-1]
    out = np.full(n * bins, EMPTY)
    out[cell[new]] = hashes[new]  # sorted hashes: the first of a bin is its smallest
    out = out.reshape(n, bins)
    filled = out != EMPTY
    order = _lenders(bins)
    row, at = np.nonzero(~filled & filled.any(axis=1)[:, None])
    values = out.copy()
    for step in range(bins):
        source = order[at, step]
        hit = filled[row, source]
        values[row[hit], at[hit]] = out[row[hit], source[hit]]
        row, at = row[~hit], at[~hit]
        if not len(row):
            break
    return values


def fingerprints(docs: DataFrame, words: int, bands: int, band_rows: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, n_shingles, a 128-bit digest of the set (part_a, part_b), sketch and band keys."""

    def measure(texts: pa.Array) -> dict:
        rows, hashes = shingle_sets(texts, words)
        n = len(texts)
        bounds = np.searchsorted(rows, np.arange(n + 1))
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(k)))]) for k in (1, 2)]
        digests = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
        bits = np.bincount(rows * SKETCH_BITS + (hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=n * SKETCH_BITS) & 1
        sketch = np.packbits(bits.astype(bool).reshape(n, SKETCH_BITS), axis=1).view(np.int64)
        grid = signatures(rows, hashes, n, bands * band_rows).reshape(n, bands, band_rows)
        keys = run_hash([np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands)), *(grid[:, :, k] for k in range(band_rows))])
        filled = np.diff(bounds) > 0
        offsets = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
        return {
            "n_shingles": pa.array(np.diff(bounds)),
            "part_a": pa.array(digests[0]),
            "part_b": pa.array(digests[1]),
            **{name: pa.array(np.ascontiguousarray(sketch[:, k])) for k, name in enumerate(SKETCH)},
            "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[filled].ravel().view(np.int64))),
        }

    fields = f"n_shingles long, part_a long, part_b long, {', '.join(f'{c} long' for c in SKETCH)}, bands array<long>"
    return annotate(docs, measure, fields, [id_col], text_col).select(F.col("row")[id_col].alias("doc_id"), "*").drop("row")


def whole_sets(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: id and the hashes of all its distinct shingles."""

    def measure(texts: pa.Array) -> dict:
        rows, hashes = shingle_sets(texts, words)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        return {"shingles": pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64)))}

    return annotate(docs, measure, "shingles array<long>", [id_col], text_col).select(F.col("row")[id_col].alias("doc_id"), "shingles")


@leaves_only_its_result
def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 25, band_rows: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups documents whose sets of word shingles are at least ``percent`` % similar (Jaccard).

    Returns one row per document: doc_id, n_shingles, component_id (the smallest id that links
    lead to, its own included) and kept (whether that is its own). A similar pair meets in at
    least one of 25 bands of 5 with a probability of 0.9999 at 80 %.

    Null and blank texts have no shingles and no links. A null id gives a null component_id and
    is kept. Rows that repeat an id share their links and their verdict. Other columns are
    ignored. An empty table gives an empty result.
    """
    prints = written(fingerprints(docs, words, bands, band_rows, id_col, text_col))
    digest = ["part_a", "part_b", "n_shingles"]
    copies = prints.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first"))
    firsts = prints.join(copies, digest).where("doc_id = first").withColumnRenamed("doc_id", "node").dropDuplicates(["node"])
    members = firsts.select("node", F.explode("bands").alias("band"))
    members = written(crowded(members, firsts.select("node", F.col("n_shingles").alias("size"), *SKETCH)))

    def sets_of(nodes: DataFrame) -> DataFrame:
        asked = docs.join(nodes.withColumnRenamed("node", id_col), id_col, "left_semi")
        return whole_sets(asked, words, id_col, text_col).withColumnRenamed("doc_id", "node")

    labels = linked_groups(members, sets_of, percent, SKETCH)
    out = prints.join(copies, digest, "left")
    out = out.join(labels.withColumnRenamed("node", "first"), "first", "left")
    out = out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "first", "doc_id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))

