"""Finds the documents, and the words in them, that repeat text of a benchmark.

A benchmark item counts as present where a window of its consecutive words occurs. The search is
a set join with a prefix filter: as a window must occur whole, its rarest word must, so only
places of that word are looked at. The words' frequencies come from the documents themselves. The
word's place in the window gives the only start that is possible; where that leaves room for the
whole window within the document, all its words are compared.

The index of windows is sent to every task. It is cut into blocks of a fixed number of windows,
and the documents are read once for each block, so its size doesn't grow with the benchmark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import written
from ledgerloom.llm.words import ALPHANUMERIC, annotate, run_hash, words_of

HITS = "n_words long, hits array<struct<start: long, stop: long>>, items array<string>"


def benchmark_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows: key, words (hashes, in order) and the items that hold it."""

    def measure(texts: pa.Array) -> dict:
        found = words_of(texts, ALPHANUMERIC)
        lengths = np.minimum(found.counts, window)
        n = np.where(lengths > 0, found.counts - lengths + 1, 0)
        row = np.repeat(np.arange(found.rows), n)
        start = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + found.first[row]
        sizes = lengths[row]
        words = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
            pa.array(found.hash[np.repeat(start, sizes) + _ramp(sizes)].view(np.int64)),
        )
        return {"windows": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32)), words)}

    found = annotate(items, measure, "windows array<array<long>>", [id_col], text_col)
    each = found.select(F.coalesce(F.col("row")[id_col].cast("string"), F.lit("")).alias("item"), F.explode("windows").alias("words"))
    return each.groupBy("words").agg(F.collect_set("item").alias("items"))


def _ramp(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each run of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class WindowIndex:
    """The windows of one block, by their rarest word."""

    def __init__(self, words: list[np.ndarray], items: list[list[str]], frequency: dict[int, int]):
        words = [w.astype(np.int64).view(np.uint64) for w in words]
        offset = np.array([min(range(len(w)), key=lambda k: (frequency.get(int(w[k]), 0), k)) for w in words], np.int64)
        prefix = np.array([w[k] for w, k in zip(words, offset)], np.uint64)
        order = np.argsort(prefix, kind="stable")
        self.offset, self.items = offset[order], [items[k] for k in order]
        self.length = np.array([len(words[k]) for k in order], np.int64)
        self.key = np.array([run_hash(list(words[k][:, None]))[0] for k in order], np.uint64)
        self.prefix, self.first, self.number = np.unique(prefix[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 20, bool)  # by the low bits of a word's hash: whether to look it up at all
        self.maybe[(self.prefix & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def search(self, texts: pa.Array) -> dict:
        """For each text: number of words, ranges of words in occurring windows, their items."""
        found = words_of(texts, ALPHANUMERIC)
        first = found.first
        at = np.flatnonzero(self.maybe[(found.hash & np.uint64((1 << 20) - 1)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.prefix, found.hash[at]), len(self.prefix) - 1)
        exact = self.prefix[place] == found.hash[at]
        at, place = at[exact], place[exact]
        number = self.number[place]
        window = np.repeat(self.first[place], number) + _ramp(number)
        start = np.repeat(at, number) - self.offset[window]
        row = np.repeat(found.row[at], number)
        fits = (start >= first[row]) & (start + self.length[window] <= first[row + 1])
        window, start, row = window[fits], start[fits], row[fits]
        equal = np.zeros(len(window), bool)
        for n in np.unique(self.length[window]):
            some = np.flatnonzero(self.length[window] == n)
            equal[some] = run_hash([found.hash[start[some] + k] for k in range(n)]) == self.key[window[some]]
        window, start, row = window[equal], start[equal], row[equal]
        cover = np.zeros(len(found.hash) + 1, np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + self.length[window], -1)
        hit = np.cumsum(cover[:-1]) > 0
        joined = hit[1:] & hit[:-1] & (found.row[1:] == found.row[:-1])
        begins = np.flatnonzero(hit & ~np.concatenate([[False], joined])) if len(hit) else np.zeros(0, np.int64)
        stops = np.flatnonzero(hit & ~np.concatenate([joined, [False]])) + 1 if len(hit) else np.zeros(0, np.int64)
        where = found.row[begins]
        ranges = pa.StructArray.from_arrays([pa.array(begins - first[where]), pa.array(stops - first[where])], ["start", "stop"])
        items: list[list[str]] = [[] for _ in range(found.rows)]
        for r, w in np.unique(np.stack([row, window], axis=1), axis=0):
            items[r] += self.items[w]
        return {
            "n_words": pa.array(found.counts),
            "hits": pa.ListArray.from_arrays(pa.array(np.searchsorted(where, np.arange(found.rows + 1)).astype(np.int32)), ranges),
            "items": pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
        }


def word_frequencies(docs: DataFrame, words: np.ndarray, text_col: str) -> dict[int, int]:
    """How often the given words (sorted hashes) occur in all documents."""

    def measure(texts: pa.Array) -> dict:
        found = words_of(texts, ALPHANUMERIC)
        place = np.minimum(np.searchsorted(words, found.hash), len(words) - 1)
        word, n = np.unique(place[words[place] == found.hash], return_counts=True)
        counts = pa.StructArray.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])
        ends = np.full(found.rows + 1, len(word), np.int32)
        ends[0] = 0
        return {"counts": pa.ListArray.from_arrays(pa.array(ends), counts)}

    found = annotate(docs, measure, "counts array<struct<word: long, n: long>>", [], text_col)
    total = found.select(F.inline("counts")).groupBy("word").agg(F.sum("n").alias("n"))
    return {int(words[r.word]): r.n for r in total.collect()}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_windows: int = 200_000,
) -> DataFrame:
    """Returns one row per document: ``row`` (its columns ``keep``), n_words, hits and items.

    hits: ranges of word numbers (start, stop exclusive) that windows of the benchmark cover.
    items: sorted ids, as text, of the items with a window in the document. Words are runs of
    ASCII letters and digits and of everything outside ASCII; A-Z count as a-z. An item of fewer
    words than a window, but not none, is one window. Null texts have no words; a null item id
    reads as the empty string. Without any window, all documents come back without hits.

    block_windows: how many windows one pass holds in memory (about 0.3 kB each).
    """
    windows = written(benchmark_windows(benchmark, window, item_col, item_text_col))
    blocks = -(-windows.count() // block_windows)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(text_col).alias("text"))
    if not blocks:
        empty = "struct(row, size(regexp_extract_all(lower(text), '[^\\\\x00-\\\\x2F\\\\x3A-\\\\x60\\\\x7B-\\\\x7F]+', 0)) as n)"
        return rows.select("row", F.coalesce(F.greatest(F.expr(f"{empty}.n"), F.lit(0)), F.lit(0)).cast("long").alias("n_words"), F.expr("cast(array() as array<struct<start: long, stop: long>>)").alias("hits"), F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).toArrow()
        words = [np.array(w) for w in part.column("words").to_pylist()]
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.int64), *words]).astype(np.int64).view(np.uint64))
        if not len(vocabulary):
            continue
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex(words, part.column("items").to_pylist(), word_frequencies(docs, vocabulary, text_col)))
        search = lambda texts, index=index: index.value.search(texts)
        last = block == blocks - 1
        earlier = [c for c in ("hits", "items") if c in rows.columns]
        found = annotate(rows, search, HITS, ["row", *([] if last else ["text"]), *earlier])
        rows = found.select(
            "row.row",
            *([] if last else ["row.text"]),
            "n_words",
            (_merged(F.concat("row.hits", "hits")) if earlier else F.col("hits")).alias("hits"),
            (F.array_sort(F.array_union("row.items", "items")) if earlier else F.col("items")).alias("items"),
        )
        rows = rows if last else written(rows)
    return rows.select("row", "n_words", "hits", "items")


def _merged(ranges):
    """Sorted ranges without overlaps that cover the same words."""
    join = lambda done, r: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["stop"] >= r["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["stop"], r["stop"]).alias("stop")))),
    ).otherwise(F.concat(done, F.array(r)))
    return F.aggregate(F.array_sort(ranges), F.expr("cast(array() as array<struct<start: long, stop: long>>)"), join)
