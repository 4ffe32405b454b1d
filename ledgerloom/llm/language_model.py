"""An n-gram language model over the whole corpus, in tries spread by their first word.

Counting and scoring move n-grams, not texts: tasks reduce the texts that they hold to distinct
n-grams, cut these by a hash of the first word, and each part's trie counts or answers them. A
trie holds every n-gram that begins with its words, so its size is set by the number of parts,
which follows the size of the corpus.

A word's probability blends the contexts of all lengths: discounted counts after the longest one,
and the mass that the discount frees for the next shorter one, down to words without context, where
every word and one unknown word count once more than seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.ngram_trie import PAD, Trie, build, nodes, restore
from ledgerloom.llm.storage import written
from ledgerloom.llm.words import words_of

BEGIN, END = np.uint64(1), np.uint64(2)
GRAMS = "part long, heads binary, tails binary, counts binary"
MODEL = "part long, tokens long, vocabulary long, trie array<binary>"
ANSWERS = "block long, part long, counts binary, weights array<binary>, shares array<binary>"
SCORES = "n_tokens long, n_known long, base_score double, score double"


def sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' word hashes, each text between BEGIN and END, and where each text begins."""
    found = words_of(texts)
    first = found.first + 2 * np.arange(found.rows + 1)
    words = np.full(first[-1], END)
    words[first[:-1]] = BEGIN
    words[np.arange(len(found.hash)) + 2 * found.row + 1] = found.hash
    return words, first


def grams(words: np.ndarray, first: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram at each position: the word, and fingerprints of those after it, padded at the end."""
    end = np.repeat(first[1:], np.diff(first))
    prints = np.maximum((words >> np.uint64(32)).astype(np.uint32), 1)
    tails = np.full((len(words), order - 1), PAD)
    for k in range(1, order):
        inside = np.flatnonzero(np.arange(len(words)) + k < end)
        tails[inside, k - 1] = prints[inside + k]
    return words, tails


def distinct(heads: np.ndarray, tails: np.ndarray, counts: np.ndarray, part: np.ndarray | None = None):
    """Sorted distinct n-grams, with summed counts and each input row's place among them."""
    keys = [*tails.T[::-1], heads]
    order = np.lexsort(keys if part is None else [*keys, part])
    new = np.ones(len(order), bool)
    new[1:] = (heads[order][1:] != heads[order][:-1]) | (tails[order][1:] != tails[order][:-1]).any(axis=1)
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    kept = order[new]
    return heads[kept], tails[kept], np.bincount(place, counts, len(kept)).astype(np.int64), place


def _parts(heads: np.ndarray, parts: int) -> np.ndarray:
    return ((heads & np.uint64(0xFFFFFFFF)) % np.uint64(parts)).astype(np.int64)


def _packed(texts: pa.Array, order: int, parts: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """The texts' distinct n-grams, one entry for each part that has any."""
    heads, tails = grams(*sequence(texts), order)
    heads, tails, counts, _ = distinct(heads, tails, np.ones(len(heads)), _parts(heads, parts))
    part = _parts(heads, parts)
    for begin, stop in _ranges(part):
        yield int(part[begin]), heads[begin:stop].tobytes(), tails[begin:stop].tobytes(), counts[begin:stop].astype(np.int32).tobytes()


def _ranges(sorted_keys: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(sorted_keys, prepend=-1, append=-1))
    return zip(edges[:-1], edges[1:])


def _unpacked(heads: bytes, tails: bytes, order: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(heads, np.uint64), np.frombuffer(tails, np.uint32).reshape(-1, order - 1)


def _blocks(docs: DataFrame, keep: list[str], text_col: str, block_bytes: int) -> tuple[DataFrame, int]:
    """The texts dealt into blocks of about ``block_bytes``, and how many there are."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = total // block_bytes + 1
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    return docs.select(row, F.col(text_col).alias("text"), F.pmod(F.xxhash64(text_col, *[f"`{c}`" for c in keep]), F.lit(blocks)).alias("block")), blocks


def learn_model(docs: DataFrame, order: int = 2, text_col: str = "text", block_bytes: int = 8 << 20, id_col: str = "doc_id") -> DataFrame:
    """Counts all n-grams up to ``order`` words and returns the model: a trie per part.

    Words are separated by white space, A-Z count as a-z, and each text ends in a word of its own.
    Null texts count as empty. Without documents the model is empty and knows no word. ``id_col``
    spreads the copies of a text over all blocks.
    """
    texts, blocks = _blocks(docs, [id_col], text_col, block_bytes)
    parts = max(1, blocks * (order - 1) // 4)  # longer n-grams are more: a part's share stays the same

    def count(table: pa.Table) -> pa.Table:
        columns = list(zip(*_packed(table.column("text").combine_chunks(), order, parts)))
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.binary()] * 3))], names=["part", "heads", "tails", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        each = [_unpacked(h, t, order) for h, t in zip(table.column("heads").to_pylist(), table.column("tails").to_pylist())]
        counts = np.concatenate([np.frombuffer(c, np.int32) for c in table.column("counts").to_pylist()])
        heads, tails, counts, _ = distinct(np.concatenate([h for h, _ in each]), np.concatenate([t for _, t in each]), counts)
        words = heads != BEGIN
        row = {"part": table.column("part")[0].as_py(), "tokens": int(counts[words].sum()), "vocabulary": len(np.unique(heads[words])), "trie": build(heads, tails, counts)}
        return pa.Table.from_pylist([row], pa.schema([("part", pa.int64()), ("tokens", pa.int64()), ("vocabulary", pa.int64()), ("trie", pa.list_(pa.binary()))]))

    return written(texts.select("block", "text").groupBy("block").applyInArrow(count, GRAMS).groupBy("part").applyInArrow(merge, MODEL))


def score_texts(docs: DataFrame, model: DataFrame, keep: list[str], order: int = 2, text_col: str = "text", block_bytes: int = 8 << 20) -> DataFrame:
    """Returns ``row`` (the columns ``keep``), n_tokens, n_known, base_score and score per document.

    score: log10 of the text's probability. base_score: the same without any context. n_tokens
    counts the words and the end, n_known those that the model has seen. Null texts count as empty.
    Texts are read whole; a task holds one block of them.
    """
    totals = model.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("n"), F.coalesce(F.sum("vocabulary"), F.lit(0)).alias("v"), F.coalesce(F.max("part"), F.lit(0)).alias("last")).first()
    tokens, vocabulary, parts = totals.n, totals.v, totals.last + 1
    texts, _ = _blocks(docs, keep, text_col, block_bytes)
    answer_fields = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("counts", pa.binary()), ("weights", pa.list_(pa.binary())), ("shares", pa.list_(pa.binary()))])

    def ask(table: pa.Table) -> pa.Table:
        columns = list(zip(*_packed(table.column("text").combine_chunks(), order, parts)))[:3]
        block = pa.array([table.column("block")[0].as_py()] * len(columns[0]), pa.int64())
        return pa.table([block, *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))]], names=["block", "part", "heads", "tails"])

    def answer(asked: pa.Table, tries: pa.Table) -> pa.Table:
        trie = Trie(tries.column("trie")[0].as_py()) if len(tries) else Trie([b"", np.zeros(2, np.int64).tobytes()] + [b"", np.zeros(2, np.int64).tobytes(), b"", b""] * (order - 1))
        rows = []
        for row in asked.to_pylist():
            counts, weights, shares = trie.search(*_unpacked(row["heads"], row["tails"], order))
            rows.append({"block": row["block"], "part": row["part"], "counts": counts.tobytes(), "weights": [w.tobytes() for w in weights], "shares": [s.tobytes() for s in shares]})
        return pa.Table.from_pylist(rows, answer_fields)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        words, first = sequence(table.column("text").combine_chunks())
        heads, tails = grams(words, first, order)
        heads, tails, _, place = distinct(heads, tails, np.ones(len(heads)), _parts(heads, parts))
        answers = answers.sort_by("part")
        level = nodes(heads, tails)
        node = [np.searchsorted(begin, place, side="right") - 1 for begin in level]
        joined = lambda name, k, kind: np.frombuffer(b"".join(x[k] for x in answers.column(name).to_pylist()), kind)
        count = np.frombuffer(b"".join(answers.column("counts").to_pylist()), np.int64)[node[0]]
        base = (count + 1) / (tokens + vocabulary + 1)
        p = base.copy()
        for k in range(1, order):
            start = np.flatnonzero(tails[place, k - 1] != PAD)
            weight, share = restore(joined("weights", k - 1, np.uint16)), restore(joined("shares", k - 1, np.uint16))
            p[start + k] = share[node[k][start]] + weight[node[k - 1][start]] * p[start + k]
        real = words != BEGIN
        row = np.repeat(np.arange(len(table)), np.diff(first))
        total = lambda values: np.bincount(row[real], values[real], len(table))
        found = [total(np.ones(len(words))).astype(np.int64), total(count > 0).astype(np.int64), total(np.log10(base)), total(np.log10(p))]
        return pa.table([table.column("row"), *map(pa.array, found)], names=["row", "n_tokens", "n_known", "base_score", "score"])

    row_type = texts.schema["row"].dataType.simpleString()
    asked = texts.groupBy("block").applyInArrow(ask, "block long, part long, heads binary, tails binary")
    answers = asked.groupBy("part").cogroup(model.groupBy("part")).applyInArrow(answer, ANSWERS)
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, f"row {row_type}, {SCORES}")
