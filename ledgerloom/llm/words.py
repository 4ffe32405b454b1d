"""Words of many texts at once: 64-bit hashes and positions straight from Arrow's byte buffers.

The tasks of several operators look at every word of every text. Splitting strings in Python
costs more than everything else they do, so these helpers hash all words of a batch with a few
numpy passes over its UTF-8 bytes. Separators are ASCII, so bytes and code points agree on
where words begin and end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 21

_BYTES = np.arange(256, dtype=np.uint8)
#: Bytes of words that white space separates: all but space and \t \n \v \f \r.
SPACED = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes of lines, and of words made of ASCII letters and digits and everything outside ASCII.
LINES = _BYTES != 0x0A
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit keys one to one, so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_VALUE = {fold: mix(b.astype(np.uint64) + np.uint64(1)) for fold, b in ((True, _LOWER), (False, _BYTES))}
_BASE = 0x2545F4914F6CDD1D
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n-1 of the hash base (up) or of its inverse modulo 2**64 (down)."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, CHUNK_BYTES), _BASE if kind == "up" else pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


@dataclass
class Words:
    """The words of ``rows`` texts, in order: text number, hash and byte range of each."""

    rows: int
    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word, and at the end the number of words."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start index and hash of every run of ``length`` words that lies within one text."""
        n = len(self.hash) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.row[:n] == self.row[length - 1 :])
        return at, run_hash([self.hash[at + k] for k in range(length)])


def run_hash(words: list[np.ndarray]) -> np.ndarray:
    """Hash of word sequences, given the hashes of their first words, second words and so on."""
    out = mix(words[0] + np.uint64(len(words)))
    for more in words[1:]:
        out = mix(out * np.uint64(3) + more)
    return out


def words_of(texts: pa.Array, kind: np.ndarray = SPACED, fold: bool = True) -> Words:
    """Hashes the words of an Arrow string array. Null texts have no words.

    kind: which bytes belong to words. fold: whether A-Z count as a-z.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    rows = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, rows + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if rows else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0] if rows else np.zeros(1, np.int64)
    inside = kind[data]
    filled = offsets[:-1] < offsets[1:]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[:-1][filled]
    begins[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    ends[edge] = inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[fold][data] * _power("up", len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power("down", len(data) + 1)[start])
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(rows, row, hashes, start, end, data, offsets)


def annotate(docs: DataFrame, measure: Callable[[pa.Array], dict], fields: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Adds what ``measure`` finds in each text, in one pass without a shuffle.

    Returns ``row``, a struct of the columns ``keep``, and the columns ``fields`` (as DDL), which
    ``measure`` returns by name for an Arrow array of texts. As the kept columns stay inside
    ``row``, they can have any names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = measure(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("row"), *found.values()], names=["row", *found])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["row"], *StructType.fromDDL(fields).fields])
    return rows.mapInArrow(run, schema)


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each; a longer text stands alone."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast(pa.int64()))
    at, done = np.cumsum(lengths), 0
    while done < len(lengths):
        before = at[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(at, before + size, side="right")))
        yield batch.slice(done, stop - done)
        done = stop
