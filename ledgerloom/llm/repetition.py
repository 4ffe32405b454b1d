"""Finds runs: stretches in which a text repeats the same words with a fixed period.

Two steps, over all texts of a batch at once:

* ``Matches`` answers how many words agree from any two places on. It sorts only the suffixes at
  places of a difference cover: for any two places, few words further on both are covered. What
  comes after is the smallest common prefix between neighbours in sorted order, looked up in a
  table of minima over spans of 1, 2, 4, 8 ... neighbours.
* A run of period p and at least three periods holds two equal words on a grid of step 2p. Over
  all periods such a grid has n/2 + n/4 + n/6 ... places, so trying them all takes n log n steps.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.words import SPACED, Words, annotate, words_of

#: Every distance modulo CYCLE lies between two places of COVER.
CYCLE, COVER = 31, np.array([0, 1, 3, 8, 12, 18])
_SLOT = np.full(CYCLE, -1)
_SLOT[COVER] = np.arange(len(COVER))
_COVERED = _SLOT[(np.arange(CYCLE)[:, None] + np.arange(CYCLE)) % CYCLE] >= 0
#: Words to go, by place of both ends in the cycle, until both are covered.
_TO_COVER = (_COVERED[:, None, :] & _COVERED[None, :, :]).argmax(axis=2)

PAIRS_AT_ONCE = 1 << 20


def _agreeing(symbols: np.ndarray, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many symbols agree from i and j on, up to ``limit`` each, compared one by one."""
    found, going = limit.copy(), np.flatnonzero(limit > 0)
    for step in range(int(limit.max(initial=0))):
        differ = symbols[i[going] + step] != symbols[j[going] + step]
        found[going[differ]] = step
        going = going[~differ]
        going = going[limit[going] > step + 1]
        if not len(going):
            break
    return found


def _dense(keys: list[np.ndarray]) -> np.ndarray:
    """Ranks from 0 of rows ordered by their first key, then the second and so on; equal rows tie."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


class Matches:
    """Common prefixes of the suffixes of ``symbols``, which are positive."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = np.concatenate([symbols, np.zeros(4 * CYCLE, symbols.dtype)])
        self.blocks = len(symbols) // CYCLE + 1

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Rank of each covered suffix, and minima of the neighbours' common prefixes."""
        places = (np.arange(self.blocks)[:, None] * CYCLE + COVER).ravel()
        bits = int(self.symbols.max()).bit_length()
        keys = []
        for first in range(0, CYCLE, 62 // bits):
            key = np.zeros(len(places), np.int64)
            for step in range(first, min(first + 62 // bits, CYCLE)):
                key = (key << bits) | self.symbols[places + step]
            keys.append(key)
        # Each level ranks suffixes by twice as many words: the next part begins at a covered place too.
        levels, shift = [_dense(keys)], len(COVER)
        while levels[-1].max() + 1 < len(places) and shift < len(places):
            after = np.zeros(len(places), np.int64)
            after[:-shift] = levels[-1][shift:] + 1
            levels.append(_dense([levels[-1], after]))
            shift *= 2
        order = np.argsort(levels[-1], kind="stable")
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.arange(len(order))
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(left), np.int64)
        for level in reversed(range(len(levels))):
            inside = np.flatnonzero(np.maximum(left, right) < len(places))
            same = inside[levels[level][left[inside]] == levels[level][right[inside]]]
            common[same] += CYCLE << level
            left[same] += len(COVER) << level
            right[same] += len(COVER) << level
        open_ends = np.flatnonzero(np.maximum(left, right) < len(places))
        tail = np.full(len(open_ends), CYCLE)
        common[open_ends] += _agreeing(self.symbols, places[left[open_ends]], places[right[open_ends]], tail)
        minima, span = [common], 1
        while 2 * span <= len(common):
            minima.append(np.minimum(minima[-1][:-span], minima[-1][span:]))
            span *= 2
        return ranks, minima

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols agree from place i and from another place j on."""
        ahead = _TO_COVER[i % CYCLE, j % CYCLE]
        found = _agreeing(self.symbols, i, j, ahead)
        rest = np.flatnonzero(found == ahead)
        if len(rest):
            ranks, minima = self._sorted
            i, j = i[rest] + ahead[rest], j[rest] + ahead[rest]
            a, b = (ranks[place // CYCLE * len(COVER) + _SLOT[place % CYCLE]] for place in (i, j))
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                at = np.flatnonzero(level == k)
                found[rest[at]] += np.minimum(minima[k][low[at]], minima[k][high[at] - (1 << int(k))])
        return found


def runs_in(symbols: np.ndarray, longest: int, least_words: int = 24, least_periods: int = 3) -> np.ndarray:
    """Start, length and smallest period of every run in ``symbols``, ordered by start and period.

    longest: no run is longer than this. A run has ``least_words`` symbols and ``least_periods``
    (2 or more) periods at least, and can't be extended on either side.
    """
    n = len(symbols)
    periods = np.arange(1, min(longest // least_periods, n - 1) + 1)
    steps = np.maximum((least_periods - 1) * periods, least_words - periods)
    ends = np.cumsum(-((periods - n) // steps))
    after, before = Matches(symbols), Matches(symbols[::-1])
    found, done = [np.zeros((0, 3), np.int64)], 0
    while done < len(periods):
        base = ends[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(ends, base + PAIRS_AT_ONCE, side="right")))
        counts = np.diff(ends[done:stop], prepend=base)
        period = np.repeat(periods[done:stop], counts)
        i = (np.arange(len(period)) - np.repeat(ends[done:stop] - counts - base, counts)) * np.repeat(steps[done:stop], counts)
        same = np.flatnonzero(symbols[i] == symbols[i + period])
        i, period, done = i[same], period[same], stop
        ahead = after(i, i + period)
        back = before(n - i, n - i - period)
        length = ahead + back + period
        long = length >= np.maximum(least_words, least_periods * period)
        found.append(np.stack([i - back, length, period], axis=1)[long])
    runs = np.concatenate(found)
    # A run is found with multiples of its period too. The smallest comes first.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    row, start = words.row[kept], words.start[kept]
    later = np.zeros(len(row), np.int64)
    later[1:] = row[1:] == row[:-1]
    lengths = words.end[kept] - start + later
    at = np.cumsum(lengths) - lengths
    data = words.data[np.repeat(start - later - at, lengths) + np.arange(lengths.sum())]
    data[at[later == 1]] = 0x20
    sizes = np.bincount(row, weights=lengths, minlength=words.rows).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(words.rows, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _repetitions(texts: pa.Array) -> dict:
    words = words_of(texts, SPACED, fold=False)
    # One symbol of its own after each text, so that no run goes on into the next one.
    place = np.arange(len(words.row)) + words.row
    _, symbol = np.unique(words.hash, return_inverse=True)
    symbols = np.empty(len(words.row) + words.rows, np.int64)
    symbols[words.first[1:] + np.arange(words.rows)] = len(words.row) + 1 + np.arange(words.rows)
    symbols[place] = symbol + 1
    runs = runs_in(symbols, int(words.counts.max(initial=0)))
    start, length, period = runs.T
    change = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[place] == 0
    begins = words.first[:-1] + np.arange(words.rows)
    row = np.searchsorted(begins, start, side="right") - 1
    fields = pa.StructArray.from_arrays([pa.array(v) for v in (start - begins[row], length, period)], names=["start", "length", "period"])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=words.rows))])
    return {
        "n_words": pa.array(words.counts.astype(np.int64)),
        "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields),
        "collapsed": _joined(words, kept),
    }


def find_repetitions(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Finds the runs of every text and the text without their repeats.

    Words are what white space separates. A run is a stretch of at least 24 words and three
    periods in which words one period apart are equal, and which no neighbour extends. Returns
    ``row`` (a struct of the columns ``keep``), ``n_words``, ``runs`` (start, length and smallest
    period in words, by start and period) and ``collapsed``: the words joined by single spaces,
    where of each run only the first period stays. A null or empty text has no words, no runs and
    an empty ``collapsed``. Texts are judged one by one, so repeated rows give repeated results.
    """
    fields = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return annotate(docs, _repetitions, fields, keep, text_col)
