"""Compact n-gram tries: monotone pointers in Elias-Fano code and quantised probabilities.

A trie holds n-grams by their first word. Level by level it keeps the words sorted within their
context, where each context's successors begin, and what the language model needs of each node:
its discounted probability after its context, and the weight that it gives to shorter contexts.
The levels are plain buffers, used where they lie, in a table's row or a mapped file.
"""

from __future__ import annotations

import numpy as np

DISCOUNT = 0.75
#: Probabilities are stored as logarithms in steps of 1/4096; 0 stands for probability 0.
STEPS = 4096
PAD = np.uint32(0)


def quantise(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, np.clip(np.rint((np.log10(np.maximum(p, 1e-300)) + 15) * STEPS), 1, 65535), 0).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** (codes / STEPS - 15), 0.0)


def encode_monotone(values: np.ndarray) -> bytes:
    """Elias-Fano: the low bits of rising values as they are, the high ones as gaps in unary."""
    n, top = len(values), int(values[-1]) if len(values) else 0
    low = max(0, int(top // max(n, 1)).bit_length() - 1)
    bits = (values[:, None] >> np.arange(low)) & 1
    high = np.zeros((top >> low) + n + 1, bool)
    high[(values >> low) + np.arange(n)] = True
    return np.array([n, low], np.int64).tobytes() + np.packbits(bits.astype(bool)).tobytes() + np.packbits(high).tobytes()


def decode_monotone(buffer: bytes) -> np.ndarray:
    n, low = (int(x) for x in np.frombuffer(buffer, np.int64, 2))
    data = np.frombuffer(buffer, np.uint8, offset=16)
    split = -(-n * low // 8)
    bits = np.unpackbits(data[:split], count=n * low).reshape(n, low).astype(np.int64)
    return (np.flatnonzero(np.unpackbits(data[split:]))[:n] - np.arange(n) << low) + (bits << np.arange(low)).sum(axis=1)


def nodes(heads: np.ndarray, tails: np.ndarray) -> list[np.ndarray]:
    """For sorted n-grams (first words, and one row of further words each), where nodes begin.

    One array per level. Padded n-grams end early and have no nodes on the levels below.
    """
    new = np.ones(len(heads), bool)
    new[1:] = heads[1:] != heads[:-1]
    out = [np.flatnonzero(new)]
    for k in range(tails.shape[1]):
        new[1:] |= tails[1:, k] != tails[:-1, k]
        out.append(np.flatnonzero(new & (tails[:, k] != PAD)))
    return out


def build(heads: np.ndarray, tails: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The trie of sorted distinct n-grams and their counts, as a list of buffers."""
    total = np.concatenate([[0], np.cumsum(counts)])
    levels = nodes(heads, tails)
    buffers, above = [], None
    for k, begin in enumerate(levels):
        bounds = np.append(begin, len(heads))
        if k:  # a level's nodes end where the next differs, padded n-grams included
            changed = np.ones(len(heads), bool)
            changed[1:] = (heads[1:] != heads[:-1]) | (tails[1:, :k] != tails[:-1, :k]).any(axis=1)
            edges = np.append(np.flatnonzero(changed), len(heads))
            ends = edges[np.searchsorted(edges, begin, side="right")]
        else:
            ends = bounds[1:]
        count = total[ends] - total[begin]
        if k == 0:
            buffers += [heads[begin].tobytes(), encode_monotone(np.cumsum(count))]
        else:
            parent = np.searchsorted(above[0], begin, side="right") - 1
            first = np.searchsorted(parent, np.arange(len(above[0]) + 1))
            context = np.bincount(parent, count, len(above[0]))
            weight = np.where(context > 0, DISCOUNT * np.diff(first) / np.maximum(context, 1), 1.0)
            share = np.maximum(count - DISCOUNT, 0) / np.maximum(context[parent], 1)
            buffers += [quantise(weight).tobytes(), encode_monotone(first), tails[begin, k - 1].tobytes(), quantise(share).tobytes()]
        above = (begin, ends)
    return buffers


class Trie:
    def __init__(self, buffers: list[bytes]):
        self.heads = np.frombuffer(buffers[0], np.uint64)
        self.counts = np.diff(decode_monotone(buffers[1]), prepend=0)
        self.levels = [
            (np.frombuffer(w, np.uint16), decode_monotone(first), np.frombuffer(words, np.uint32), np.frombuffer(p, np.uint16))
            for w, first, words, p in zip(*[iter(buffers[2:])] * 4)
        ]

    def search(self, heads: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """For the nodes of sorted n-grams: counts of first words, weights and shares by level."""
        wanted = nodes(heads, tails)
        first = heads[wanted[0]]
        at = np.minimum(np.searchsorted(self.heads, first), max(len(self.heads) - 1, 0))
        found = self.heads[at] == first if len(self.heads) else np.zeros(len(first), bool)
        counts = np.zeros(len(first), np.int64)
        counts[found] = self.counts[at[found]]
        weights, shares = [], []
        for k, (weight, begin, words, share) in enumerate(self.levels):
            codes = np.full(len(at), quantise(np.ones(1))[0], np.uint16)
            codes[found] = weight[at[found]]
            weights.append(codes)
            parent = np.searchsorted(wanted[k], wanted[k + 1], side="right") - 1
            known = np.flatnonzero(found[parent])
            low, high = begin[at[parent[known]]], begin[at[parent[known]] + 1]
            word, end = tails[wanted[k + 1][known], k], high.copy()
            while (low < high).any():  # the first successor of the context that isn't smaller
                middle = (low + high) >> 1
                less = (low < high) & (words[np.minimum(middle, len(words) - 1)] < word)
                low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(middle, high))
            hit = low < end
            hit[hit] = words[low[hit]] == word[hit]
            at, found = np.zeros(len(parent), np.int64), np.zeros(len(parent), bool)
            at[known[hit]], found[known[hit]] = low[hit], True
            codes = np.zeros(len(parent), np.uint16)
            codes[found] = share[at[found]]
            shares.append(codes)
        return counts, weights, shares
