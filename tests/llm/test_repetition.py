"""Runs of repeated words against a plain search of all stretches."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerloom.llm.repetition import COVER, CYCLE, Matches, find_repetitions, runs_in


def plain_runs(words: list, least_words: int = 24) -> list[tuple[int, int, int]]:
    """Every run, by following each period from every place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_words, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def noisy_repeats(seed: int) -> list[int]:
    """Made-up symbols: stretches of random periods, some with a changed symbol, between random ones."""
    rng = random.Random(seed)
    out = []
    while len(out) < 400:
        unit = [rng.randrange(1, 4) for _ in range(rng.randrange(1, 40))]
        out += unit * rng.randrange(1, 7) + unit[: rng.randrange(len(unit))]
        if rng.random() < 0.5:
            out[rng.randrange(len(out))] = rng.randrange(1, 4)
    return out


def test_cover_holds_every_distance():
    assert {(a - b) % CYCLE for a in COVER for b in COVER} == set(range(CYCLE))


@pytest.mark.parametrize("seed", range(30))
def test_runs_equal_a_plain_search(seed):
    symbols = noisy_repeats(seed)
    assert [tuple(r) for r in runs_in(np.array(symbols), len(symbols))] == plain_runs(symbols)


@pytest.mark.parametrize("seed", range(5))
def test_common_prefixes_equal_direct_comparison(seed):
    symbols = noisy_repeats(seed)
    pairs = [(i, j) for i in range(0, len(symbols), 7) for j in range(3, len(symbols), 11) if i != j]
    i, j = np.array(pairs).T
    want = []
    for a, b in pairs:
        k = 0
        while max(a, b) + k < len(symbols) and symbols[a + k] == symbols[b + k]:
            k += 1
        want.append(k)
    assert list(Matches(np.array(symbols))(i, j)) == want


def test_texts_are_collapsed_one_by_one(spark):
    refrain = "ein zwei  drei\n"
    texts = {
        0: None,
        1: "",
        2: " \t\n",
        3: "only a few words here",
        4: "start " + refrain * 10 + "end",
        5: refrain * 4,
        6: refrain * 4,  # together with the text before there would be 24 words
        7: "é " * 30,
        8: " ".join(f"w{k}" for k in range(500)) + " x" * 200_000,
    }
    docs = spark.createDataFrame([(k, t, "a", "b") for k, t in texts.items()], "doc_id long, text string, runs string, n_words string").coalesce(1)
    got = {r.row.doc_id: r for r in find_repetitions(docs, ["doc_id", "runs", "n_words"]).collect()}
    assert [got[k].n_words for k in range(9)] == [0, 0, 0, 5, 32, 12, 12, 30, 200_500]
    assert [tuple(r) for r in got[4].runs] == [(1, 30, 3)]
    assert got[4].collapsed == "start ein zwei drei end"
    assert got[5].runs == got[6].runs == []
    assert got[6].collapsed == " ".join(texts[6].split())
    assert (got[7].collapsed, got[1].collapsed, got[0].collapsed, got[2].collapsed) == ("é", "", "", "")
    assert [tuple(r) for r in got[8].runs] == [(500, 200_000, 1)]
    assert got[8].collapsed.endswith("w499 x")
    assert got[0].row.runs == "a"
    assert find_repetitions(docs.limit(0), ["doc_id"]).count() == 0
