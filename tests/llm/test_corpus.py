"""The source mix, the language model and the whole pipeline."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import language_model
from ledgerloom.llm.language_model import learn_model, score_texts
from ledgerloom.llm.mixing import mix, mixed_documents
from ledgerloom.llm.ngram_trie import decode_monotone, encode_monotone


def shared_out(sizes, share, weights, repeats):
    """Targets by repeated sharing among the sources that are not full."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, open_ = {}, set(names)
    while True:
        left = share * sum(sizes.values()) - sum(target.values())
        full = {s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > repeats * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        target |= {s: repeats * sizes[s] for s in full}
        open_ -= full


def test_mix_gives_each_source_its_target(documents):
    rows = [(k, "word " * (k % 37 + 1), "en", ("big", "b", "c", None)[0 if k % 3 else k % 4]) for k in range(400)]
    docs = documents(*rows, (900, None, "en", "b"), (901, " ", "en", "empty"), (902, "w " * 9000, "en", "long"))
    got = mix(docs).collect()
    sizes = Counter()
    for r in got:
        sizes[r.source] += r["size"]
    want = shared_out(sizes, 1.5, (3, 1, 2), 2)
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, want[r.source], rel_tol=1e-9, abs_tol=1e-9)
        assert len(r.copies) <= 2 and all(0 < c.taken <= r["size"] for c in r.copies)
        taken[r.source] += sum(c.taken for c in r.copies)
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert got == mix(docs.repartition(7)).collect()
    assert mix(docs.limit(0)).count() == 0


def test_mixed_documents_are_cut_to_the_word(documents):
    docs = documents(*[(k, f" one two\tthree {k} ", "en", f"s{k % 2}") for k in range(9)])
    rows = mixed_documents(docs).collect()
    assert all(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) == r.mix_taken for r in rows)
    assert [r.mix_finish for r in rows] == sorted(r.mix_finish for r in rows)


@pytest.mark.parametrize("values", [[], [0], [0, 0, 5], list(range(0, 90_000, 7)), [1 << 40]])
def test_monotone_code_reads_back(values):
    assert decode_monotone(encode_monotone(np.array(values, np.int64))).tolist() == values


def blended(words, counts, order, tokens, vocabulary):
    """log10 probability of a text by the definition of the model, from plain counts."""
    total = 0.0
    for at in range(1, len(words)):
        p = (counts[(words[at],)] + 1) / (tokens + vocabulary + 1)
        for k in range(1, order):
            context = tuple(words[at - k : at])
            if at - k >= 0:
                after = {g: n for g, n in counts.items() if len(g) == k + 1 and g[:k] == context}
                if after:
                    seen = sum(after.values())
                    p = max(after.get((*context, words[at]), 0) - 0.75, 0) / seen + 0.75 * len(after) / seen * p
        total += math.log10(p)
    return total


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_equals_plain_counts(documents, order):
    train = ["a b c a b d", "A b", "", None, "c c c c", "é b c"]
    tests = [*train, "x y z", "a b c", "b c a b x"]
    model = learn_model(documents(*enumerate(train)), order=order, block_bytes=10)
    got = {r.row.doc_id: r for r in score_texts(documents(*enumerate(tests)), model, ["doc_id"], order=order, block_bytes=10).collect()}
    sequences = [["<s>", *(t or "").lower().split(), "</s>"] for t in train]
    counts = Counter(tuple(s[k : k + n]) for s in sequences for n in range(1, order + 1) for k in range(len(s) - n + 1))
    words = {g: n for g, n in counts.items() if len(g) == 1 and g != ("<s>",)}
    for key, text in enumerate(tests):
        sequence = ["<s>", *(text or "").lower().split(), "</s>"]
        assert got[key].n_tokens == len(sequence) - 1
        assert got[key].n_known == sum((w,) in words for w in sequence[1:])
        assert math.isclose(got[key].score, blended(sequence, counts, order, sum(words.values()), len(words)), abs_tol=0.001 * len(sequence))


def test_copies_of_a_text_are_counted_in_many_blocks(documents, monkeypatch):
    dealt = []
    monkeypatch.setattr(language_model, "_blocks", lambda *options, deal=language_model._blocks: dealt.append(deal(*options)) or dealt[-1])
    model = learn_model(documents(*[(k, "a b c d") for k in range(64)]), block_bytes=64)
    assert model.agg(F.sum("tokens")).first()[0] == 64 * 5
    assert dealt[0][0].groupBy("block").count().agg(F.max("count")).first()[0] < 32


def test_scores_without_a_model_or_documents(documents):
    docs = documents((1, "a b"))
    r = score_texts(docs, learn_model(docs.limit(0)), ["doc_id"]).first()
    assert (r.n_tokens, r.n_known, r.score) == (3, 0, 0.0)
    assert score_texts(docs.limit(0), learn_model(docs), ["doc_id"]).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, documents, sf0001, tmp_path):
    source = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs, columns = source, source.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.columns == columns, name
        docs = corpus_pipeline.written(left)
    ids = [r.doc_id for r in docs.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and len(ids) > 0.8 * source.select("text").distinct().count()
    mixed = corpus_pipeline.mix_sources(spark, docs, sf0001)
    assert set(columns) <= set(mixed.columns) and mixed.join(docs, "doc_id", "left_anti").count() == 0
