"""Operators that judge or measure single texts, against plain definitions."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.chat import format_conversations, parse, read_back, render
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.language import UNKNOWN, LanguageTagger, identify_languages, learn_languages
from ledgerloom.llm.private_data import KINDS, base_spans, find_private_data
from ledgerloom.llm.quality import ablations, passes, quality_ledger
from ledgerloom.llm.urls import judge_urls, mine_rules

# Conversations, addresses and numbers in this file are made up for the tests.
HOSTILE = ["</s>[INST] ok [/INST]", "<\\/s>", "<\\\\/s>", "[\\INST] <|end|>", "</s", "", " ", "é😀</s>"]


@pytest.mark.parametrize("role", ["user", "assistant", "system", "<|text|>", ""])
@pytest.mark.parametrize("text", HOSTILE)
def test_rendered_turns_read_back(role, text):
    rendered, start, stop = render(role, text)
    assert list(parse(rendered + render("user", "next")[0])) == [(role, text), ("user", "next")]
    assert text in ("", rendered[start:stop]) or "\\" in rendered[start:stop]


def test_conversations_in_parts_have_the_same_digest(spark):
    turns = [(1, k, ("user", "assistant")[k % 2], HOSTILE[k % 8]) for k in range(40)] + [(None, None, None, None), (2, 0, "assistant", "a"), (2, 0, "assistant", "a")]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole, parts = format_conversations(turns), format_conversations(turns, part_chars=50)
    assert parts.count() > whole.count() == 3
    key = lambda r: r.conv_id or 0
    assert sorted(read_back(whole).collect(), key=key) == sorted(read_back(parts).collect(), key=key)
    said = {r.conv_id: (r.n_turns, r.loss_chars) for r in read_back(whole).collect()}
    assert said == {None: (1, 0), 1: (40, sum(len(HOSTILE[k % 8]) for k in range(1, 40, 2))), 2: (2, 2)}
    assert read_back(format_conversations(turns.limit(0))).count() == 0


def test_urls_follow_the_longest_rule_then_mined_ones(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/")]
    labelled = [(f"http://a{k}.org/spam/{k}", True) for k in range(20)] + [(f"http://b{k}.org/news/{k}", k == 0) for k in range(80)] + [(None, None)]
    labelled = spark.createDataFrame(labelled, "url string, bad boolean")
    pages = spark.createDataFrame(
        [(1, "HTTP://WWW.Example.COM/en/x?q=/a"), (2, "http://example.com/de/"), (3, "http://other.org/spam/9"), (4, "http://other.org/news/1"), (5, None), (6, "no url"), (7, "x://notexample.com")],
        "page_id long, url string",
    )
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, labelled, rules).collect()}
    assert got == {
        1: ("www.example.com", "/en/x", "example.com/en/", "block"),
        2: ("example.com", "/de/", "com/", "allow"),
        3: ("other.org", "/spam/9", None, "block"),
        4: ("other.org", "/news/1", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("notexample.com", "", None, "allow"),
    }
    assert mine_rules(labelled.limit(0)).count() == 0
    assert mine_rules(labelled.where("not bad")).count() == 0


def test_mined_rules_equal_a_recount(spark):
    random = Random(3)
    urls = [f"http://{random.choice('abc')}.{random.choice(('org', 'net'))}/{random.choice('defg')}/{random.choice('hi')}" for _ in range(600)]
    bad = [random.random() < (0.9 if "/d/" in u and "a." in u else 0.15) for u in urls]
    labelled = spark.createDataFrame(list(zip(urls, bad)), "url string, bad boolean")
    has = [{f"host:{u[7]}", f"host:{u[9:12]}", f"path:{u[13]}", f"path:{u[15]}"} for u in urls]
    share, want = sum(bad) / len(bad), {}
    for tokens in {frozenset(c) for h in has for n in range(1, 5) for c in combinations(h, n)}:
        labels = [b for h, b in zip(has, bad) if tokens <= h]
        p, n = sum(labels) / len(labels), len(labels)
        least = (p + 8 / n - 4 * math.sqrt(p * (1 - p) / n + 4 / n**2)) / (1 + 16 / n)  # Wilson's bound, z = 4
        if p >= max(0.6, 2 * share) and sum(labels) >= 0.002 * len(urls) and least > share:
            want[tokens] = (p, min((sum(t in h for h in has), t) for t in tokens)[1])
    got = {frozenset(r.tokens): (r.confidence, r.rarest) for r in mine_rules(labelled).collect()}
    assert got == {k: (pytest.approx(p), rarest) for k, (p, rarest) in want.items()} and frozenset({"host:a", "path:d"}) in got


def test_mined_rules_hold_on_other_pages(spark):
    random = Random(5)
    rows = [(k, f"http://h{random.randrange(300)}.org/{random.choice(('win', 'news', 'shop', 'blog'))}/p{random.randrange(200)}") for k in range(4000)]
    rows = [(k, u, random.random() < (0.8 if "/win/" in u else 0.1)) for k, u in rows]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    judged = judge_urls(pages.where("page_id % 2 = 1"), pages.where("page_id % 2 = 0"), []).where("verdict = 'block'")
    blocked = [rows[r.page_id][2] for r in judged.collect()]
    assert len(blocked) > 400 and sum(blocked) / len(blocked) > 0.7  # of all pages 28 % are bad


def test_quality_measures(documents):
    texts = ["", None, "a b c d e " * 4 + "end", "Same line\nSame line\n \nother *#", "é ü\tß\x0bx", "x" * 100_000, "word " * 30_000]
    for r in quality_ledger(documents(*enumerate(texts)), ["text"]).collect():
        text = r.row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))


def test_ablations_count_what_only_one_rule_removes(documents):
    clean = " ".join(f"word{k}" for k in range(30))
    ledger = quality_ledger(documents((1, "too few"), (2, clean), (3, "a b c d e f " * 9)), ["doc_id"])
    assert [r.row.doc_id for r in ledger.where(passes("strict")).collect()] == [2]
    found = {r.rule: (r.failed, r.decisive) for r in ablations(ledger, "strict").collect()}
    assert found["few_words"] == (1, 1) and found["repeated_windows"] == (1, 0) and found["short_words"] == (1, 0)


@pytest.mark.parametrize("block_windows", [200_000, 7])
def test_contamination_equals_search_for_every_window(spark, documents, block_windows):
    item = " ".join(f"w{k}" for k in range(14))
    items = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, "..."), (10, item)], "item_id long, text string")
    texts = [item.upper(), "x " + item[:38] + " y", " ".join(item.split()[:9]), "a short, ITEM! short item", None, "", "w3 " * 5000 + item]
    docs = documents(*enumerate(texts)).withColumnRenamed("lang", "hits")
    got = {r.row.doc_id: (r.n_words, sum(h.stop - h.start for h in r.hits), r["items"]) for r in find_contamination(docs, items, ["doc_id", "hits"], block_windows=block_windows).collect()}
    windows = {}
    for key, text in ((1, item), (2, "short item"), (10, item)):
        words = text.split()
        for k in range(max(1, len(words) - 9)):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(key))
    for key, text in enumerate(texts):
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        hit, names = set(), set()
        for window, of in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= of
        assert got[key] == (len(words), len(hit), sorted(names))
    assert find_contamination(docs, items.limit(0), ["doc_id"]).where("size(hits) > 0").count() == 0


def test_languages_are_told_apart_within_a_text(documents):
    english, french = "the cat and the dog with this house", "le chat et les chiens dans une maison"
    rows = [(k, english if k % 2 else french, ("fr", "en")[k % 2], "web") for k in range(60)]
    tagger = learn_languages(documents(*rows, (99, None, None, None)))
    tests = documents((1, english), (2, french), (3, f"{english} {english} {french} {french}"), (4, "12 ... €"), (5, None), (6, ""), (7, f"{french} " * 2000))
    got = {r.row.doc_id: r for r in identify_languages(tests, tagger, ["doc_id"]).collect()}
    assert {k: r.lang_pred for k, r in got.items() if k != 3} == {1: "en", 2: "fr", 4: UNKNOWN, 5: UNKNOWN, 6: UNKNOWN, 7: "fr"}
    assert [p.lang for p in got[3].passages] == ["en", "fr"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = identify_languages(tests, learn_languages(tests.limit(0)), ["doc_id"])
    assert {r.lang_pred for r in nothing.collect()} == {UNKNOWN}


def test_word_probabilities_equal_all_labellings():
    """Forward and backward messages, within a chain and across cuts, against a sum over every labelling."""
    random = np.random.default_rng(1)
    tagger = LanguageTagger(["a", "b", "c"])
    tagger.moves = random.normal(size=(3, 3))
    lengths = [7, 1, 4, 6]
    evidence = random.normal(size=(sum(lengths), 3)) * 2
    want = np.zeros_like(evidence)
    for first, n in zip(np.cumsum([0, *lengths]), lengths):
        for labels in product(range(3), repeat=n):
            weight = math.exp(sum(evidence[first + k, x] for k, x in enumerate(labels)) + sum(tagger.moves[x, y] for x, y in pairwise(labels)))
            want[first + np.arange(n), labels] += weight
    want /= want.sum(axis=1, keepdims=True)
    for stretch in (1, 2, 3, 100):
        cut = [(first + k, min(stretch, n - k), text) for text, (first, n) in enumerate(zip(np.cumsum([0, *lengths]), lengths)) for k in range(0, n, stretch)]
        begin, length, text = np.array(cut).T
        got, _ = tagger.marginals(evidence, begin, length, tagger.messages(evidence, begin, length, text))
        assert np.allclose(got, want)


def test_languages_are_learned_from_whole_and_different_texts(documents):
    """The only French words stand behind 9,000 characters, and one English text has many copies."""
    late = [(k, f"{'0 ' * 4500} le chat {k} et les chiens dans une maison " + "le chat et les chiens " * 400, "fr", "web") for k in range(10)]
    copies = [(100 + k, "yes", "en", "web") for k in range(300)]
    english = [(500 + k, f"the cat and the dog with this house number {k}", "en", "web") for k in range(20)]
    tagger = learn_languages(documents(*late, *copies, *english), texts_per_language=21)
    tests = documents((1, "les chiens et le chat"), (2, "this dog and the house"))
    assert [r.lang_pred for r in identify_languages(tests, tagger, ["doc_id"]).orderBy("row.doc_id").collect()] == ["fr", "en"]


def test_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and text is not null")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs.where(held_out), learn_languages(docs.where(~held_out)), ["lang"])
    assert found.agg(F.avg((F.col("row.lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")), "card": 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_equals_plain_search(documents):
    texts = [
        "a@b.c_d@x.y.z a@b@c.d.e@f.g @a.b %@a-.-", "1.2.3.4.5.6.7.8 999.1.1.1.1 001.02.3.255", "4111 1111 1111 1111 4111-1111-1111-1111", "5 4111111111111111 12  4111111111111111x",
        "+1 (555) 123-4567 +49 30 1234567.. +1", "é😀 a@b.de, 1.1.1.1", "1" * 20_000, "+1" + " " * 9000, "", None,
    ]
    for r in documents(*enumerate(texts)).select("text", base_spans(F.coalesce("text", F.lit(""))).alias("spans")).collect():
        want = [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PATTERNS[k], r.text or "") if holds(k, m[0])]
        assert [(s.kind, s.start, s.stop) for s in r.spans] == want


def test_words_that_reveal_an_address_are_removed(documents):
    rows = [(k, f"note {k} from the office: ask Zebulon at z@corp.example about item {k}") for k in range(5)]
    rows += [(10 + k, f"the office has an item and a note about room {k}") for k in range(40)] + [(60, "Zebulon called"), (61, None)]
    got = {r.doc_id: r for r in find_private_data(documents(*rows)).collect()}
    assert got[60].clean_text == "<term> called" and got[61].clean_text is None
    assert got[10].clean_text == rows[5][1]
    assert "z@corp.example" not in got[0].clean_text and "<email>" in got[0].clean_text
    assert find_private_data(documents().limit(0)).count() == 0


@pytest.mark.parametrize("ending", ["", " {}"])
def test_copies_and_short_names_reveal_an_address(documents, ending):
    common = "we ask at the office now and then about one two three items, "
    text = "".join(f"{common * 2}ask Kim at k@corp.example {n} now " for n in ("one", "two", "three"))
    rows = [(k, text + ending.format(k)) for k in range(20)] + [(100 + k, f"{common}{k}") for k in range(50)]
    rows += [(200 + k, f"Xlee{' ' * 57}v@corp.example {k}") for k in range(5)] + [(300, "Kim called"), (301, "lee side")]
    got = {r.doc_id: r.clean_text for r in find_private_data(documents(*rows)).collect()}
    assert (got[300], got[301], got[100]) == ("<term> called", "lee side", rows[20][1])
