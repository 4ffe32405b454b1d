"""Near-duplicate documents and repeated lines, against comparisons of all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ledgerloom.llm import stars, storage
from ledgerloom.llm.components import component_labels
from ledgerloom.llm.lines import BANDS, SKETCH, lines_of, repeated_lines, shingles, signatures, without_repeats
from ledgerloom.llm.near_duplicates import near_duplicates

WORDS = [a + b for a in "ba ce di fo gu ha ji ko lu me".split() for b in "ran tel sim dop".split()]


def shingle_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def all_pairs(texts, words):
    """Smallest reachable id per document, by comparing everything with everything."""
    sets = {key: shingle_set(text, words) for key, text in texts.items()}
    label = {key: key for key in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label, sets


def edited(words, random, changes):
    words = list(words)
    for _ in range(changes):
        words[random.randrange(len(words))] = random.choice(WORDS)
    return " ".join(words)


def test_near_duplicates_equal_all_pairs(documents):
    rng = random.Random(3)
    texts = {}
    for family in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.choice([3, 12, 60, 200]))]
        for copy in range(12):
            texts[len(texts)] = edited(base, rng, copy % 5)
    texts |= {900: None, 901: "", 902: " \n ", 903: "one", 904: "ONE", 905: "one two three", 906: "x " * 30_000, 907: "x " * 20_000}
    got = {r.doc_id: r for r in near_duplicates(documents(*texts.items()), words=4).collect()}
    label, sets = all_pairs(texts, 4)
    assert {k: r.component_id for k, r in got.items()} == label
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_of_odd_tables(documents):
    assert near_duplicates(documents().limit(0)).count() == 0
    text = "the same seven words in every row"
    rows = near_duplicates(documents((None, text), (5, text), (5, text), (7, text)).withColumnRenamed("lang", "band")).collect()
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows)
    assert found == [(0, None, True), (5, 5, True), (5, 5, True), (7, 5, False)]


def test_component_labels_follow_chains(spark):
    chain = [(k, k + 1) for k in range(40, 80)] + [(3, 2), (2, 1), (9, 9), (None, 4)]
    labels = {r.node: r.label for r in component_labels(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert labels == {**{k: 40 for k in range(40, 81)}, 1: 1, 2: 1, 3: 1}


LINE = "a line of text that is long enough to be compared with all of the other lines here"


def test_first_of_equal_and_similar_lines_stays(documents):
    near = LINE.replace("here", "there")
    docs = documents((2, f"own words of the second document stand here\n{near}\nshort"), (1, f"{LINE}\nshort\n{LINE}"), (3, LINE), (4, None), (5, ""), (6, "short"))
    gone = {(r.doc_id, r.place): (r.first_doc, r.first_place) for r in repeated_lines(docs).collect()}
    assert gone == {(1, 2): (1, 0), (2, 1): (1, 0), (3, 0): (1, 0), (2, 2): (1, 1), (6, 0): (1, 1)}
    left = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert left == {1: f"{LINE}\nshort", 2: "own words of the second document stand here", 4: None, 5: ""}
    assert without_repeats(docs).columns == docs.columns


def test_short_lines_repeat_only_if_equal(documents):
    docs = documents((1, "Read more\n \n\r\n}"), (2, "Read more\n \n\r\nRead more."), (3, "}\n\r\n "), (4, " \n\r"))
    assert {(r.doc_id, r.place, r.first_doc, r.first_place) for r in repeated_lines(docs).collect()} == {(2, 0, 1, 0), (3, 0, 1, 3)}
    assert {r.doc_id: r.text for r in without_repeats(docs).collect()} == {1: "Read more\n \n\r\n}", 2: " \n\r\nRead more.", 4: " \n\r"}


def test_lines_without_spaces_are_compared_whole(documents):
    rng = random.Random(5)
    start, one, other = ("".join(rng.choice("ACGTកខគ") for _ in range(size)) for size in (9, 120, 120))
    docs = documents((1, start + one), (2, start + other), (3, "GG" + one))
    assert [(r.doc_id, r.first_doc) for r in repeated_lines(docs).collect()] == [(3, 1)]


def test_shingles_start_at_every_character(spark):
    lines = ["two words 😀é", "short", "123456789", "a\rb\u2028c 😀 d e"]
    table = spark.createDataFrame(list(enumerate(lines)), "at long, line string")
    for r in table.select("line", shingles(F.col("line")).alias("got"), F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("line") - 8)), lambda k: F.xxhash64(F.substring("line", k, F.lit(9)))).alias("want")).collect():
        assert r.got == r.want, r.line


def test_repeated_lines_without_words_or_rows(documents):
    rule = "-" * 50
    assert [r.doc_id for r in repeated_lines(documents((1, rule), (2, rule), (3, "=" * 50))).collect()] == [2]
    assert repeated_lines(documents().limit(0)).count() == 0


def test_short_lines_are_compared_too(documents):
    made_up = documents((1, "Copyright 2020 Example Inc"), (2, "Copyright 2020 Example Inc."), (3, "Copyright"), (4, "no"), (5, "no"))
    assert {(r.doc_id, r.first_doc) for r in repeated_lines(made_up).collect()} == {(2, 1), (5, 4)}


def test_only_results_stay_on_disk(spark, documents, monkeypatch, tmp_path):
    monkeypatch.setattr("ledgerloom.llm.storage.checkpoint_dir", lambda _: str(tmp_path))
    found = repeated_lines(documents((1, "the same line"), (2, "the same line")))
    assert len(list(tmp_path.iterdir())) == 1
    assert found.count() == 1


def test_lines_meet_as_texts_not_as_sets(documents, monkeypatch):
    kept = []
    monkeypatch.setattr(stars, "written", lambda table: kept.append(table.schema.simpleString()) or storage.written(table))
    assert repeated_lines(documents((1, LINE), (2, LINE.replace("here", "there")))).count() == 1
    assert any("shingles:string" in columns for columns in kept) and not any("array" in columns for columns in kept)


def test_signatures_find_similar_lines_and_bound_their_difference(spark, documents):
    """Pairs of lines of which one goes on for up to a quarter more, made up at random."""
    made = random.Random(11)
    text = lambda least, most: "".join(made.choices("abcdefghij ", k=made.randrange(least, most)))
    starts = [f"{k}-{text(60, 200)}" for k in range(400)]
    pairs = [(line, line + text(1, len(line) // 4)) for line in starts]
    docs = documents(*[(2 * k + side, line) for k, pair in enumerate(pairs) for side, line in enumerate(pair)])
    lines = lines_of(docs, "doc_id", "text")
    assert signatures(lines.union(lines)).agg(F.min("copies"), F.count("*")).first() == (2, 800)
    signed = {r.doc_id: r for r in signatures(lines).join(lines.select("doc_id", "line_id"), "line_id").collect()}
    shared = found = 0
    for k, pair in enumerate(pairs):
        left, right = ({line[i : i + 9] for i in range(len(line) - 8)} for line in pair)
        a, b = signed[2 * k], signed[2 * k + 1]
        assert (a["size"], b["size"]) == (len(left), len(right))
        assert sum(((a[c] ^ b[c]) & (2**64 - 1)).bit_count() for c in SKETCH) <= len(left ^ right)
        if 100 * len(left & right) >= 80 * len(left | right):
            shared += 1
            found += any(a[f"band_{n}"] == b[f"band_{n}"] for n in range(BANDS))
    assert shared > 300 and found >= 0.99 * shared
