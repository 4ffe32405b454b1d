"""Quality rules as a ledger: every rule judged once, policies applied afterwards.

One pass over the texts takes the measurements and stores which rules a document fails as bits of
one number. A policy is a version name and a mask of the rules that count. Changing the policy,
or asking what each rule costs, needs the ledger only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import LINES, annotate, words_of

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_lines long, n_repeat_words long"


def rules() -> dict[str, Column]:
    """What a document fails on, by name; the order gives the bits."""
    n = F.col("n_words")
    return {
        "few_words": n < 10,
        "repeated_windows": 100 * F.col("n_repeat_words") > 20 * n,
        "many_symbols": F.col("n_symbols") > 0.5 * n,
        "repeated_lines": 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
        "short_words": F.col("word_chars") < 2 * n,
        "long_words": F.col("word_chars") > 20 * n,
    }


#: Versions of the policy: the rules that decide.
POLICIES = {
    "basic": ["few_words", "repeated_windows"],
    "strict": ["few_words", "repeated_windows", "many_symbols", "repeated_lines", "short_words", "long_words"],
}


def measure(texts: pa.Array, window: int = 5) -> dict:
    """Counts per text, see ``quality_ledger``."""
    found = words_of(texts, fold=False)
    n = found.rows

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[found.offsets[1:]] - sums[found.offsets[:-1]]

    in_words = np.zeros(len(found.data) + 1, np.int8)
    in_words[found.start] += 1
    in_words[found.end] -= 1  # ends and starts never meet: a separator or a text's end lies between
    starts = (found.data & 0xC0) != 0x80  # first bytes of code points
    inside = np.cumsum(in_words[:-1]) > 0
    same = (found.end[:-1] == found.start[1:]).nonzero()[0] if len(found.end) > 1 else []
    inside[found.start[1:][same]] = True

    lines = words_of(texts, LINES, fold=False)
    words_before = np.searchsorted(found.start, np.stack([lines.start, lines.end]))
    filled = words_before[1] > words_before[0]
    line_row, line_hash = lines.row[filled], lines.hash[filled]

    at, runs = found.runs(window)
    repeated = at[~_once(found.row[at], runs)]
    cover = np.zeros(len(found.hash) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + window, -1)
    return {
        "n_words": pa.array(found.counts),
        "word_chars": pa.array(per_text(inside & starts)),
        "n_symbols": pa.array(per_text(SYMBOLS[found.data])),
        "n_dup_lines": pa.array(np.bincount(line_row, minlength=n) - np.bincount(line_row[_first(line_row, line_hash)], minlength=n)),
        "n_lines": pa.array(np.bincount(line_row, minlength=n)),
        "n_repeat_words": pa.array(np.bincount(found.row[np.cumsum(cover[:-1]) > 0], minlength=n)),
    }


def _first(row: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Indices of one representative of each distinct (row, key)."""
    order = np.lexsort((key, row))
    new = np.ones(len(order), bool)
    new[1:] = (row[order][1:] != row[order][:-1]) | (key[order][1:] != key[order][:-1])
    return order[new]


def _once(row: np.ndarray, key: np.ndarray) -> np.ndarray:
    """For each entry, whether its (row, key) occurs once only."""
    order = np.lexsort((key, row))
    equal = (row[order][1:] == row[order][:-1]) & (key[order][1:] == key[order][:-1])
    out = np.ones(len(order), bool)
    out[order[1:][equal]] = False
    out[order[:-1][equal]] = False
    return out


def quality_ledger(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """One row per document: ``row`` (the columns ``keep``), the measurements and failed_rules.

    Measurements: n_words; word_chars, code points in words; n_symbols, characters of #*$%&|<>;
    n_lines, lines with a word; n_dup_lines, those equal to an earlier one; n_repeat_words, words
    in windows of five that occur twice or more in the text, the first occurrence included.
    failed_rules has bit k set if the document fails the rule at place k of ``rules()``.

    A null or empty text has no words and fails few_words only. Texts are read whole.
    """
    found = annotate(docs, measure, MEASURES, keep, text_col)
    bits = [F.when(fails, F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, fails in enumerate(rules().values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return found.withColumn("failed_rules", total)


def policy_mask(names: list[str]) -> int:
    order = list(rules())
    return sum(1 << order.index(name) for name in names)


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a version of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(POLICIES[policy])).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it (failed) and that only it removes (decisive).

    The ledger shrinks to one count for each set of failed rules before the rules are looked at.
    An empty ledger gives no rows.
    """
    mask = policy_mask(POLICIES[policy])
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("failed")).agg(F.count("*").alias("n"))
    names = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit")) for k, name in enumerate(rules()) if mask >> k & 1])
    each = counts.select("failed", "n", F.explode(names).alias("r"))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("decisive"),
    )
