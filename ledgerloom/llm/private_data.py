"""Finds personal data in texts, and the words that give its owners away.

Patterns find emails, ip addresses, card and phone numbers. A word near such data can reveal it as
well: a name that stands beside one address, and hardly anywhere else, is as good as the address.
The corpus tells which words do. For each word and each protected value, the contexts and
the texts in which they meet are counted, and all texts with the word; the share of the word's
texts that belong to the value says how surely the word points to it. Words above the threshold are marked in every text
and replaced by their kind. Everything is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import written

#: Where a match may begin: after the last one, or at the start of a run of such characters. All
#: other places lead to the same failures, which would take quadratic time in long runs.
_RUN = r"(?:\G|(?<![{0}]))[{0}]++"
EMAIL = _RUN.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = _RUN.format("0-9") + r"(?:\.[0-9]++){3}+"
#: Whole runs of digits with single spaces or hyphens between them, if they have 13 to 19.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind: string, start: bigint, stop: bigint, value: string>>"
WORD = r"[\p{L}\p{N}]+"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    place = F.sequence(F.lit(1), F.length(digits))
    digit = lambda k: F.substring(F.reverse(digits), k, F.lit(1)).cast("int")
    doubled = lambda k: F.when(k % 2 == 0, digit(k) * 2 - F.when(digit(k) > 4, 9).otherwise(0)).otherwise(digit(k))
    return F.aggregate(place, F.lit(0), lambda total, k: total + doubled(k)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, r"[^0-9]", "")
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def pattern_spans(text: Column, kind: str, pattern: Column) -> Column:
    """The leftmost matches that don't overlap: kind, start, stop (code points, exclusive), value.

    A match starts after the gaps and the matches before it.
    """
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    both = F.zip_with(gaps, matches, lambda gap, match: F.struct(F.length(gap).cast("long").alias("gap"), match.alias("value")))
    before = lambda found: F.coalesce(F.try_element_at(found, F.lit(-1))["stop"], F.lit(0).cast("long"))
    add = lambda found, x: F.when(x["value"].isNull(), found).otherwise(
        F.concat(
            found,
            F.array(
                F.struct(
                    F.lit(kind).alias("kind"),
                    (before(found) + x["gap"]).alias("start"),
                    (before(found) + x["gap"] + F.length(x["value"])).cast("long").alias("stop"),
                    x["value"].alias("value"),
                )
            ),
        )
    )
    none = F.expr(f"cast(array() as {SPANS})")
    return F.when(F.regexp_like(text, pattern), F.aggregate(both, none, add)).otherwise(none)


def base_spans(text: Column) -> Column:
    """All emails, ips, cards and phones, by kind in this order, then by place."""
    may = {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.contains("."), "card": F.lit(True)}
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
    none = F.expr(f"cast(array() as {SPANS})")
    valid = {kind: (lambda kind: lambda s: _valid(kind, s["value"]))(kind) for kind in KINDS}
    return F.concat(*[F.when(may[k], F.filter(pattern_spans(text, k, F.lit(patterns[k])), valid[k])).otherwise(none) for k in KINDS])


def revealing_words(texts: DataFrame, spans: DataFrame, near_chars: int, min_contexts: int, min_share: float) -> DataFrame:
    """Words that reveal a protected value: word and bits, the information that they give on it.

    texts: text. spans: text and its spans. Equal texts count once, and so do equal surroundings.
    Words that reach out of a value's surroundings aren't near it.
    """
    word = lambda text: F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    before = F.col("text").substr(F.greatest(F.lit(1), F.col("s.start") - near_chars).cast("int"), F.least(F.lit(near_chars + 1), F.col("s.start")).cast("int"))
    after = F.col("text").substr((F.col("s.stop") + 1).cast("int"), F.lit(near_chars + 1))
    inner = lambda part, edge: F.when(F.length(part) > near_chars, F.regexp_replace(part, edge, "")).otherwise(part)
    near = spans.select("text", F.explode("spans").alias("s")).select(
        F.xxhash64("text").alias("text_id"),
        F.lower("s.value").alias("value"),
        F.concat_ws("\n", inner(before, rf"(?s)^(?:{WORD}|.)"), inner(after, rf"(?s)(?:{WORD}|.)\z")).alias("context"),
    )
    near = near.distinct()
    around = near.select("value", "context")
    met = near.select("text_id", "value", F.xxhash64("context").alias("context"), F.explode(F.array_distinct(word(F.col("context")))).alias("word"))
    met = met.groupBy("value", "word").agg(F.count_distinct("context").alias("contexts_met"), F.count_distinct("text_id").alias("together"))
    met = met.where(F.col("contexts_met") >= min_contexts).drop("contexts_met")
    uses = texts.distinct().select(F.explode(F.array_distinct(word(F.col("text")))).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    values = around.distinct().groupBy("value").agg(F.count("*").alias("contexts"))
    total = around.distinct().agg(F.count("*").alias("all"))
    share = F.col("together") / F.greatest("texts", "together")
    found = met.join(uses, "word").where(share >= min_share).join(values, "value").crossJoin(F.broadcast(total))
    return found.groupBy("word").agg(F.max(F.log2(share * F.col("all") / F.col("contexts"))).alias("bits"))


def find_private_data(
    docs: DataFrame, near_chars: int = 60, min_contexts: int = 3, min_share: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Returns doc_id, spans and clean_text for each document.

    spans: (kind, start, stop, value) for emails, ips, cards and phones, then words of kind "term"
    that reveal such a value: they stand within ``near_chars`` characters of it in ``min_contexts``
    different contexts or more, and in at least ``min_share`` of all different texts with the word.
    clean_text has each span replaced by its kind, as in ``<email>``; where spans overlap,
    the first counts. A null text has no spans and stays null. Rows that repeat an id share their
    terms, which each text is then searched for.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    base = docs.withColumn("spans", base_spans(F.coalesce("text", F.lit(""))))
    holders = written(base.where(F.size("spans") > 0).select("text", "spans"))
    terms = written(revealing_words(docs.select("text"), holders, near_chars, min_contexts, min_share))
    words = docs.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word"))
    # Few documents hold such words. Once written their number is known, and the texts needn't be shuffled to meet them.
    own = written(words.join(terms, "word").groupBy("doc_id").agg(F.sort_array(F.collect_set("word")).alias("terms")))
    rows = base.join(own, "doc_id", "left")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    free = lambda s: ~F.exists("spans", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"]))
    found = F.when(F.col("terms").isNotNull(), F.filter(pattern_spans(F.col("text"), "term", pattern), free))
    rows = rows.withColumn("spans", F.concat("spans", F.coalesce(found, F.expr(f"cast(array() as {SPANS})"))))
    return rows.select("doc_id", "spans", _replaced(F.col("text"), F.col("spans")).alias("clean_text"))


def _replaced(text: Column, spans: Column) -> Column:
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))
    cut = lambda a, b: text.substr((a + 1).cast("int"), (b - a).cast("int"))
    step = lambda x, s: F.when(
        s["start"] >= x["at"], F.struct(s["stop"].alias("at"), F.concat(x["done"], cut(x["at"], s["start"]), F.lit("<"), s["kind"], F.lit(">")).alias("done"))
    ).otherwise(x)
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    return F.aggregate(ordered, start, step, lambda x: F.concat(x["done"], cut(x["at"], F.length(text).cast("long"))))
