"""Judges urls by explicit rules, and elsewhere by token combinations that mark bad pages.

A url's tokens are the parts of its host, the parts of its path and the names of its parameters.
Labelled pages, with "bad" as one more token, go to Spark's FP-growth; association rules whose
consequence is "bad" and which are common and certain enough stay. An inverted index finds the
rules for a url: each rule is filed under the one of its tokens that fewest labelled pages have,
and where a url has that token, the rest of the rule is compared.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import written

BAD = "bad"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens, each with its kind in front. Numbers read as #, as ids say nothing."""
    kind = lambda name, parts: F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(name), p))
    parts = F.split(F.regexp_replace(url_path(url), r"[0-9]+", "#"), "/")
    query = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#?]+)"), F.lit(1))
    return F.array_distinct(F.concat(kind("host:", F.split(url_host(url), r"\.")), kind("path:", parts), kind("query:", query)))


def explicit_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits, as a struct of rule and verdict, or null.

    A rule fits its host and all subdomains, for paths that start with the rule's.
    """
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, of, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def least_share(share: Column, n: Column, deviations: float) -> Column:
    """The lower end of Wilson's interval for a share that was measured on ``n`` cases."""
    z = deviations**2
    spread = deviations * F.sqrt(share * (1 - share) / n + z / (4 * n * n))
    return (share + z / (2 * n) - spread) / (1 + z / n)


def mine_rules(
    labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.6, min_lift: float = 2.0, max_tokens: int = 4, deviations: float = 4.0
) -> DataFrame:
    """Association rules from ``labelled`` (url, bad): tokens, rarest, confidence, support.

    min_support is a share of the labelled pages, so the number of rules doesn't grow with them.
    min_lift: how many times more often pages with the tokens are bad than pages are. Among
    thousands of combinations some look bad by chance, so a rule's share of bad pages must also lie
    ``deviations`` standard errors above that of all pages. rarest: the token that fewest labelled
    pages have. Without labelled pages there are no rules. Rows whose label is null are left out.
    """
    items = labelled.where("bad is not null").select(F.concat(url_tokens(F.col("url")), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("items"))
    items = written(items.where(F.size("items") > 0))
    pages, bad = items.agg(F.count("*"), F.count_if(F.array_contains("items", BAD))).first()
    if not bad:
        return items.limit(0).select(F.col("items").alias("tokens"), F.lit("").alias("rarest"), F.lit(0.0).alias("confidence"), F.lit(0.0).alias("support"))
    parts = max(8, items.sparkSession.sparkContext.defaultParallelism)
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence, numPartitions=parts).fit(items)
    rules = model.associationRules.where((F.element_at("consequent", 1) == BAD) & (F.col("lift") >= min_lift) & (F.size("antecedent") <= max_tokens))
    matched = F.round(F.col("support") * pages / F.col("confidence"))
    rules = written(rules.where(least_share(F.col("confidence"), matched, deviations) > bad / pages).select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"))
    uses = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = rules.select("tokens", F.explode("tokens").alias("token")).join(uses, "token").groupBy("tokens").agg(F.min(F.struct("freq", "token"))["token"].alias("rarest"))
    return rules.join(rarest, "tokens").select("tokens", "rarest", "confidence", "support")


def match_rules(pages: DataFrame, rules: DataFrame, id_col: str, url_col: str) -> DataFrame:
    """The most certain rule for each page that has one: page_id, tokens and confidence."""
    filed = written(rules.select("tokens", "confidence", F.col("rarest").alias("token")))
    tokens = pages.select(F.col(id_col).alias("page_id"), url_tokens(F.col(url_col)).alias("has"))
    found = tokens.select("page_id", "has", F.explode("has").alias("token")).join(filed, "token")
    found = found.where(F.size(F.array_except("tokens", "has")) == 0)
    best = F.max(F.struct("confidence", F.negative(F.size("tokens")).alias("length"), "tokens"))
    return found.groupBy("page_id").agg(best.alias("best")).select("page_id", F.col("best.tokens").alias("tokens"), F.col("best.confidence").alias("confidence"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url", **limits) -> DataFrame:
    """Returns page_id, host, path, rule, verdict, and the mined tokens and confidence that blocked.

    rules: explicit ones, see ``explicit_rule``. Where none fits, a page is blocked if a mined rule
    matches, and allowed otherwise. ``limits``: see ``mine_rules``. A null url, or one without
    ``://``, has an empty host and path and is allowed. Pages that repeat an id share what the
    mined rules say of any of them.
    """
    mined = match_rules(pages, mine_rules(labelled, **limits), id_col, url_col)
    own = explicit_rule(F.col("host"), F.col("path"), rules)
    out = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    out = out.withColumn("own", own).join(mined, "page_id", "left")
    verdict = F.coalesce("own.verdict", F.when(F.col("tokens").isNotNull(), F.lit("block")), F.lit("allow"))
    return out.select("page_id", "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"), "tokens", "confidence")
