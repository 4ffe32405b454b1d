"""One job per operator over the tables of a data folder; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.language import identify_languages, learn_languages
from ledgerloom.llm.language_model import learn_model, score_texts
from ledgerloom.llm.lines import repeated_lines
from ledgerloom.llm.mixing import mix
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.neighbours import nearest_neighbours
from ledgerloom.llm.private_data import KINDS, find_private_data
from ledgerloom.llm.quality import passes, quality_ledger
from ledgerloom.llm.repetition import find_repetitions
from ledgerloom.llm.urls import judge_urls
from ledgerloom.llm.whitening import whiten

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from 0: the checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def sha256_of_list(items: Column) -> Column:
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that another one stands for, with the place of the one that stays."""
    return repeated_lines(table(spark, data_dir, "documents"))


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page's url, by rules given and by rules learned from bad pages.

    A page is bad if its label says toxic or low quality.
    """
    pages, labels = table(spark, data_dir, "pages"), table(spark, data_dir, "labels")
    bad = pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return judge_urls(pages, bad, URL_RULES)


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mixed = mix(table(spark, data_dir, "documents"))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["taken"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with four fifths of their four-word shingles in common."""
    return near_duplicates(table(spark, data_dir, "documents"), words=4)


def language_model_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document with a model of three words that learned from six sevenths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out"))
    model = learn_model(docs.where(~F.coalesce("held_out", F.lit(False))), order=3)
    scored = score_texts(docs, model, ["doc_id", "held_out"], order=3)
    tokens = model.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    return scored.select("row.doc_id", "row.held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", (fold("doc_id", 4) == 2).alias("held_out"))
    tagger = learn_languages(docs.where(~F.coalesce("held_out", F.lit(False))))
    found = identify_languages(docs, tagger, ["doc_id", "held_out"])
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", F.size("passages").alias("n_passages"))


def private_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and the words that reveal it in every document, as positions in code points."""
    found = find_private_data(table(spark, data_dir, "documents")).select("doc_id", "spans")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda kind: kind == k)).cast("long").alias(f"n_{k}") for k in KINDS]
    written_out = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string")))
    base = written_out(F.filter("spans", lambda s: s["kind"] != "term"))
    return found.select("doc_id", *counts, sha256_of_list(base).alias("base_sha256"), F.array_join(written_out(F.col("spans")), ",").alias("spans"))


def quality_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of quality rules for every document, with the verdict of the strict policy."""
    ledger = quality_ledger(table(spark, data_dir, "documents"), ["doc_id"])
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select("row.doc_id", *measures, (~passes("basic")).alias("base_failed"), passes("strict").alias("kept"), "failed_rules")


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten words or more of a benchmark item, and how much of them does."""
    found = find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), ["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["stop"] - h["start"])
    return found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), sha256_of_list(F.col("items")).alias("items_sha256"), (n_hit > 0).alias("contaminated")
    )


def repetition_digests(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in every document, and digests of them and of the text without repeats."""
    found = find_repetitions(docs, ["doc_id"])
    as_long = lambda run, name: run[name].cast("decimal(38,0)")
    stronger = lambda best, run: F.when(as_long(run, "length") * best["period"] > as_long(best, "length") * run["period"], run).otherwise(best)
    # Runs come by start and period, so the first of equally strong ones stays.
    strongest = F.when(F.size("runs") > 0, F.aggregate("runs", F.col("runs")[0], stronger))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    digests = [F.sha2(text.cast("binary"), 256).alias(name) for name, text in (("runs_sha256", F.array_join(lines, "")), ("collapsed_sha256", F.col("collapsed")))]
    found = found.select("row.doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"), strongest.alias("top"), *digests)
    exponent = F.floor(F.lit(1000) * F.col("top.length") / F.col("top.period")).cast("long")
    return found.select("doc_id", "n_runs", "top.start", "top.length", "top.period", exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256", "n_words")


def whitened_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    found = whiten(table(spark, data_dir, "embeddings"), ["vec_id"])
    explained = F.element_at(F.array(*[F.lit(v) for v in found.explained]).cast("array<double>"), F.col("component"))
    values = found.rows.select("row.vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return values.withColumn("component", F.col("at") + 1).select(
        "vec_id", "component", F.lit(found.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(found.identity_error).alias("identity_error")
    )


def similar_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    found = nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
