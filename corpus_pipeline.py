"""Turns raw documents into a training mix, one written table per stage.

STAGES holds (name, function); each function takes (spark, docs, data_dir) and returns the
documents that it keeps. ``run`` applies them in turn to the documents of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.language import UNKNOWN, identify_languages, learn_languages
from ledgerloom.llm.lines import without_repeats
from ledgerloom.llm.mixing import mixed_documents
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.storage import written

#: Least mean probability of a document's main language.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and those that no learned language explains."""
    found = identify_languages(docs, learn_languages(docs), docs.columns)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one of all equal or nearly equal lines."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: five-word shingles, 80 % in common."""
    gone = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark, docs.columns).where(F.size("hits") == 0).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mixes the sources to their target weights, in training order."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir`` and returns the mix."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
