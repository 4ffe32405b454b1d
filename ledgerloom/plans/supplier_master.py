"""Keeping one record per supplier: merging duplicates, and finding misspelt names before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.diagnostics import supplier_entity_resolution
from ledgerloom.sources.store import Run


def merge_suppliers(suppliers: DataFrame, orders: DataFrame, run: Run) -> DataFrame:
    """Writes one master row per group of suppliers that denote the same one, and moves their orders.

    ``run`` gets three tables: ``supplier_data`` (the master rows), ``order_summary`` (every order row
    with its master's id; unknown ids stay) and ``supplier_merges`` (old and merged id). A master has
    the smallest id of its group, and in every other column the first value that isn't NULL, by id.
    Returns the master rows with the group's number of rows, orders and their total.
    """
    spark = suppliers.sparkSession
    groups = supplier_entity_resolution(suppliers).select("supplier_id", F.col("cluster_id").alias("merged_id")).distinct()
    merges = spark.read.parquet(run.write("supplier_merges", groups, mode="replace"))

    details = [c for c in suppliers.columns if c != "supplier_id"]
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("supplier_id", c)))[c].alias(c)
    masters = suppliers.join(merges, "supplier_id").groupBy(F.col("merged_id").alias("id")).agg(*[first(c) for c in details], F.count(F.lit(1)).alias("merged_rows"))
    masters = masters.withColumnRenamed("id", "supplier_id")

    moved = orders.join(merges, "supplier_id", "left")
    run.write("order_summary", moved.withColumn("supplier_id", F.coalesce("merged_id", "supplier_id")).select(*orders.columns), mode="replace")
    # Repeated rows of an order are copies, and equal totals of different orders both count.
    once = moved.where("merged_id IS NOT NULL").groupBy("merged_id", "order_ref").agg(F.max("order_total_amount").alias("total"))
    ordered = once.groupBy(F.col("merged_id").alias("supplier_id")).agg(F.count("order_ref").alias("orders"), F.sum("total").alias("order_total"))
    report = masters.join(ordered, "supplier_id", "left").select(
        "supplier_id", *details, "merged_rows", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("order_total", F.lit(0)).cast("decimal(30,0)").alias("order_total")
    )
    written = spark.read.parquet(run.write("merged_suppliers", report, mode="replace"))
    run.write("supplier_data", written.select(*suppliers.columns), mode="replace")
    return written


def _folded(name: str) -> Column:
    return F.upper(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def _with_one_character_less(name: str) -> Column:
    """The name itself and every text that one dropped character leaves of it."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda i: F.concat(F.substring(F.col(name), F.lit(1), i - 1), F.substring(F.col(name), i + 1, F.length(name))),
    )
    return F.array_distinct(F.concat(F.array(name), F.when(F.length(name) > 0, shorter).otherwise(F.array().cast("array<string>"))))


def _swapped(a: str, b: str) -> Column:
    """Whether two neighbouring characters of ``a`` change places in ``b``."""
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    part = lambda start, length: F.substring(F.col(a), start, length)
    return (F.length(a) == F.length(b)) & F.exists(
        places, lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, F.lit(1)), part(i, F.lit(1)), part(i + 2, F.length(a))) == F.col(b)
    )


def misspelled_suppliers(stg: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Extract names that aren't loaded but equal a loaded name up to case, outer spaces or one typing error.

    A typing error is a character inserted, dropped or replaced, or two neighbours swapped. Two
    names that are so close share a text that one of them leaves when at most one character is
    dropped from each. Only names that share such a text are compared.
    """
    loaded = suppliers.where("supplier_name IS NOT NULL").select("supplier_id", "supplier_name")
    staged = stg.where("supplier_name IS NOT NULL").groupBy(F.col("supplier_name").alias("staged_name")).agg(F.count(F.lit(1)).alias("staging_rows"))
    staged = staged.join(loaded, F.col("staged_name") == F.col("supplier_name"), "left_anti").withColumn("staged_folded", _folded("staged_name"))
    loaded = loaded.withColumn("loaded_folded", _folded("supplier_name"))

    texts = lambda rows, name: rows.select(name).distinct().select(name, F.explode(_with_one_character_less(name)).alias("text"))
    candidates = texts(staged, "staged_folded").join(texts(loaded, "loaded_folded"), "text").select("staged_folded", "loaded_folded").distinct()
    same = F.col("staged_folded") == F.col("loaded_folded")
    one_error = (F.levenshtein("staged_folded", "loaded_folded") == 1) | _swapped("staged_folded", "loaded_folded")
    close = candidates.where(same | one_error).withColumn("edits", F.when(same, 0).otherwise(1).cast("long"))
    return staged.join(close, "staged_folded").join(loaded, "loaded_folded").select("staged_name", "staging_rows", "supplier_id", "supplier_name", "edits")
