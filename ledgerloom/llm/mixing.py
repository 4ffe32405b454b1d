"""Mixes sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, served at a rate proportional to its
target. A document's virtual finish time is the number of its source's words up to its end,
divided by the target. Sorted by that time, the documents of all sources interleave in the right
proportions from start to end. The total budget is spent at time 1; documents in service then are
cut there, so each source gives its target to the word.

Running totals over a source are taken in parts of a few thousand documents, then over the parts'
sums, so a source with most of the corpus needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
PART_ROWS = 4000


def source_targets(sizes: DataFrame, share: float, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """Per source: source_size and target, in words.

    The sources, sorted by code point with null last, take the ``weights`` in turn and share
    ``share`` times all words. A target stops at ``repeats`` times the source's size, and what it
    leaves goes to the others by weight: those with the least room for their weight fill up first.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    sources = sources.withColumn("most", F.col("source_size") * float(repeats)).withColumn("room", F.col("most") / F.col("weight"))
    before = Window.orderBy("room", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * share
    left = budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    sources = sources.withColumn("level", level)
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everything)["level"]
    sources = sources.withColumn("level", level)
    return sources.select("source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target"))


def mix(
    docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2), repeats: int = 2, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """Per document: doc_id, source, size in words, source_size, target, and copies.

    copies: what the mix takes of the document, one entry (finish, taken) for each time that its
    source comes round to it, at most ``repeats``. The rows are sorted by the first finish time.
    Reruns give the same mix. Null and blank texts have size 0 and no copies, as have documents
    beyond the budget. A null source is a source of its own. Rows that repeat an id are mixed each.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"))
    sizes = written(sizes.withColumn("turn", F.xxhash64("doc_id", F.lit("mix"))))
    parts = sizes.count() // PART_ROWS + 1
    sizes = sizes.withColumn("part", F.pmod("turn", F.lit(parts)))
    totals = sizes.groupBy("source", "part").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))
    targets = source_targets(sizes, share, weights, repeats).withColumnRenamed("source", "t")
    upto = Window.partitionBy("source", "part").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queue = sizes.withColumn("end", F.sum("size").over(upto))
    queue = queue.join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    queue = queue.join(targets, F.col("source").eqNullSafe(F.col("t")))
    end = F.col("earlier") + F.col("end")

    def copy(number):
        finish = end + number * F.col("source_size")
        taken = F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - finish + F.col("size")))
        return F.struct((finish / F.col("target")).alias("finish"), taken.alias("taken"))

    copies = F.when(F.col("target") > 0, F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), copy), lambda c: c["taken"] > 0))
    empty = F.expr("cast(array() as array<struct<finish: double, taken: bigint>>)")
    queue = queue.withColumn("copies", F.coalesce(copies, empty))
    return queue.select("doc_id", "source", "size", "source_size", "target", "copies").orderBy(F.try_element_at("copies", F.lit(1))["finish"].asc_nulls_last(), "doc_id")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, in training order: the documents' columns, mix_finish and mix_taken.

    A document that the mix takes twice has two rows; one that it cuts keeps its first mix_taken
    words. See ``mix`` for the options. Rows that repeat an id share one row's place in the mix.
    """
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    plan = mix(docs, **options).dropDuplicates(["doc_id"]).select("doc_id", "size", F.explode("copies").alias("copy"))
    rows = docs.select(F.struct("*").alias("row")).withColumn("key", F.col("row")[id_col]).join(plan, F.col("key").eqNullSafe(F.col("doc_id")))
    pieces = F.regexp_extract_all(F.col("row")[text_col], F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.array_join(F.slice(pieces, 1, F.col("copy.taken").cast("int")), "")
    text = F.when(F.col("copy.taken") < F.col("size"), cut).otherwise(F.col("row")[text_col])
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return rows.select(*columns, F.col("copy.finish").alias("mix_finish"), F.col("copy.taken").alias("mix_taken")).orderBy("mix_finish", id_col)
