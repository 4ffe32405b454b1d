"""Keeps one of the lines that repeat across documents, word for word or nearly so.

A line's set holds its character shingles: nine characters from each place on, so runs without
spaces are compared as a whole, too. Their MinHash signature puts similar lines in shared
buckets, ``stars`` compares the whole sets there and finds the components of linked lines, and the
first line of a component in order of document and place stays. Everything is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.stars import crowded, linked_groups
from ledgerloom.llm.storage import leaves_only_its_result, written

BANDS, BAND_ROWS = 8, 3
SKETCH = ["bits_0", "bits_1"]
#: What a line needs to count as one.
NOT_BLANK = r"[^\s\p{Z}]"
#: The nine characters from each place on, or the whole of a shorter line. The search also stops
#: between the halves of characters that UTF-16 splits; no shingle starts there.
SHINGLE = r"(?s)(?![\x{DC00}-\x{DFFF}])(?=(.{9}|^.+))"


def lines_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The lines that aren't blank: doc_id, place (from 0), line and its id, a hash."""
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_col, "\n")).alias("place", "line"))
    return lines.where(F.regexp_like("line", F.lit(NOT_BLANK))).withColumn("line_id", F.xxhash64("line"))


def shingles(line: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(SHINGLE), F.lit(1)), lambda s: F.xxhash64(s)))


def signatures(lines: DataFrame) -> DataFrame:
    """A row for each different line: line_id, copies, the size of its set, its sketch and a key per band.

    The smallest of all hashes after an exclusive or with a constant is as good as that of another
    hash function, and much cheaper. The sketch has 64 classes of hashes to a word; a bit says whether
    an odd number of them is in its class, see ``stars``. Equal lines meet before their shingles are
    cut. They are placed by ``line_id`` alone, so the shingles' aggregates need no further shuffle.
    """
    distinct = lines.groupBy("line_id").agg(F.count("*").alias("copies"), F.min("line").alias("line"))
    sets = distinct.select("line_id", "copies", shingles(F.col("line")).alias("hashes"))
    each = sets.select("line_id", "copies", F.size("hashes").alias("size"), F.explode("hashes").alias("h"))
    seeds = [(0x9E3779B97F4A7C15 * (1 + k)) % (1 << 64) - (1 << 63) for k in range(BANDS * BAND_ROWS)]
    least = [F.min(F.col("h").bitwiseXOR(F.lit(seed))).alias(f"least_{k}") for k, seed in enumerate(seeds)]
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("h").bitwiseAND(F.lit(63)).cast("int"))
    word = F.shiftright("h", 6).bitwiseAND(F.lit(1))
    sketch = [F.bit_xor(F.when(word == k, bit).otherwise(F.lit(0).cast("long"))).alias(name) for k, name in enumerate(SKETCH)]
    found = each.groupBy("line_id", "copies", "size").agg(*least, *sketch)
    keys = [F.xxhash64(F.lit(b), *[f"least_{b * BAND_ROWS + k}" for k in range(BAND_ROWS)]).alias(f"band_{b}") for b in range(BANDS)]
    return found.select("line_id", "copies", "size", *SKETCH, *keys)


@leaves_only_its_result
def repeated_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to remove: doc_id, place (from 0) and the line that stays for it, first_doc and first_place.

    Lines are equal, or their sets of character shingles are at least ``percent`` % similar, or a
    chain of such lines connects them. Blank lines always stay.
    Null texts have no lines. Rows that repeat an id count as
    one document each time: the first equal line stays in all of them. A null id sorts first.
    """
    lines = lines_of(docs, id_col, text_col)
    bands = [f"band_{b}" for b in range(BANDS)]
    distinct = written(signatures(lines))
    firsts = distinct.withColumnRenamed("line_id", "node")
    members = written(crowded(firsts.select("node", F.explode(F.array(*bands)).alias("band")), firsts.select("node", "size", *SKETCH)))

    def sets_of(nodes: DataFrame) -> DataFrame:
        """The lines themselves: a line takes a small part of the space that its shingles' hashes do."""
        return lines.select(F.col("line_id").alias("node"), F.col("line").alias("shingles")).join(nodes, "node", "left_semi").distinct()

    labels = linked_groups(members, sets_of, percent, SKETCH, unpacked=shingles)
    groups = distinct.select("line_id", "copies").join(labels.withColumnRenamed("node", "line_id"), "line_id", "left")
    groups = groups.where("copies > 1 or label is not null").select("line_id", F.coalesce("label", "line_id").alias("label"))
    places = written(lines.select("doc_id", "place", "line_id").join(groups, "line_id").select("doc_id", "place", "label"))
    first = places.groupBy("label").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    gone = places.join(first, "label").where(~F.struct("doc_id", "place").eqNullSafe(F.col("first")))
    return gone.select("doc_id", "place", F.col("first.doc_id").alias("first_doc"), F.col("first.place").alias("first_place"))


def without_repeats(docs: DataFrame, **options) -> DataFrame:
    """The documents with only the lines that stay; see ``repeated_lines`` for the options.

    All columns stay as they are but for the text. A document that loses every line it had is
    left out: what it said stays in others. One that had none before stays, null texts included.
    """
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    gone = repeated_lines(docs, **options).distinct().groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    rows = docs.select(F.struct("*").alias("row")).withColumn("doc_id", F.col("row")[id_col])
    rows = rows.join(gone, "doc_id", "left")
    text = F.col("row")[text_col]
    left = F.filter(F.split(text, "\n"), lambda line, place: ~F.array_contains("places", place))
    rows = rows.withColumn("left", F.when(F.col("places").isNotNull(), left))
    rows = rows.where(F.col("left").isNull() | F.exists("left", lambda line: F.regexp_like(line, F.lit(NOT_BLANK))))
    new = F.when(F.col("left").isNull(), text).otherwise(F.array_join("left", "\n"))
    return rows.select(*[new.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
