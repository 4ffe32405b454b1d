"""Links the members of shared buckets by their whole sets, with stars in place of all pairs.

The best connected members of a bucket are compared with the rest. While a bucket holds members of
different components that were never compared, the next round takes sixteen times as many centres
from it. So no similar pair that shares a bucket is lost, and a bucket of one large group, which
its first star joins, never yields all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.components import component_labels
from ledgerloom.llm.storage import written
from ledgerloom.operators.joins import with_possible_match


def crowded(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The members (node, band) of buckets with two or more, with their weight and what ``sets`` has.

    The weight is the number of bucket mates over all bands: high for the text that others were
    copied from. ``sets`` has one row per node; it joins only after lonely members have gone. Most
    members are lonely, and a bitmap of the shared buckets drops them where they are.
    """
    mates = written(members.groupBy("band").agg(F.count("*").alias("mates")).where("mates > 1"))
    social = with_possible_match(members, "band", mates.select("band")).where("_possible").drop("_possible")
    members = written(social.join(mates, "band"))
    weights = members.groupBy("node").agg(F.sum("mates").alias("weight"))
    return members.drop("mates").join(sets.join(weights, "node"), "node")


def linked_groups(
    members: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, sketch: list[str], unpacked: Callable[[Column], Column] = lambda packed: packed
) -> DataFrame:
    """Returns (node, label) for the nodes with a similar bucket mate: the smallest node they reach.

    members: from ``crowded``, with the size of each set. sets_of: for a table of nodes, returns node
    and shingles, the distinct hashes; only nodes of pairs that may be similar are asked for.
    unpacked: makes the hashes from what ``sets_of`` returns as shingles, where that is smaller; it
    is what moves. percent: the least Jaccard similarity. sketch: columns of 64 bits each in
    ``members`` that say for each class of hashes whether the set has an odd number of them. Two
    sets differ in as many members at least as their sketches do in bits, so most pairs that aren't
    similar enough are known before the sets meet.
    """
    members = members.withColumn("label", F.col("node"))
    spark = members.sparkSession
    compared = spark.createDataFrame([], f"a {dict(members.dtypes)['node']}, b {dict(members.dtypes)['node']}, similar boolean")
    labels = compared.select(F.col("a").alias("node"), F.col("b").alias("label"))
    centres = 1
    while not members.isEmpty():
        top = written(_centres(members, centres))
        pairs = written(_stars(top, members, percent, sketch).join(compared, ["a", "b"], "left_anti"))
        if not pairs.isEmpty():
            nodes = written(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
            compared = compared.union(written(_compared(pairs, written(sets_of(nodes)), percent, unpacked)))
            labels = component_labels(compared.where("similar"))
        members = written(_unsettled(members, top, labels))
        centres *= 16
    return labels


def _centres(members: DataFrame, centres: int) -> DataFrame:
    """The best connected members of each bucket; map tasks pass on no more than so many each."""
    order = Window.partitionBy("band").orderBy(F.desc("weight"), "node")
    top = members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= centres)
    return top.drop("place", "weight")


def _stars(top: DataFrame, members: DataFrame, percent: int, sketch: list[str]) -> DataFrame:
    """Pairs (a, b) of the centres of each bucket with its members of other components.

    Pairs that can't be similar enough by their sizes or sketches are left out.
    """
    top = top.select("band", *[F.col(c).alias(f"top_{c}") for c in top.columns if c != "band"])
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"top_{c}"))) for c in sketch), F.lit(0))
    total = F.col("size") + F.col("top_size")
    sizes = F.least("size", "top_size") * 100 >= F.greatest("size", "top_size") * percent
    pairs = top.join(members, "band").where("label <> top_label").where(sizes & (differ * (100 + percent) <= total * (100 - percent)))
    return pairs.select(F.least("node", "top_node").alias("a"), F.greatest("node", "top_node").alias("b")).distinct()


def _compared(pairs: DataFrame, sets: DataFrame, percent: int, unpacked: Callable[[Column], Column]) -> DataFrame:
    """Adds to each pair whether its whole sets are similar enough.

    Pairs take little space and much time, so they are spread before Spark packs them by size.
    """
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = pairs.repartition(tasks, "a", "b").join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    both = both.select("a", "b", unpacked(F.col("left")).alias("left"), unpacked(F.col("right")).alias("right"))
    shared = both.select("a", "b", (F.size("left") + F.size("right")).alias("total"), F.size(F.array_intersect("left", "right")).alias("shared"))
    return shared.select("a", "b", (F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).alias("similar"))


def _unsettled(members: DataFrame, top: DataFrame, labels: DataFrame) -> DataFrame:
    """What is left to compare: buckets without their centres that still hold several components."""
    rest = members.drop("label").join(top.select("band", "node"), ["band", "node"], "left_anti")
    rest = rest.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = rest.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("band")
    return rest.join(mixed, "band", "left_semi")
