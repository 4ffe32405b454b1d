"""Union-find over links in DataFrames: every node learns the smallest node that it reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import written


def component_labels(links: DataFrame) -> DataFrame:
    """Returns (node, label): for each node in ``links`` (a, b), the smallest node reachable.

    A label starts as the smallest neighbour. Each step takes the smallest label among the
    neighbours, then the label of the node that the label names, which halves long chains. All
    steps are joins and minima that shrink before the shuffle, so a node with very many links
    needs no task of its own. Links with a null end are ignored. Each step's labels are written, so
    Spark knows their size and shuffles only what is too large to broadcast.
    """
    links = links.where("a <> b")
    links = written(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct())
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = written(labels.select("node", F.least("node", "label").alias("label")))
    while True:
        near = links.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        stepped = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        root = labels.select(F.col("node").alias("label"), F.col("label").alias("root"))
        labels = written(stepped.join(root, "label").select("node", "old", F.least("label", "root").alias("label")))
        if labels.where("label < old").isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")
