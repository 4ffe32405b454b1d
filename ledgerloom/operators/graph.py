"""Connected components of rows linked through shared keys.

Rows sharing a key form a star around the key rather than all pairs, so a key
shared by a million rows adds a million edges, not a trillion. Components are
found by minimum-label propagation on this row-key graph, alternating

* key label  = smallest label among its rows (a partial aggregate), and
* row label  = smallest label among its keys, then
* pointer jumping: a row takes the label of the row its label names,

until no label changes. Labels only fall and always name a row of the same
component, so the fixed point labels every row with its component's smallest id.
The loop has no iteration cap; every iteration checkpoints the labels to the
session's checkpoint folder to keep the plan small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_dir


def connected_components(edges: DataFrame, node_col: str = "node", key_col: str = "key") -> DataFrame:
    """Component label (smallest node id) of every node in ``edges`` (node, key).

    Nodes must be numeric ids. A node with no key needs no edge: callers add
    singleton components themselves.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.col(node_col).alias("node"), F.col(key_col).alias("key")).distinct()
    links = links.checkpoint()
    labels = links.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        key_labels = links.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        proposed = links.join(key_labels, "key").groupBy("node").agg(F.min("key_label").alias("proposed"))
        stepped = labels.join(proposed, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("label")
        )
        pointer = stepped.select(F.col("node").alias("_target"), F.col("label").alias("_target_label"))
        jumped = stepped.join(pointer, stepped["label"] == pointer["_target"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_target_label"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = (
            jumped.join(labels.select("node", F.col("label").alias("_old")), "node")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels
