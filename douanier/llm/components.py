"""Components of the links between near copies.

For graphs whose nodes stand on very many edges, see ``operators/graph.py``.

Min-label propagation with pointer jumping: every node starts labelled by
itself; each round a node takes the least label among itself and its
neighbours, then jumps to its label's label.  Labels only decrease and stay
inside the component, so at the fixed point every node carries the least
node of its component.  Rounds run until nothing changes, however many
that takes (pointer jumping keeps them close to logarithmic in the diameter).

Each round is a few joins and one aggregation keyed by node; adaptive execution
splits joins on the label of a very large group.  Labels are checkpointed every
round to the shared checkpoint directory, which cuts the lineage and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Safety net against a logic error, far above any real number of rounds.
ROUND_LIMIT = 10_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``edges(src, dst)`` to ``(node, component)``,
    where component is the least node (string order) of its component."""
    spark = nodes.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        from douanier.session import shared_dir
        shared_dir(spark)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .filter(F.col("src") != F.col("dst")).distinct()
    both = both.checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(ROUND_LIMIT):
        lab = labels.select(F.col("node").alias("dst"), F.col("label").alias("nbr_label"))
        nbr_min = both.join(lab, "dst").groupBy("src").agg(F.min("nbr_label").alias("nbr_min"))
        hop = labels.join(nbr_min, labels["node"] == nbr_min["src"], "left") \
            .select("node", F.least("label", F.coalesce("nbr_min", "label")).alias("label"))
        target = hop.select(F.col("node").alias("_t_node"), F.col("label").alias("_t_label"))
        jumped = hop.join(target, hop["label"] == target["_t_node"], "left") \
            .select("node", F.least("label", F.coalesce("_t_label", "label")).alias("label"))
        old = labels.select(F.col("node").alias("_o_node"), F.col("label").alias("_o_label"))
        flagged = jumped.join(old, jumped["node"] == old["_o_node"]) \
            .select("node", "label", (F.col("label") != F.col("_o_label")).alias("_changed"))
        flagged = flagged.checkpoint()
        changed = flagged.filter("_changed").limit(1).count()
        labels = flagged.drop("_changed")
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError("connected components did not converge")
