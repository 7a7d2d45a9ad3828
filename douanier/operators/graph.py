"""Connected components of a large graph with DataFrame joins.

Edges point from a node to a lesser one.  Two steps alternate until the edges form
stars around the least node of each component:

* large star: the greater neighbours of a node move to the node's least neighbour;
* small star: so do its other lesser neighbours.

Neither step adds edges, and the number of rounds grows slowly even on long chains.
Only nodes with edges take part.

The centre of a giant star stands on most edges, as does a broker on a large share
of the declarations.  Such nodes are joined without a shuffle, so no task gets all
their edges: each stands on over one edge in HOT_NODES, so there are fewer than
HOT_NODES of them, however large the graph.  Edges are checkpointed after each step,
so a lost executor costs one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_NODES = 1000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``edges(src, dst)`` to ``(node, component)``,
    where component is the least node (in the order of its type) of its component.

    Loops, repeated edges and edges with a NULL end change nothing.  A node without
    edges is its own component; a repeated node gives one row.
    """
    spark = nodes.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        from douanier.session import shared_dir
        shared_dir(spark)
    links = edges.filter("src != dst") \
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to")).distinct().checkpoint()
    # No step adds edges, so this bounds the number of hot nodes in every round.
    hot = links.count() / HOT_NODES
    while not _all_stars(links):
        links = _large_star(links, hot).checkpoint()
        links = _small_star(links, hot).checkpoint()
    return nodes.select("node").distinct().join(links, "node", "left") \
        .select("node", F.coalesce("to", "node").alias("component"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node with a link has just one, to a node that has none."""
    ends = links.groupBy("node").agg(F.count("*").alias("links")) \
        .unionByName(links.select(F.col("to").alias("node")).distinct().withColumn("links", F.lit(1)))
    return ends.groupBy("node").agg(F.sum("links").alias("links")).filter("links > 1").isEmpty()


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("to").alias("least"))


def _large_star(links: DataFrame, hot: float) -> DataFrame:
    moved = _joined(links, "to", _least(links).withColumnRenamed("node", "to"), hot)
    return moved.select("node", F.coalesce("least", "to").alias("to")).distinct()


def _small_star(links: DataFrame, hot: float) -> DataFrame:
    least = _least(links)
    others = _joined(links, "node", least, hot).filter(F.col("to") != F.col("least"))
    return least.select("node", F.col("least").alias("to")) \
        .unionByName(others.select(F.col("to").alias("node"), F.col("least").alias("to"))).distinct()


def _joined(links: DataFrame, key: str, least: DataFrame, hot: float) -> DataFrame:
    """Left join of ``links`` with one row per ``key``, whose hot keys are broadcast."""
    keys = [r[0] for r in links.groupBy(key).count().filter(F.col("count") > hot).select(key).collect()]
    is_hot = F.col(key).isin(keys)
    return links.filter(is_hot).join(F.broadcast(least.filter(is_hot)), key, "left") \
        .unionByName(links.filter(~is_hot).join(least.filter(~is_hot), key, "left"))
