"""Connected components of an undirected graph given as an edge DataFrame.

Every node points to its smallest neighbour. Following these pointers always
ends at two nodes that point to each other; the smaller one is the root, and it
is also the smallest name in its tree. Pointers are doubled until every node
knows its root, then each tree becomes one node and the edges left between
trees form the graph of the next round. A tree has two nodes at least, so every
round at least halves the nodes that still have edges, and doubling takes as
many steps as the logarithm of the longest path. The loops run on the driver
only over steps, never over data. Lineage is cut with ``checkpoint()`` into the
session's checkpoint folder, so a lost executor does not repeat earlier steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _roots(edges: DataFrame) -> DataFrame:
    """``(old, new)``: each node with an edge and the root of its tree."""
    both = edges.union(edges.select("dst", "src"))
    least = both.groupBy("src").agg(F.min("dst").alias("up"))
    beyond = least.select(F.col("src").alias("up"), F.col("up").alias("back"))
    root = (F.col("back") == F.col("old")) & (F.col("old") < F.col("up"))
    pointers = least.withColumnRenamed("src", "old").join(beyond, "up").select(
        "old", F.when(root, F.col("old")).otherwise(F.col("up")).alias("new"), F.lit(True).alias("moved")
    ).checkpoint()
    while not pointers.where("moved").isEmpty():
        further = pointers.select(F.col("old").alias("new"), F.col("new").alias("top"))
        pointers = pointers.join(further, "new").select(
            "old", F.col("top").alias("new"), (F.col("top") != F.col("new")).alias("moved")
        ).checkpoint()
    return pointers.select("old", "new")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Returns ``(node, component)``: component is the smallest node name in the node's component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` and is
    read as undirected.
    """
    ends = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    edges = edges.where("src <> dst").select(*ends).distinct().checkpoint()
    places = None
    while not edges.isEmpty():
        roots = _roots(edges)
        if places is None:
            places = roots
        else:
            onward = roots.select(F.col("old").alias("new"), F.col("new").alias("top"))
            places = places.join(onward, "new", "left").select("old", F.coalesce("top", "new").alias("new")).checkpoint()
        sides = [roots.select(F.col("old").alias(end), F.col("new").alias(f"{end}_root")) for end in ("src", "dst")]
        edges = (
            edges.join(sides[0], "src").join(sides[1], "dst").where("src_root <> dst_root")
            .select(F.col("src_root").alias("src"), F.col("dst_root").alias("dst")).select(*ends).distinct().checkpoint()
        )
    nodes = nodes.select("node").distinct()
    if places is None:
        return nodes.withColumn("component", F.col("node"))
    return nodes.join(places, nodes["node"] == places["old"], "left").select("node", F.coalesce("new", "node").alias("component"))
