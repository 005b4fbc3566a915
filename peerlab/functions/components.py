"""Connected components of an edge table, by alternating star rounds.

Every round rewires edges towards smaller neighbours: first each node links its
larger neighbours to its smallest one, then each node links its smaller
neighbours, and itself, to the smallest of them. A path of n nodes shrinks to a
star in about log(n) rounds, whatever the order of its names, and the edge
count never grows. Both steps are a per-node minimum (combined map-side) and an
equi-join, so a node with very many neighbours is split like any skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlab.functions.iteration import cut_lineage, release


def _link_larger(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to the smallest node next to it (or itself)."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of these neighbours."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = (edges.join(low, "u").where(F.col("v") != F.col("m"))
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return low.select("u", F.col("m").alias("v")).unionByName(moved).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node that is linked to a smaller one has one such link, to a node without any."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("links"), F.min("up").alias("alone")).where(
        "links > 1 OR (links = 1 AND alone = 0)").count() == 0


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node that can be reached. Edges with a null
    end and edges from a node to itself are ignored, so nodes without other
    edges are absent. Rounds run until only stars are left; there is no limit.
    """
    a, b = F.col(left), F.col(right)
    current = cut_lineage(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    while not _all_stars(current):
        following = cut_lineage(_link_smaller(_link_larger(current)))
        release(current)
        current = following
    roots = current.select(F.col("v").alias("node")).distinct()
    found = (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
             .unionByName(roots.withColumn("component", F.col("node"))))
    found._round_path = current._round_path  # lets the caller release it
    return found
