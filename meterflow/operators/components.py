"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``); a component is named by its smallest node.

    Each round merges every node into the one with the smallest hash among those at
    most two edges away, with hashes drawn anew per round, and keeps the distinct
    edges between the merged nodes. A star ends in one round; long chains shrink by a
    constant factor, so the rounds grow with the logarithm of their length. A node's
    neighbours are reduced before the shuffle, which carries hubs. Edges with a
    missing end and loops are ignored.
    """
    edges = cut_lineage(edges.select("a", "b").filter(F.col("a") != F.col("b")).distinct())
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    draw = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        drawn = lambda node: F.struct(F.xxhash64(node, F.lit(draw)).alias("hash"), F.col(node).alias("node"))
        near = both.groupBy("a").agg(F.least(F.min(drawn("b")), F.first(drawn("a"))).alias("best"))
        best = both.join(near.toDF("b", "best"), "b").groupBy("a").agg(F.min("best").alias("best"))
        merged = cut_lineage(best.select("a", F.col("best.node").alias("merged")))
        left, right = (merged.select(F.col("a").alias(end), F.col("merged").alias(f"merged_{end}")) for end in "ab")
        labels = labels.join(merged.select(F.col("a").alias("label"), "merged"), "label", "left").select("node", F.coalesce("merged", "label").alias("label"))
        edges = cut_lineage(
            edges.join(left, "a").join(right, "b")
            .select(F.least("merged_a", "merged_b").alias("a"), F.greatest("merged_a", "merged_b").alias("b"))
            .filter("a != b").distinct()
        )
        draw += 1
    labels = cut_lineage(labels)
    names = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(names, "label").select("node", "component")
