"""Groups of nodes that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.session import checkpoint_root


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """One round over links (node, other) with other < node.

    First every larger neighbour of a node is linked to the node's smallest
    neighbour, then every smaller one. Groups stay as they are, and their links
    come closer to a star around the smallest node.
    """
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    outward = both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
    low = outward.groupBy("node").agg(F.min("other").alias("low"))
    inward = outward.join(low, "node").where("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return inward.unionByName(low.select("node", F.col("low").alias("other"))).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """For each node of `links` (two columns of whole numbers, a link per row, in
    either direction): `node` and `first`, the smallest node that can be reached from it.

    A node with very many links costs no more than its rows: neighbours are
    aggregated, never gathered. Each round is stored under the checkpoint
    folder, so a lost executor does not bring earlier rounds back. The number
    of rounds grows with the logarithm of the longest chain. Links of a node to
    itself or to NULL count for nothing.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    current = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint()
    state = None
    while True:
        total = F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        before, state = state, current.agg(F.count(F.lit(1)), total).first()
        if state == before or state[0] == 0:
            break
        current = _hang_on_smallest(current).checkpoint()
    stars = current.select("node", F.col("other").alias("first"))
    return stars.unionByName(current.select(F.col("other").alias("node"), F.col("other").alias("first")).distinct())
