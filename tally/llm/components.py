"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.workspace import checkpoint_dir


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Replace every link (node, other) by one from `other` to the node's smallest neighbour."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    return links.join(least, "node")


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest reachable id of every node that has an edge to another: (node, component).

    Each round links larger neighbours to the local minimum, then smaller ones, so that paths
    shrink as they do when halved; edges are deduplicated and checkpointed in shared storage
    each round. Hubs are pre-aggregated before they are shuffled. Self-loops and nulls are
    ignored, so nodes without a real edge do not appear.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = (edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
             .distinct().checkpoint())
    seen = None
    while True:
        both = pairs.union(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_toward_minimum(both).where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _toward_minimum(large)
        pairs = (small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
                 .where(F.col("node") != F.col("other")).distinct().checkpoint())
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
        if state == seen:
            return pairs.select("node", F.col("other").alias("component"))
        seen = state
