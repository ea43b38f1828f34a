"""Connected components of an undirected graph, distributed.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converge in O(log^2 n) rounds
and never build a node's full neighbourhood in one place: every step is a
group-by minimum plus a join on one endpoint.  Inputs are usually star edges
(each member linked to the smallest member sharing a key), never all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def star_edges(memberships: DataFrame, node: str, key: str) -> DataFrame:
    """Link each node to the smallest node sharing ``key``: edges (a, b) with a > b."""
    pairs = memberships.select(node, key).distinct()
    hubs = pairs.groupBy(key).agg(F.min(node).alias("_hub"))
    return pairs.join(hubs, key).filter(F.col(node) != F.col("_hub")) \
        .select(F.col(node).alias("a"), F.col("_hub").alias("b"))


def _normalise(e: DataFrame) -> DataFrame:
    return e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .filter(F.col("a") != F.col("b")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")) \
        .unionByName(e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("_m")) \
        .withColumn("_m", F.least("u", "_m"))
    return both.filter(F.col("v") > F.col("u")).join(low, "u") \
        .select(F.col("v").alias("a"), F.col("_m").alias("b"))


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("a").agg(F.min("b").alias("_m"))
    joined = e.join(low, "a")
    to_min = joined.select(F.col("b").alias("a"), F.col("_m").alias("b"))
    self_edge = low.select("a", F.col("_m").alias("b"))
    return to_min.unionByName(self_edge)


def _is_star_forest(e: DataFrame) -> bool:
    if not e.groupBy("a").count().filter("count > 1").isEmpty():
        return False
    centres_as_leaves = e.select("b").distinct().join(
        e.select(F.col("a").alias("b")).distinct(), "b")
    return centres_as_leaves.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns a, b) to ``component`` = smallest node of its component."""
    ensure_checkpoint_dir(edges.sparkSession)
    e = _normalise(edges).checkpoint()
    while True:
        e = _normalise(_large_star(e))
        e = _normalise(_small_star(e)).checkpoint()
        if _is_star_forest(e):
            break
    leaves = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionByName(centres)
