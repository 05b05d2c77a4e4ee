"""Connected components of ids linked by shared keys.

Ids sharing a key are linked to the smallest id of that key (a star, one
edge per member) instead of to each other, so a key shared by millions of
rows costs millions of edges, not their square, and connectivity is the
same.  Components are then found by alternating large-star and small-star
steps (Kiveris et al., "Connected Components in MapReduce and Beyond"):
every step hands each id's neighbours to the smallest id it knows, so the
edges shrink to one star per component in a number of steps that grows with
the logarithm of the longest chain.  Edges are checkpointed after every
pair of steps, so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import checkpointed


def star_edges(memberships: DataFrame, node: str, key: str) -> DataFrame:
    """(src, dst) edges linking each member of a key to the key's smallest member."""
    m = memberships.select(F.col(node).alias("n"), F.col(key).alias("k")).where(
        F.col("k").isNotNull()).distinct()
    hub = m.groupBy("k").agg(F.min("n").alias("hub"))
    return (m.join(hub, "k").where(F.col("n") != F.col("hub"))
            .select(F.col("n").alias("src"), F.col("hub").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the smallest id around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (both.where(F.col("dst") > F.col("src")).join(low, "src")
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link an id and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = (edges.join(low, "src").where(F.col("dst") != F.col("low"))
             .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return moved.unionByName(low.withColumnRenamed("low", "dst")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(src, dst): every linked id but the smallest of its component, and that smallest id."""
    a, b = F.greatest("src", "dst"), F.least("src", "dst")
    edges = checkpointed(edges.where(F.col("src") != F.col("dst"))
                         .select(a.alias("src"), b.alias("dst")).distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == state or not now[0]:
            return edges
        state = now
        edges = checkpointed(_small_star(_large_star(edges)))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node of its component, for every node."""
    roots = component_roots(edges).select(F.col("src").alias("node"), F.col("dst").alias("root"))
    return (nodes.select("node").distinct().join(roots, "node", "left")
            .select("node", F.coalesce("root", "node").alias("label")))
