"""Connected components of an edge list, labelled by the least node id.

Alternating large-star and small-star steps: each step links the neighbours of a node
to the least of them, until every component is a star around its least node. Long
chains shorten geometrically, so the number of steps grows with the logarithm of the
graph, not with its diameter. Each step is a grouped minimum and a join; the edges are
written to the shared folder so that lost executors redo one step only. The loop ends
when the edge set stops changing (one count and checksum reach the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.runtime import checkpointed, shuffled


def _link_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step over ``edges(u, v)``: neighbours of u now point at u's least neighbour."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = edges.join(shuffled(least), "u")
    if larger_only:
        return joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    moved = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def component_stars(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)`` but the least of each
    component. Ids may be of any orderable type; self-loops and nulls link nothing."""
    current = checkpointed(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    )
    checksum = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    before = current.agg(F.count(F.lit(1)), checksum).first()
    while before[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _link_to_least(both, larger_only=True).where(F.col("u") != F.col("v")).distinct()
        current = checkpointed(_link_to_least(large, larger_only=False).where(F.col("u") != F.col("v")).distinct())
        after = current.agg(F.count(F.lit(1)), checksum).first()
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``.

    ``component`` is the least node id (string order) of the node's component.
    """
    e = edges.select(F.col("src").cast("string").alias("src"), F.col("dst").cast("string").alias("dst"))
    nodes = e.select(F.col("src").alias("node")).union(e.select("dst")).where("node IS NOT NULL").distinct()
    return nodes.join(shuffled(component_stars(e)), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def with_component_size(components: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes in each node's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(shuffled(sizes), "component")
