"""Connected components of the neighbour graph (clusters of homes).

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) on canonical edges (lo, hi).
Each step is a grouped minimum and a join, so a hub node is handled by
partial aggregation and adaptive skew splitting rather than by collecting its
neighbours. The edge set is checkpointed after every step to cut lineage;
the loop ends when a full round changes nothing, at which point every
component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.session import shared_dir


def _canonical(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _symmetric(edges)
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = sym.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _symmetric(edges).where(F.col("v") < F.col("u"))
    m = sym.groupBy("u").agg(F.min("v").alias("m"))
    linked = sym.join(m, "u")
    # Each node u with smaller neighbours: connect u and those neighbours to their minimum.
    out = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return _canonical(out)


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "device_id",
                         src: str = "device_id", dst: str = "neighbor_id") -> DataFrame:
    """(node, cluster_id, cluster_size): cluster_id is the smallest node of the component."""
    shared_dir(nodes.sparkSession)
    current = _canonical(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))).checkpoint(eager=True)
    while True:
        after_large = _large_star(current).checkpoint(eager=True)
        after_small = _small_star(after_large).checkpoint(eager=True)
        if _same(after_small, current):
            break
        current = after_small
    # Converged: edges are (root, member). Roots and isolated nodes label themselves.
    labels = current.select(F.col("b").alias(node_col), F.col("a").alias("cluster_id"))
    assigned = (nodes.select(node_col).distinct().join(labels, node_col, "left")
                .select(node_col, F.coalesce(F.col("cluster_id"), F.col(node_col)).alias("cluster_id")))
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster_id").select(node_col, "cluster_id", "cluster_size")
