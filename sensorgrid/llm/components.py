"""Connected components of a graph held as a DataFrame of edges, and the edges that span a small dense graph.

Components come from alternating large-star and small-star steps (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014). Each step is a
grouped minimum and a join on the node, so a hub's neighbours are never
gathered in one row, and adaptive execution can split a hub's share of the
join. Every step is written to the session's checkpoint folder, so a lost
executor costs one step at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge: ``component`` is the smallest node it can reach.

    ``edges`` has two integer columns, ``a`` and ``b``, in any order and with
    any repeats; edges with a null end and loops say nothing and are left out.
    """
    shared_dir(edges.sparkSession)
    # each edge is kept as (node, root) with root < node
    stars = (edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .distinct().checkpoint())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        # large star: a node's larger neighbours move to its smallest one
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = (both.where("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct().checkpoint())
        # small star: a node and its smaller neighbours move to the smallest of them
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        moved = large.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = least.withColumnRenamed("least", "root").unionByName(moved).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select("node", F.col("root").alias("component"))
        before = now


def spanning_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (child, parent) that connect all that the symmetric matrix ``linked`` connects.

    A component of n rows gives n - 1 edges; each starts from its first row.
    """
    left = linked.any(axis=1)
    children, parents = [], []
    while left.any():
        front = np.flatnonzero(left)[:1]
        left[front] = False
        while len(front):
            reached = linked[front]
            new = np.flatnonzero(reached.any(axis=0) & left)
            left[new] = False
            children.append(new)
            parents.append(front[reached[:, new].argmax(axis=0)])
            front = new
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *children]), np.concatenate([none, *parents])
