"""Connected components of a graph too large for one machine.

Edges are rewired in alternating rounds until every node hangs on the smallest
node it can reach.  A round costs two aggregations and two joins over the
edges, and the number of rounds grows with the logarithm of the graph.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.storage import materialize


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the same nodes as a-b, one for each node but the smallest of its component."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(nodes))
    while True:
        least = np.minimum(low[a], low[b])
        if np.array_equal(low[a], least) and np.array_equal(low[b], least):
            break
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
    hung = np.flatnonzero(low != np.arange(len(nodes)))
    return nodes[hung], nodes[low[hung]]


def _rewired(edges: DataFrame) -> DataFrame:
    """One round over edges (node, low) with low < node."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    # Every larger neighbour of a node moves to the smallest node around it.
    large = both.join(least, "node").where(F.col("low") > F.col("node"))
    large = large.select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
    # Every smaller neighbour moves to the smallest of them.
    least = large.groupBy("node").agg(F.min("low").alias("least"))
    small = large.join(least, "node")
    moved = small.where(F.col("low") > F.col("least")).select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: (node, low), without nodes that are themselves the smallest.

    ``edges`` has the columns node and low, in which low is the smaller end.
    """
    edges, before = materialize(edges.distinct(), "edges"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == before or not now[0]:
            return edges
        edges, before = materialize(_rewired(edges), "edges"), now
