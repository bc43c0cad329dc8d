"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.config import cut_lineage


def spanning_edges(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a spanning forest of the graph with boolean adjacency matrix ``near``."""
    unseen = np.ones(len(near), bool)
    left, right = [], []
    for root in range(len(near)):
        if not unseen[root]:
            continue
        unseen[root] = False
        waiting = [root]
        while waiting:
            at = waiting.pop()
            new = np.flatnonzero(near[at] & unseen)
            if len(new):
                unseen[new] = False
                left.append(np.full(len(new), at))
                right.append(new)
                waiting.extend(new.tolist())
    if not left:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Each ``node`` with ``low``, the smallest of itself and its neighbours ``to``."""
    lowest = edges.groupBy("node").agg(F.min("to").alias("low"))
    # Written out, so that the join below reads both sides directly and Spark
    # can split the rows of a node that most edges share.
    return cut_lineage(lowest.select("node", F.least("node", "low").alias("low")), "components")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an edge table.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours to its smallest one, then its smaller neighbours and itself to
    the smallest. Both keep components intact, and the number of rounds grows
    with the logarithm of the graph. Edges of a node to itself, nulls and
    repeated edges are allowed; a node that occurs in no edge is not returned.
    """
    named = edges.select(F.col(a).alias("node"), F.col(b).alias("to")).dropna()
    loops = named.where("node = to").select("node").distinct()
    edges = cut_lineage(
        named.where("node != to")
        .select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to"))
        .distinct(),
        "components",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        pulled = (
            both.join(_lowest_neighbour(both), "node").where("to > node")
            .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        )
        pulled = cut_lineage(pulled, "components")
        lowest = _lowest_neighbour(pulled)
        edges = cut_lineage(
            pulled.join(lowest, "node").where("to != low")
            .select(F.col("to").alias("node"), F.col("low").alias("to"))
            .union(lowest.select("node", F.col("low").alias("to")))
            .distinct(),
            "components",
        )
    stars = edges.select("node", F.col("to").alias("component"))
    roots = edges.select(F.col("to").alias("node")).union(loops).distinct()
    return stars.union(
        roots.join(stars, "node", "left_anti").select("node", F.col("node").alias("component"))
    )
