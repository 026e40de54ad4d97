"""Traversal of linked lists of any length in a logarithmic number of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftworks.operators.frames import materialize_counted, union_all
from siftworks.session import map_concurrently, materialize


def find_reachable_nodes(heads: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` in the chains starting at ``heads``, using pointer doubling.

    ``edges`` must be acyclic with at most one ``successor`` per ``node``, and no two heads may share a
    chain. Each iteration doubles the jump distance, and with it the number of nodes reached.
    """
    visited = [materialize(heads.select("node"))]
    jumps = materialize(edges.select("node", "successor"))
    while True:
        new_nodes = jumps.join(union_all(visited), "node", "left_semi").select(
            F.col("successor").alias("node")
        )
        next_hops = jumps.select(
            F.col("node").alias("successor"), F.col("successor").alias("beyond")
        )
        doubled = jumps.join(next_hops, "successor").select(
            "node", F.col("beyond").alias("successor")
        )
        (new_nodes, node_metrics), (jumps, jump_metrics) = map_concurrently(
            heads.sparkSession, materialize_counted, (new_nodes, doubled)
        )
        visited.append(new_nodes)
        if not node_metrics["rows"] or not jump_metrics["rows"]:
            return union_all(visited)
