"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftworks.operators.frames import ObservedMetrics
from siftworks.operators.lookups import Lookup
from siftworks.sources.output import Output


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges`` (node, other) to its root, the smallest node in its component; roots have no row.

    In each iteration, a node takes its smallest neighbour as its parent. The edge to the parent is redirected to
    the grandparent, and every other edge to the parents of its endpoints, until every component is a star
    (Liu and Tarjan, 2019). The edge count never grows and path lengths halve, so few iterations are needed. No task
    collects a node's adjacency list. Each iteration is checkpointed to shared storage to survive executor loss.
    """
    checkpoints = Output(edges.sparkSession, label="components")
    edges = _deduplicate_edges(edges, F.col("node"), F.col("other"), F.lit(True))
    for iteration in count():
        observed = ObservedMetrics(edges, moved=F.count_if("moved"))
        edges = checkpoints.parquet(observed.frame.drop("moved"), f"pass-{iteration}")
        if not observed.result()["moved"]:
            return edges.withColumnRenamed("other", "root")
        parents = Lookup.of(edges.groupBy("node").agg(F.min("other").alias("parent")))
        with_parents = parents.renamed("other", "others_parent").join(
            parents.join(edges, "node"), "other", "left"
        )
        is_parent_edge = F.col("other") == F.col("parent")
        edges = _deduplicate_edges(
            with_parents,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("others_parent", "other"),
            ~is_parent_edge | F.col("others_parent").isNotNull(),
        )


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        edges = roots[edges]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _deduplicate_edges(
    edges: DataFrame, src: Column, dst: Column, is_changed: Column
) -> DataFrame:
    """Orient edges from the larger to the smaller endpoint, dropping duplicates and self-loops."""
    endpoints = (F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other"))
    return (
        edges.filter(src != dst)
        .groupBy(*endpoints)
        .agg(F.bool_or(is_changed).alias("moved"))
    )
