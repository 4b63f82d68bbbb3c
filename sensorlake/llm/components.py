"""Connected components, each labelled with its minimum node id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from sensorlake.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node in ``edges`` except the minimum of each component.

    ``edges`` must have the same two columns, with ``root < node``. Alternates the large-star and
    small-star steps of Kiveris et al. (2014) until the graph is a star forest. This converges in
    few iterations even for long chains, and never collects a node's neighbours in a single task.
    """
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def merge_local_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a zero-indexed union-find array and return each node's component minimum."""
    while len(unmerged_edges := np.flatnonzero(parents[left] != parents[right])):
        left = parents[left[unmerged_edges]]
        right = parents[right[unmerged_edges]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to the minimum root of its current root, if there is one."""
    # Checkpointing forces a new shuffle of this side, so Spark can split a skewed join on root.
    min_roots = checkpoint(_min_roots(edges).withColumnRenamed("node", "root"))
    joined = edges.join(min_roots, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other roots to the node's minimum root."""
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    with_min_root = edges.join(_min_roots(edges), "node")
    return with_min_root.select(
        child.alias("node"), col("lowest").alias("root")
    ).distinct()


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    role_counts = endpoints.groupBy("end").agg(
        (F.sum(1 - col("is_root")) + F.max("is_root")).alias("n")
    )
    return role_counts.where(col("n") > 1).count() == 0
