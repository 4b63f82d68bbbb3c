"""Correlation-based detection of redundant sensors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from sensorlake.operators.covariance import Covariation
from sensorlake.operators.layout import SensorMatrix
from sensorlake.sources.tables import local_table

STRONG_CORRELATION = 0.9


def compute_sensor_correlations(units_df: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the non-constant sensors' names and correlation matrix, using mean imputation."""
    matrix = SensorMatrix.of(units_df)
    covariation = Covariation.measure(matrix.packed(), matrix.width)
    return matrix.names_at(covariation.scaling.sensor_idxs), covariation.correlations()


def find_correlated_pairs(
    units_df: DataFrame, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Return the sensor pairs whose absolute correlation is at least ``threshold``."""
    names, correlations = compute_sensor_correlations(units_df)
    correlated_pairs = np.argwhere(np.triu(np.abs(correlations) >= threshold, 1))
    rows = [(names[a], names[b], correlations[a, b]) for a, b in correlated_pairs]
    schema = "sensor_a string, sensor_b string, correlation double"
    return local_table(units_df.sparkSession, rows, schema)


def find_redundancy_clusters(
    units_df: DataFrame, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Cluster sensors into the connected components of the thresholded correlation graph.

    The lowest-indexed sensor in each cluster is its representative.
    """
    names, correlations = compute_sensor_correlations(units_df)
    roots = _find_connected_components(np.abs(correlations) >= threshold)
    cluster_sizes = np.bincount(roots)
    rows = [
        (name, names[root], cluster_sizes[root]) for name, root in zip(names, roots)
    ]
    schema = "sensor string, representative string, cluster_size int"
    return local_table(units_df.sparkSession, rows, schema)


def _find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    roots = np.arange(len(adjacency))
    for neighbour_mask in adjacency:
        neighbour_roots = np.unique(roots[neighbour_mask])
        if len(neighbour_roots) > 1:
            roots[np.isin(roots, neighbour_roots)] = neighbour_roots[0]
    return roots
