"""Operating regimes: k-means clusters of the standardized units.

With heavy-tailed sensors, standard seeding picks outliers that end up as singleton clusters.
Centroids are therefore initialized in the principal subspace, where cluster means lie. Several
initializations share each pass over the data, and none depends on the storage layout.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_if, desc

from sensorlake.functions.labels import result_counts, yield_rate
from sensorlake.functions.literals import array_literal
from sensorlake.models.components import PrincipalComponents
from sensorlake.operators.blocks import map_blocks, reduce_blocks, to_matrix
from sensorlake.operators.layout import SensorMatrix, repartition_if_small
from sensorlake.operators.scaling import ScalingParams
from sensorlake.scratch import cached, checkpoint

N_REGIMES = 4
N_STARTS = 16
# Convergence threshold: the maximum fraction of units that are closer to another cluster's mean.
MISASSIGNED_FRACTION = 0.009
# Approximate upper bound on the cached data that one task reads per pass.
PARTITION_BYTES = 128 << 20

# A unit this close to its cluster's mean can't be used to reseed an empty cluster.
_ZERO_DISTANCE_TOLERANCE = 1e-9
# Squared distances tied to within this fraction of a point's squared norm are recomputed directly.
_TIE_TOLERANCE = 1e-12
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class _Clustering:
    """Units are assigned to the nearest of ``centres``. The mean of an empty cluster is NaN."""

    centres: np.ndarray
    means: np.ndarray


def regime_clusters(units: DataFrame, k: int = N_REGIMES) -> DataFrame:
    """Return ``unit_id, regime, distance, label``, numbering regimes by their lowest unit id."""
    matrix = SensorMatrix.of(units)
    with cached(_partition_by_size(matrix)) as packed:
        return _cluster(packed, PrincipalComponents.fit(packed, matrix.width, k - 1), k)


def regime_yields(assignments: DataFrame) -> DataFrame:
    """Return the unit counts and yield of each regime."""
    return (
        assignments.groupBy("regime")
        .agg(*result_counts(), yield_rate())
        .orderBy("regime")
    )


def _partition_by_size(matrix: SensorMatrix) -> DataFrame:
    """Repartition the packed units by in-memory size, which is many times their on-disk size."""
    packed = matrix.packed("unit_id", "label")
    cores = packed.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        8 * matrix.width * matrix.wide.count() / PARTITION_BYTES / cores
    )
    return (
        packed.repartition(tasks_per_core * cores, "unit_id")
        if tasks_per_core > 1
        else repartition_if_small(packed)
    )


def _cluster(packed: DataFrame, components: PrincipalComponents, k: int) -> DataFrame:
    """Run k-means until few units are misassigned and no empty cluster can be reseeded."""
    scaling = components.scaling
    weights = np.random.default_rng(0).normal(
        size=(N_STARTS, k, len(components.eigenvalues))
    )
    weights -= weights.mean(axis=1, keepdims=True)
    initial_centroids = weights * np.sqrt(components.eigenvalues) @ components.loadings

    for _ in range(3 * k):
        clustering = _run_kmeans(packed, scaling, initial_centroids)
        assignments = checkpoint(_assign_clusters(packed, scaling, clustering))
        cluster_stats = (
            assignments.groupBy("cluster")
            .agg(F.min("unit_id"), count("*"), count_if("misplaced"))
            .toDF("cluster", "first_unit_id", "n_units", "n_misplaced")
            .toPandas()
        )
        initial_centroids = clustering.means[None].copy()
        empty_clusters = sorted(set(range(k)) - set(cluster_stats.cluster))
        new_centroid = (
            _find_furthest_unit(packed, scaling, assignments)
            if empty_clusters
            else None
        )
        if new_centroid is not None:
            initial_centroids[0, empty_clusters[0]] = new_centroid
        elif (
            cluster_stats.n_misplaced.sum()
            <= MISASSIGNED_FRACTION * cluster_stats.n_units.sum()
        ):
            break
    else:
        raise RuntimeError("The search for regimes makes no progress.")

    sorted_clusters = cluster_stats.sort_values("first_unit_id").cluster
    regime = (
        array_position(array_literal(sorted_clusters, "bigint"), col("cluster")) - 1
    )
    return assignments.select(
        "unit_id", regime.cast("int").alias("regime"), "distance", "label"
    )


def _run_kmeans(
    packed: DataFrame, scaling: ScalingParams, centroids: np.ndarray
) -> _Clustering:
    """Run Lloyd's algorithm for all initializations at once until the best one converges.

    ``centroids`` has shape ``(n_starts, k, n_sensors)``.
    """
    sizes, means, _ = _lloyd_iteration(packed, scaling, centroids, centroids)
    for _ in range(_MAX_ITERATIONS):
        next_sizes, next_means, n_reassigned = _lloyd_iteration(
            packed, scaling, centroids, means
        )
        # Maximizing the between-cluster sum of squares minimizes the within-cluster sum of squares.
        best = np.nansum(sizes[..., None] * means**2, axis=(1, 2)).argmax()
        if n_reassigned[best] <= MISASSIGNED_FRACTION * sizes[best].sum():
            return _Clustering(means[best], next_means[best])
        centroids = means
        sizes = next_sizes
        means = next_means
    raise RuntimeError(f"The regimes did not settle in {_MAX_ITERATIONS} passes.")


def _lloyd_iteration(
    packed: DataFrame,
    scaling: ScalingParams,
    prev_centroids: np.ndarray,
    centroids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return cluster sizes, cluster means and the number of reassigned units per initialization."""
    n_starts, k, n_sensors = centroids.shape

    def aggregate_block(block: pa.RecordBatch) -> np.ndarray:
        points = scaling.standardize(to_matrix(block))
        current = _nearest(points, centroids)
        previous = _nearest(points, prev_centroids)
        is_member = current[:, None, :] == np.arange(k)[:, None]
        sums = is_member.reshape(n_starts * k, -1).astype(float) @ points
        n_reassigned = (is_member & (current != previous)[:, None, :]).sum(axis=2)
        return np.dstack(
            [is_member.sum(axis=2), n_reassigned, sums.reshape(centroids.shape)]
        )

    total = reduce_blocks(packed, aggregate_block, [n_starts, k, n_sensors + 2])
    sizes = total[..., 0]
    means = total[..., 2:] / np.where(sizes > 0, sizes, np.nan)[..., None]
    return sizes, means, total[..., 1].sum(axis=1)


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest non-NaN centroid for each initialization and point."""
    n_starts, k, n_sensors = centroids.shape
    flat_centroids = centroids.reshape(n_starts * k, n_sensors)
    costs = (flat_centroids**2).sum(
        axis=1, keepdims=True
    ) - 2 * flat_centroids @ points.T
    costs = np.nan_to_num(costs, nan=np.inf).reshape(n_starts, k, -1)
    # The dot product loses precision for nearly identical centroids, so recompute near ties.
    tie_threshold = costs.min(axis=1, keepdims=True) + _TIE_TOLERANCE * np.vecdot(
        points, points
    )
    for start, n_tied in enumerate((costs <= tie_threshold).sum(axis=1)):
        diffs = points[n_tied > 1] - centroids[start][:, None]
        costs[start][:, n_tied > 1] = np.nan_to_num(np.vecdot(diffs, diffs), nan=np.inf)
    return costs.argmin(axis=1)


def _assign_clusters(
    packed: DataFrame, scaling: ScalingParams, clustering: _Clustering
) -> DataFrame:
    def assign_block(block: pa.RecordBatch) -> dict:
        points = scaling.standardize(to_matrix(block))
        clusters, nearest_means = _nearest(
            points, np.stack([clustering.centres, clustering.means])
        )
        return {
            "unit_id": block["unit_id"],
            "label": block["label"],
            "cluster": clusters,
            "distance": np.linalg.norm(points - clustering.means[clusters], axis=1),
            "misplaced": clusters != nearest_means,
        }

    schema = "unit_id bigint, label bigint, cluster bigint, distance double, misplaced boolean"
    return map_blocks(packed, assign_block, schema)


def _find_furthest_unit(
    packed: DataFrame, scaling: ScalingParams, assignments: DataFrame
) -> np.ndarray | None:
    """Return the standardized unit furthest from its cluster mean; None if all distances are ~0."""
    candidates = assignments.where(col("distance") > _ZERO_DISTANCE_TOLERANCE)
    furthest = candidates.orderBy(desc("distance"), "unit_id").first()
    if furthest is None:
        return None
    unit = packed.where(col("unit_id") == furthest.unit_id).toArrow()
    return scaling.standardize(to_matrix(unit))[0]
