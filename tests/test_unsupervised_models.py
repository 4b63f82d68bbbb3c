"""Test PCA, anomaly scores, regime clustering and model-based imputation against references."""

import numpy as np
import pytest

from sensorlake.models import regimes
from sensorlake.sources.tables import read_table
from tests import small_tables
from tests.brute_force import Units
from tests.compare import assert_rows


def standardized_units(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the standardized readings and their covariance matrix."""
    points = Units.load(data_dir).varying().standardized()
    return points, points.T @ points / max(len(points) - 1, 1)


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(eigenvalues > 1e-9)[::-1][:10]
    return eigenvalues[top_indices], eigenvectors[:, top_indices]


def assert_regimes_converged(assignments, data_dir: str) -> None:
    points, _ = standardized_units(data_dir)
    assignments = assignments.orderBy("unit_id").toPandas()
    n_clusters = min(len({point.tobytes() for point in points}), 4)

    assert list(assignments.unit_id) == list(Units.load(data_dir).ids)
    assert list(assignments.regime.unique()) == list(range(n_clusters))
    if n_clusters:
        centroids = np.array(
            [
                points[assignments.regime == regime].mean(axis=0)
                for regime in range(n_clusters)
            ]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert np.allclose(
            assignments.distance,
            distances[assignments.index, assignments.regime],
            atol=1e-7,
        )
        assert (distances.min(axis=1) < assignments.distance - 1e-7).mean() <= 0.01


def test_clustering_recovers_true_regimes_regardless_of_partitioning(spark, tmp_path):
    rng = np.random.default_rng(6)
    true_regimes = np.concatenate(
        [np.arange(4), rng.choice(4, 396, p=[0.55, 0.25, 0.15, 0.05])]
    )
    readings = 6 * rng.normal(size=(4, 12))[true_regimes] + rng.normal(size=(400, 12))
    input_dir = small_tables.write_units(tmp_path, readings, rng.choice([-1, 1], 400))
    units_df = read_table(spark, input_dir, "tested_units").repartition(13)

    assignments_df = regimes.regime_clusters(units_df).select("unit_id", "regime")
    assert_rows(assignments_df, enumerate(true_regimes.tolist()))


def holdout_mask(row_ids: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return ((row_ids[:, None] + np.arange(matrix.shape[1])) % 20 == 0) & ~np.isnan(
        matrix
    )
