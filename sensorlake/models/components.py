"""Principal component analysis (PCA) of the sensors, with per-unit anomaly scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.blocks import map_blocks, to_matrix
from sensorlake.operators.covariance import Covariation
from sensorlake.operators.scaling import ScalingParams
from sensorlake.sources.tables import local_table

N_COMPONENTS = 10
# Components with variance at or below this threshold are numerical noise.
MIN_EIGENVALUE = 1e-9


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components of the standardized sensors, one per row of ``loadings``."""

    scaling: ScalingParams
    eigenvalues: np.ndarray
    loadings: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, packed: DataFrame, n_sensors: int, k: int = N_COMPONENTS
    ) -> PrincipalComponents:
        covariation = Covariation.measure(packed, n_sensors)
        matrix = covariation.standardized()
        eigenvalues, eigenvectors = np.linalg.eigh(matrix)
        top_idxs = np.flatnonzero(eigenvalues > MIN_EIGENVALUE)[::-1][:k]
        loadings = eigenvectors.T[top_idxs]
        # An eigenvector's sign is arbitrary. Normalize it to keep runs comparable.
        for loading in loadings:
            loading *= np.sign(loading[np.abs(loading).argmax()])
        return cls(
            covariation.scaling,
            eigenvalues[top_idxs],
            loadings,
            float(np.trace(matrix)),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (rank, eigenvalue, eigenvalue / self.total_variance, loading)
            for rank, (eigenvalue, loading) in enumerate(
                zip(self.eigenvalues, self.loadings), 1
            )
        ]
        schema = "component int, eigenvalue double, variance_share double, loadings array<double>"
        return local_table(spark, rows, schema)


def anomaly_scores(packed: DataFrame, components: PrincipalComponents) -> DataFrame:
    """Return ``unit_id, t_squared, residual`` for each unit.

    Hotelling's ``t_squared`` is large for outliers along the principal components. ``residual``,
    the squared reconstruction error, is large for units that break the usual sensor correlations.
    """
    scaling = components.scaling
    loadings = components.loadings
    eigenvalues = components.eigenvalues

    def score_block(block: pa.RecordBatch) -> dict:
        z_scores = scaling.standardize(to_matrix(block))
        projections = z_scores @ loadings.T
        return {
            "unit_id": block["unit_id"],
            "t_squared": (projections**2 / eigenvalues).sum(axis=1),
            "residual": ((z_scores - projections @ loadings) ** 2).sum(axis=1),
        }

    schema = "unit_id bigint, t_squared double, residual double"
    return map_blocks(packed, score_block, schema)
