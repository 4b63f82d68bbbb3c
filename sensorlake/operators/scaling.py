"""Centering and scaling parameters for non-constant sensors."""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, transform

from sensorlake.functions.literals import array_literal
from sensorlake.functions.readings import nan_to_null
from sensorlake.operators.layout import SensorMatrix
from sensorlake.operators.moments import (
    sample_std,
    compute_sensor_moments,
    is_non_constant,
)
from sensorlake.sources.tables import local_table


@dataclass(frozen=True)
class ScalingParams:
    """Parallel arrays with one entry per non-constant sensor, ordered by sensor index."""

    sensor_idxs: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(cls, matrix: SensorMatrix) -> ScalingParams:
        """Compute each sensor's mean and standard deviation from its non-missing readings."""
        return cls.from_table(
            compute_scaling_stats(compute_sensor_moments(matrix.cells())).toArrow()
        )

    @classmethod
    def from_table(cls, table: pa.Table, spread_col: str = "std") -> ScalingParams:
        """Build from one group's ``compute_scaling_stats`` rows. ``spread_col`` is std or range."""
        table = table.sort_by("sensor_idx").select(["sensor_idx", "mean", spread_col])
        return cls(*(column.to_numpy() for column in table.columns))

    def to_frame(self, matrix: SensorMatrix) -> DataFrame:
        """Return a ``sensor, mean, std`` DataFrame, using the sensor names from ``matrix``."""
        rows = zip(matrix.names_at(self.sensor_idxs), self.means, self.spreads)
        return local_table(
            matrix.wide.sparkSession, rows, "sensor string, mean double, std double"
        )

    def __len__(self) -> int:
        return len(self.sensor_idxs)

    def only(self, sensor_idxs: np.ndarray) -> ScalingParams:
        mask = np.isin(self.sensor_idxs, sensor_idxs)
        return ScalingParams(*(array[mask] for array in astuple(self)))

    def within(self, sensor_idxs: np.ndarray) -> ScalingParams:
        """Reindex for a matrix containing only ``sensor_idxs``, which must be sorted ascending."""
        return replace(self, sensor_idxs=np.searchsorted(sensor_idxs, self.sensor_idxs))

    def scores(self, readings: Column) -> Column:
        """Standardize an array containing exactly these sensors. Missing readings become 0."""
        means = array_literal(self.means, "double")
        spreads = array_literal(self.spreads, "double")

        def standardize_value(value: Column, idx: Column) -> Column:
            return coalesce((nan_to_null(value) - means[idx]) / spreads[idx], lit(0.0))

        return transform(readings, standardize_value)

    def standardize(self, readings: np.ndarray) -> np.ndarray:
        """Select and standardize these sensors from a batch of full-width rows within a task."""
        scores = np.take(readings, self.sensor_idxs, axis=1)
        scores -= self.means
        scores /= self.spreads
        scores[np.isnan(scores)] = 0.0
        return scores


def compute_scaling_stats(moments: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``mean``, ``std`` and ``range`` of each non-constant sensor from its moments."""
    value_range = (col("high") - col("low")).alias("range")
    return moments.where(is_non_constant() & (col("scatter") > 0)).select(
        *keys, "sensor_idx", "mean", sample_std().alias("std"), value_range
    )
