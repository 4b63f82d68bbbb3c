"""Impute missing readings from the unit's other sensors, which median imputation ignores.

Every sensor is regressed on all the others. One matrix inverse solves all those ridge regressions
at once, so training needs only the sensors' Gram matrix. Each sensor's penalty is chosen by
cross-validation, falling back to the median if no regression outperforms it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, pmod, xxhash64

from sensorlake.concurrency import run_concurrently
from sensorlake.operators.blocks import (
    compute_gram_matrices,
    map_blocks,
    reduce_blocks,
    to_matrix,
    to_vector,
)
from sensorlake.operators.cleaning import MAX_MISSING_RATIO
from sensorlake.operators.layout import explode_non_missing_cells
from sensorlake.operators.moments import compute_sensor_moments
from sensorlake.operators.quantiles import compute_exact_quantiles
from sensorlake.operators.scaling import compute_scaling_stats
from sensorlake.profiling.distributions import QUARTILES
from sensorlake.profiling.missing import count_missing_by_sensor

# One cell in this many is masked for model evaluation.
MASK_INTERVAL = 20
PENALTIES = (0.05, 1.0, 6.0)
TUNING_FOLDS = 4
# Features are clipped at this many IQRs from the median so that outliers don't propagate.
SCORE_LIMIT = 2.25


@dataclass(frozen=True)
class _RobustScaler:
    """Scales each retained sensor by its median and interquartile range (IQR)."""

    hide: bool
    sensor_idxs: np.ndarray
    medians: np.ndarray
    ranges: np.ndarray

    @classmethod
    def fit(
        cls, sensors: DataFrame, mask_cells: bool, max_missing_ratio: float
    ) -> _RobustScaler:
        masked = lit(mask_cells) & _is_masked(col("row_id"), col("sensor_idx"))
        observed = explode_non_missing_cells(sensors, "row_id").where(~masked)
        null_stats, quartiles = run_concurrently(
            sensors.sparkSession,
            lambda: count_missing_by_sensor(sensors).toArrow().to_pandas(),
            lambda: compute_exact_quantiles(observed, ["sensor_idx"], QUARTILES)
            .toArrow()
            .to_pandas(),
        )
        idxs = np.sort(null_stats.sensor_idx[null_stats.null_ratio < max_missing_ratio])
        stats = quartiles.set_index("sensor_idx").reindex(idxs, fill_value=0.0)
        return cls(
            mask_cells,
            idxs,
            stats["median"].to_numpy(),
            (stats.p75 - stats.p25).to_numpy(),
        )

    def actuals(self, block: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(block, least_width=self.sensor_idxs.max(initial=0) + 1)
        return matrix.take(self.sensor_idxs, axis=1)

    def scores(self, block: pa.RecordBatch) -> np.ndarray:
        """Return ``(reading - median) / IQR``: NaN if missing or masked, else 0 if the IQR is 0."""
        masked = self.hide & _is_masked(
            to_vector(block, "row_id")[:, None], self.sensor_idxs
        )
        readings = np.where(masked, np.nan, self.actuals(block))
        return (readings - self.medians) / np.where(
            self.ranges > 0, self.ranges, np.inf
        )


def impute_missing_values(
    sensors: DataFrame,
    mask_cells: bool = False,
    max_missing_ratio: float = MAX_MISSING_RATIO,
) -> DataFrame:
    """Return ``row_id, sensor_idx, actual, estimate, median`` for each missing or masked cell.

    Only sensors retained by cleaning are used. With ``mask_cells``, some observed cells are held
    out for evaluation; ``actual`` is their true value, and is null for cells that were missing.
    """
    units = sensors.select("row_id", "readings")
    scaler = _RobustScaler.fit(units, mask_cells, max_missing_ratio)
    means, coefs = _train(units, scaler)

    def impute_block(block: pa.RecordBatch) -> dict:
        scores = scaler.scores(block)
        rows, columns = np.nonzero(np.isnan(scores))
        estimates = scaler.medians + scaler.ranges * (
            _prepare_features(scores, means) @ coefs
        )
        return {
            "row_id": to_vector(block, "row_id")[rows],
            "sensor_idx": scaler.sensor_idxs[columns],
            "actual": pa.array(scaler.actuals(block)[rows, columns], from_pandas=True),
            "estimate": estimates[rows, columns],
            "median": scaler.medians[columns],
        }

    schema = (
        "row_id bigint, sensor_idx int, actual double, estimate double, median double"
    )
    return map_blocks(units, impute_block, schema)


def error_report(estimates: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the MAE of model and median imputation on masked cells, in standard deviations."""
    scaling_stats = broadcast(
        compute_scaling_stats(
            compute_sensor_moments(explode_non_missing_cells(sensors))
        )
    )

    def normalized_mae(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col) - col("actual")) / col("std"))

    return estimates.join(scaling_stats, "sensor_idx").agg(
        count("actual").alias("n_hidden"),
        normalized_mae("estimate").alias("model_error"),
        normalized_mae("median").alias("median_error"),
    )


def _is_masked(
    row_id: Column | np.ndarray, sensor_idx: Column | np.ndarray
) -> Column | np.ndarray:
    return (row_id % MASK_INTERVAL + sensor_idx) % MASK_INTERVAL == 0


def _prepare_features(
    scores: np.ndarray, means: np.ndarray | float = 0.0
) -> np.ndarray:
    """Clip the scores, subtract ``means`` and fill missing values with 0."""
    return np.where(
        np.isnan(scores), 0.0, np.clip(scores, -SCORE_LIMIT, SCORE_LIMIT) - means
    )


def _train(units: DataFrame, scaler: _RobustScaler) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature means and a coefficient matrix whose column j predicts sensor j."""
    n_sensors = len(scaler.sensor_idxs)
    units = units.withColumn("part", pmod(xxhash64("row_id"), lit(TUNING_FOLDS)))

    def split_folds(block: pa.RecordBatch) -> Iterator[np.ndarray]:
        design = np.column_stack(
            [np.ones(len(block)), _prepare_features(scaler.scores(block))]
        )
        return (
            design[to_vector(block, "part") == fold] for fold in range(TUNING_FOLDS)
        )

    grams = compute_gram_matrices(units, split_folds, [n_sensors + 1] * TUNING_FOLDS)
    total = np.sum(grams, axis=0)
    fold_models = units.sparkSession.sparkContext.broadcast(
        [_fit_candidates(total - gram) for gram in grams]
    )

    def compute_cv_errors(block: pa.RecordBatch) -> np.ndarray:
        scores = scaler.scores(block)
        folds = to_vector(block, "part")
        errors = np.zeros((len(PENALTIES) + 1, n_sensors))
        for fold, (means, candidates) in enumerate(fold_models.value):
            held_out = scores[folds == fold]
            residuals = held_out - _prepare_features(held_out, means) @ candidates
            errors += np.abs(residuals).sum(axis=1, where=~np.isnan(held_out))
        return errors

    best = reduce_blocks(
        units, compute_cv_errors, [len(PENALTIES) + 1, n_sensors]
    ).argmin(axis=0)
    fold_models.destroy()
    means, candidates = _fit_candidates(total)
    return means, np.choose(best, candidates)


def _fit_candidates(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature means and candidate coefficients: all zeros, then one set per penalty.

    ``gram`` is the Gram matrix of a column of ones followed by the features.
    """
    n_units = gram[0, 0]
    means = gram[0, 1:] / max(n_units, 1)
    covariances = (gram[1:, 1:] - n_units * np.outer(means, means)) / max(
        n_units - 1, 1
    )
    identity = np.eye(len(means))
    precisions = (
        np.linalg.inv(covariances + penalty * identity) for penalty in PENALTIES
    )
    coefs = (identity - precision / np.diag(precision) for precision in precisions)
    return means, np.stack([np.zeros_like(identity), *coefs])
