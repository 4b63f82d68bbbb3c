"""Sensor limit violations per unit and failure rates by sensor decile."""

from __future__ import annotations

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, when

from sensorlake.functions.labels import has_result, is_fail, percentage
from sensorlake.operators.blocks import map_blocks, to_list_array, to_matrix
from sensorlake.operators.layout import SensorMatrix
from sensorlake.operators.quantiles import get_values_at_ranks
from sensorlake.operators.scaling import ScalingParams
from sensorlake.operators.tallies import compute_value_counts, explode_value_counts
from sensorlake.scratch import checkpoint

LIMIT_SIGMAS = 3.0


def limit_violations(units: DataFrame, sigmas: float = LIMIT_SIGMAS) -> DataFrame:
    """Return the sensors whose absolute z-score exceeds ``sigmas`` for each unit."""
    matrix = SensorMatrix.of(units)
    scaling = ScalingParams.fit(matrix)
    non_constant_matrix = matrix.only(scaling.sensor_idxs)
    sensor_names = pa.array(non_constant_matrix.sensors, pa.string())

    def find_violations(block: pa.RecordBatch) -> dict:
        abs_z_scores = np.abs(to_matrix(block) - scaling.means) / scaling.spreads
        is_violation = abs_z_scores > sigmas
        n_violations = is_violation.sum(axis=1, dtype=np.int32)
        return {
            "unit_id": block["unit_id"],
            "sensors_beyond": to_list_array(
                sensor_names.take(is_violation.nonzero()[1]), n_violations
            ),
            "n_beyond": n_violations,
            "max_score": pa.array(
                np.fmax.reduce(abs_z_scores, axis=1, initial=np.nan), from_pandas=True
            ),
        }

    schema = (
        "unit_id bigint, sensors_beyond array<string>, n_beyond int, max_score double"
    )
    return map_blocks(non_constant_matrix.packed("unit_id"), find_violations, schema)


def fail_rate_by_decile(units: DataFrame) -> DataFrame:
    """Compute the failure rate per sensor and decile. Tied values fall in the same decile.

    A value has at least d tenths of the values strictly below it if and only if it exceeds the
    largest value in those d tenths. Nine cut points per sensor thus avoid ranking every reading.
    """
    matrix = SensorMatrix.of(units).where(has_result())
    value_counts = explode_value_counts(
        checkpoint(compute_value_counts(matrix.bands("label"), "label")), "label"
    )
    cut_ranks = {
        f"cut_{decile}": ceil(col("n") * decile / 10) - 1 for decile in range(1, 10)
    }
    sensor_cut_points = broadcast(
        get_values_at_ranks(value_counts, ["sensor_idx"], cut_ranks)
    )
    above_cut_flags = (
        (col("value") > col(cut_col)).cast("int") for cut_col in cut_ranks
    )
    return (
        value_counts.join(sensor_cut_points, "sensor_idx")
        .groupBy("sensor_idx", reduce(operator.add, above_cut_flags, 1).alias("decile"))
        .agg(
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
            F.sum("weight").alias("n_units"),
            F.sum(when(is_fail(), col("weight")).otherwise(0)).alias("n_fail"),
        )
        .select(matrix.name(), "*", percentage("n_fail", "n_units").alias("fail_pct"))
        .drop("sensor_idx")
    )
