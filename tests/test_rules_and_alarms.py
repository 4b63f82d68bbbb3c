"""Reference checks: a brute-force decision tree for fail rules, sequential EWMA for drift alarms."""

from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from sensorlake.monitoring import drift
from sensorlake.monitoring import jobs as monitoring
from tests import small_tables
from tests.compare import assert_rows


def impurity(n_fail, n_units):
    return n_fail * (n_units - n_fail) / n_units


def greedy_impurity(readings: np.ndarray, failed: np.ndarray, depth: int) -> float:
    """Return the total leaf impurity of a greedy decision tree grown to ``depth`` levels."""
    n_units, n_fail = len(failed), failed.sum()
    if depth == 0 or n_units < 2:
        return impurity(n_fail, n_units)
    order = readings.argsort(axis=0)
    sorted_readings = np.take_along_axis(readings, order, 0)
    left_fails = failed[order].cumsum(axis=0)[:-1]
    left_sizes = np.arange(1, n_units)[:, None]
    split_impurity = impurity(left_fails, left_sizes) + impurity(
        n_fail - left_fails, n_units - left_sizes
    )
    split_impurity[sorted_readings[1:] == sorted_readings[:-1]] = np.inf
    sensor_idx, split_idx = np.unravel_index(
        split_impurity.T.argmin(), split_impurity.T.shape
    )
    above_threshold = readings[:, sensor_idx] > sorted_readings[split_idx, sensor_idx]
    child_masks = (mask for mask in (above_threshold, ~above_threshold) if mask.any())
    return sum(
        greedy_impurity(readings[mask], failed[mask], depth - 1) for mask in child_masks
    )


def expected_alarms(data_dir: str):
    units = pd.read_parquet(f"{data_dir}/tested_units.parquet").dropna(
        subset="tested_at"
    )
    for tool_id, tool_units in units.sort_values(["tested_at", "unit_id"]).groupby(
        "tool_id"
    ):
        ids_and_times = list(
            zip(
                tool_units.unit_id.tolist(),
                tool_units.tested_at.to_numpy("datetime64[us]").tolist(),
            )
        )
        for sensor, column in tool_units.filter(like="sensor_").items():
            valid_idxs = np.flatnonzero(~np.isnan(column.to_numpy(float)))
            values = column.to_numpy(float)[valid_idxs]
            ewma = 0.0
            chart = []
            if len(set(values)) < 2:
                continue
            for idx, z_score in zip(
                valid_idxs, (values - values.mean()) / values.std(ddof=1)
            ):
                ewma = 0.2 * z_score + 0.8 * ewma
                chart.append((float(ewma), *ids_and_times[idx]))
            for direction, run in groupby(
                chart, lambda point: (point[0] > 1) - (point[0] < -1)
            ):
                ewma_values, ids, times = zip(*run)
                if direction:
                    alarm = (
                        ids[0],
                        times[0],
                        times[-1],
                        len(ids),
                        max(ewma_values, key=abs),
                    )
                    yield int(tool_id), sensor, *alarm


def test_drift_alarms_match_sequential_ewma(spark, data_dir):
    assert_rows(
        monitoring.tool_drift_alarms(spark, data_dir), expected_alarms(data_dir)
    )


def test_ewma_and_alarms_continue_across_chunks_and_sensor_outages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(drift, "STRETCH_UNITS", 7)
    rng = np.random.default_rng(0)
    readings = rng.normal(size=(1500, 3)).cumsum(axis=0) + [0, 1e6, 0]
    readings[rng.random(readings.shape) < [0, 0.3, 0.95]] = np.nan
    readings[400:900, 1] = np.nan
    input_dir = small_tables.write_units(tmp_path, readings, np.full(1500, -1))
    path = f"{input_dir}/tested_units.parquet"
    pd.read_parquet(path).assign(
        tool_id=np.where(np.arange(1500) % 10, 7, 2)
    ).to_parquet(path)

    expected = list(expected_alarms(input_dir))
    assert max(alarm[5] for alarm in expected) > 50
    assert_rows(monitoring.tool_drift_alarms(spark, input_dir), expected)
