"""Exponentially weighted moving average (EWMA) control charts per tool and sensor.

The EWMA depends on all preceding readings, but a high-volume tool must not be processed by a single
task. Each tool's units are therefore split into consecutive chunks. A chunk's contribution to the
EWMA is independent of its initial state, so the contributions determine every chunk's initial EWMA
and the chunks can be processed in parallel. Alarms at chunk boundaries are merged afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
)

from sensorlake.operators.blocks import to_list_array, to_matrix, to_vector
from sensorlake.operators.joins import join_lookup
from sensorlake.operators.layout import SensorMatrix
from sensorlake.operators.moments import compute_sensor_moments
from sensorlake.operators.scaling import compute_scaling_stats
from sensorlake.scratch import checkpoint, spill, temporary_spills

NEW_READING_WEIGHT = 0.2
# With this weight, a stable sensor's EWMA has one third of the standard deviation of its readings.
LEVEL_LIMIT = 1.0
STRETCH_UNITS = 1024

# A reading whose weight has decayed below this cannot affect the EWMA in double precision.
_NEGLIGIBLE_WEIGHT = 1e-24
_CHUNK_SCHEMA = (
    "tool_id bigint, first_time timestamp_ntz, first_id bigint, times array<timestamp_ntz>,"
    " unit_ids array<bigint>, readings binary,"
    " shares array<struct<n bigint, anchor double, rise double>>"
)
_ALARM_SCHEMA = (
    "tool_id bigint, sensor_idx int, place bigint, at_an_end boolean, first_unit_id bigint,"
    " started_at timestamp_ntz, ended_at timestamp_ntz, n_units bigint, peak double"
)
_SERIES_KEYS = ["tool_id", "sensor_idx"]


def drift_alarms(
    units: DataFrame, weight: float = NEW_READING_WEIGHT, limit: float = LEVEL_LIMIT
) -> DataFrame:
    """Return one row per run in which a sensor's absolute EWMA on a tool exceeds ``limit``.

    Readings are standardized per tool and sensor and ordered by ``tested_at, unit_id``. The EWMA
    starts at 0 and uses ``weight`` as its smoothing factor. Missing readings are skipped, and units
    with a null tool or timestamp are excluded.
    """
    has_tool_and_time = col("tool_id").isNotNull() & col("tested_at").isNotNull()
    matrix = SensorMatrix.of(units).where(has_tool_and_time)
    sort_keys = ("tool_id", "tested_at", "unit_id")
    sorted_units = (
        matrix.packed(*sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    scaling_stats = compute_scaling_stats(
        compute_sensor_moments(matrix.cells("tool_id"), "tool_id"), "tool_id"
    )
    with temporary_spills(units.sparkSession):
        chunks = spill(
            sorted_units.mapInArrow(partial(_summarize_chunks, weight), _CHUNK_SCHEMA)
        )
        initialized_chunks = chunks.drop("shares").join(
            _compute_initial_states(chunks, scaling_stats, weight), "first_id"
        )
        chunk_alarms = checkpoint(
            initialized_chunks.mapInArrow(
                partial(_detect_alarms, weight, limit), _ALARM_SCHEMA
            )
        )

    columns = ["first_unit_id", "started_at", "ended_at", "n_units", "peak"]
    interior_alarms = chunk_alarms.where(~col("at_an_end")).select(
        *_SERIES_KEYS, *columns
    )
    alarms = interior_alarms.unionByName(
        _merge_adjacent_alarms(chunk_alarms.where("at_an_end"))
    )
    return alarms.select("tool_id", matrix.name(), *columns)


def _compute_ewma(values: np.ndarray, level: np.ndarray, weight: float) -> np.ndarray:
    """Return the units-by-sensors EWMA, starting from ``level`` and carried forward over NaNs."""
    ewma = np.empty_like(values)
    for unit_idx, row in enumerate(values):
        level = ewma[unit_idx] = np.where(
            np.isnan(row), level, weight * row + (1 - weight) * level
        )
    return ewma


def _summarize_chunks(
    weight: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split batches into single-tool chunks and yield one row per chunk.

    ``shares`` holds each sensor's EWMA contribution: its reading count (``n``), its minimum
    (``anchor``) and the final EWMA of its readings relative to that minimum (``rise``).
    """

    def to_single_list(values: pa.Array) -> pa.ListArray:
        return to_list_array(values, np.array([len(values)]))

    for batch in batches:
        tool_ids = to_vector(batch, "tool_id")
        boundaries = {*range(0, len(batch), STRETCH_UNITS), len(batch)}
        for start, stop in pairwise(
            sorted(boundaries | {*np.flatnonzero(tool_ids[1:] != tool_ids[:-1]) + 1})
        ):
            chunk = batch[start:stop]
            readings = to_matrix(chunk)
            baselines = np.fmin.reduce(readings)
            relative_ewma = _compute_ewma(
                readings - baselines, np.zeros(len(baselines)), weight
            )[-1]
            contributions = {
                "n": (~np.isnan(readings)).sum(axis=0),
                "anchor": baselines,
                "rise": relative_ewma,
            }
            yield pa.record_batch(
                {
                    "tool_id": chunk["tool_id"][:1],
                    "first_time": chunk["tested_at"][:1],
                    "first_id": chunk["unit_id"][:1],
                    "times": to_single_list(chunk["tested_at"]),
                    "unit_ids": to_single_list(chunk["unit_id"]),
                    "readings": [readings.tobytes()],
                    "shares": to_single_list(
                        pa.record_batch(contributions).to_struct_array()
                    ),
                }
            )


def _compute_initial_states(
    chunks: DataFrame, scaling_stats: DataFrame, weight: float
) -> DataFrame:
    """Return scaling stats, reading offset and initial EWMA per chunk and non-constant sensor."""
    contributions = chunks.select(
        "tool_id",
        "first_time",
        "first_id",
        posexplode("shares").alias("sensor_idx", "share"),
    )
    n = col("share.n")
    offset = col("place")
    decay = lit(1 - weight)
    baseline_term = (col("share.anchor") - col("mean")) * (1 - decay**n)
    contribution = ((col("share.rise") + baseline_term) / col("std")).alias("added")
    series_window = Window.partitionBy(_SERIES_KEYS)
    lookback = STRETCH_UNITS + math.ceil(math.log(_NEGLIGIBLE_WEIGHT, 1 - weight))
    prior_contributions = collect_list(struct(contribution, (offset + n).alias("end")))
    initial_ewma = aggregate(
        "earlier", lit(0.0), lambda acc, x: acc + x.added * decay ** (offset - x.end)
    )
    return (
        join_lookup(contributions.where(n > 0), scaling_stats, _SERIES_KEYS)
        .withColumn(
            "place", F.sum(n).over(series_window.orderBy("first_time", "first_id")) - n
        )
        .withColumn(
            "earlier",
            prior_contributions.over(
                series_window.orderBy("place").rangeBetween(-lookback, -1)
            ),
        )
        .withColumn("level", initial_ewma)
        .groupBy("first_id")
        .agg(collect_list(struct("sensor_idx", "mean", "std", "place", "level")))
        .toDF("first_id", "starts")
    )


def _detect_alarms(
    weight: float, limit: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (row for batch in batches for row in batch.to_struct_array()):
        timestamps = chunk["times"].values
        unit_ids = chunk["unit_ids"].values
        sensor_idxs, means, stds, offsets, initial_ewma = (
            field.to_numpy() for field in chunk["starts"].values.flatten()
        )
        readings = np.frombuffer(chunk["readings"].as_py()).reshape(len(timestamps), -1)
        z_scores = (readings[:, sensor_idxs] - means) / stds
        series_idxs, unit_idxs = np.nonzero(~np.isnan(z_scores.T))
        ewma = _compute_ewma(z_scores, initial_ewma, weight)[unit_idxs, series_idxs]

        direction = np.sign(ewma) * (abs(ewma) > limit)
        run_bounds = np.flatnonzero(
            np.diff(3 * series_idxs + direction, prepend=np.inf, append=np.inf)
        )
        is_alarm = direction[run_bounds[:-1]] != 0
        starts = run_bounds[:-1][is_alarm]
        ends = run_bounds[1:][is_alarm]
        alarm_series = series_idxs[starts]
        series_bounds = np.searchsorted(series_idxs, np.arange(len(sensor_idxs) + 1))
        yield pa.record_batch(
            {
                "tool_id": pa.repeat(chunk["tool_id"], len(starts)),
                "sensor_idx": sensor_idxs[alarm_series],
                "place": offsets[alarm_series] + starts - series_bounds[alarm_series],
                "at_an_end": (starts == series_bounds[alarm_series])
                | (ends == series_bounds[alarm_series + 1]),
                "first_unit_id": unit_ids.take(unit_idxs[starts]),
                "started_at": timestamps.take(unit_idxs[starts]),
                "ended_at": timestamps.take(unit_idxs[ends - 1]),
                "n_units": ends - starts,
                "peak": direction[starts]
                * np.maximum.reduceat(abs(ewma), run_bounds[:-1])[is_alarm],
            }
        )


def _merge_adjacent_alarms(boundary_alarms: DataFrame) -> DataFrame:
    """Merge adjacent alarms in the same direction using gaps-and-islands grouping.

    Adjacent alarms are preceded by the same number of readings not in alarm in that direction.
    """
    with_direction = boundary_alarms.withColumn("is_high", col("peak") > 0)
    running_window = Window.partitionBy(*_SERIES_KEYS, "is_high").orderBy("place")
    island_id = col("place") + col("n_units") - F.sum("n_units").over(running_window)
    return (
        with_direction.withColumn("n_quiet", island_id)
        .groupBy(*_SERIES_KEYS, "is_high", "n_quiet")
        .agg(
            min_by("first_unit_id", "place").alias("first_unit_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_units").alias("n_units"),
            max_by("peak", F.abs("peak")).alias("peak"),
        )
        .drop("is_high", "n_quiet")
    )
