"""Pre-aggregate readings into per-sensor value counts.

Readings have low precision, so ten thousand units usually have a few hundred distinct values per
sensor. Multi-pass algorithms can therefore scan the table once and reuse the value counts.
There is no shuffle: each batch is counted independently, so a value may appear more than once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, zeroifnull
from pyspark.sql.types import StructType

from sensorlake.operators.blocks import to_list_array, to_matrix
from sensorlake.operators.layout import first_sensor_idx

_VALUE_COUNTS_SCHEMA = "place int, values array<double>, weights array<bigint>"


def compute_value_counts(packed: DataFrame, *keys: str) -> DataFrame:
    """Count values per ``keys`` and ``sensor_idx`` as parallel arrays ``values``, ``weights``."""
    keyed_readings = packed.select(
        *keys, first_sensor_idx(packed).alias("first"), "readings"
    )
    group_fields = keyed_readings.schema.fields[:-1]
    group_cols = keyed_readings.columns[:-1]

    def count_batch_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            readings = to_matrix(batch)
            for row_idxs in _iter_group_indices(batch, group_cols):
                positions = np.arange(readings.shape[1], dtype=np.int32)
                group_keys = batch.select(group_cols).take(
                    np.full(len(positions), row_idxs[0])
                )
                columns = [
                    *group_keys.columns,
                    positions,
                    *_count_values(readings[row_idxs]),
                ]
                yield pa.record_batch(
                    columns, [*group_cols, "place", "values", "weights"]
                )

    schema = StructType([*group_fields, *StructType.fromDDL(_VALUE_COUNTS_SCHEMA)])
    sensor_idx = zeroifnull(col("first") + col("place")).alias("sensor_idx")
    return keyed_readings.mapInArrow(count_batch_values, schema).select(
        *keys, sensor_idx, "values", "weights"
    )


def explode_value_counts(value_counts: DataFrame, *keys: str) -> DataFrame:
    """Explode into rows of ``keys``, ``sensor_idx``, ``value`` and its frequency, ``weight``."""
    exploded = value_counts.select("*", posexplode("values").alias("entry", "value"))
    weight = col("weights")[col("entry")].alias("weight")
    return exploded.select(*keys, "sensor_idx", "value", weight)


def _iter_group_indices(
    batch: pa.RecordBatch, group_cols: Sequence[str]
) -> Iterator[np.ndarray]:
    indexed = pa.table(batch.select(group_cols)).append_column(
        "row", [np.arange(len(batch))]
    )
    groups = indexed.group_by(group_cols, use_threads=False).aggregate(
        [("row", "list")]
    )
    return (row_idxs.values.to_numpy() for row_idxs in groups["row_list"])


def _count_values(readings: np.ndarray) -> tuple[pa.ListArray, pa.ListArray]:
    sorted_values = readings.T.copy()
    sorted_values.sort()
    is_present = ~np.isnan(sorted_values)
    is_run_start = is_present.copy()
    is_run_start[:, 1:] &= sorted_values[:, 1:] != sorted_values[:, :-1]
    weights = np.diff(np.flatnonzero(is_run_start[is_present]), append=is_present.sum())
    n_distinct = is_run_start.sum(axis=1)
    return to_list_array(sorted_values[is_run_start], n_distinct), to_list_array(
        weights, n_distinct
    )
