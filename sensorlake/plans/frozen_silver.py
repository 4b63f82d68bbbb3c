"""A silver table with a fixed schema, using a sensor map frozen on a baseline.

The silver stage renumbers sensors on every run. Models and dashboards that reference sensor
columns by name need an append-only table with stable columns.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from sensorlake.functions.times import time_literal
from sensorlake.operators.cleaning import CleaningRules, SensorMap
from sensorlake.operators.layout import unpack_sensor_array
from sensorlake.sources.zones import Zone

FROZEN_DATA = "frozen_data"
FROZEN_SENSOR_MAP = "frozen_sensor_map"

# Default cutoff: units loaded before this timestamp form the baseline.
BASELINE_END = datetime(2024, 2, 1)


def loaded_before(cutoff: datetime) -> Column:
    return col("loaded_at") < time_literal(cutoff)


def initialize_frozen_silver(
    silver: Zone, baseline_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> None:
    """Overwrite the table from ``baseline_df`` and store the sensor map for later appends."""
    sensor_map = SensorMap.fit(baseline_df, rules)
    with silver.release() as release:
        release.replace(FROZEN_SENSOR_MAP, sensor_map.to_frame(silver.spark))
        release.replace(FROZEN_DATA, _clean(baseline_df, sensor_map, appended=False))


def append_units(silver: Zone, sensors: DataFrame) -> None:
    """Clean and append units that are not already in the table. Idempotent."""
    with silver.release() as release:
        sensor_map = SensorMap.from_frame(release.read(FROZEN_SENSOR_MAP))
        new_units = sensors.join(
            release.read(FROZEN_DATA).select("row_id"), "row_id", "left_anti"
        )
        release.append(FROZEN_DATA, _clean(new_units, sensor_map, appended=True))


def _clean(sensors: DataFrame, sensor_map: SensorMap, appended: bool) -> DataFrame:
    units = sensors.select(
        "row_id",
        lit(appended).alias("appended"),
        sensor_map.filled().alias("sensors"),
        sensor_map.n_gaps().alias("n_filled"),
    )
    return unpack_sensor_array(units, "sensors", len(sensor_map))
