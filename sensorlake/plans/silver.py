"""The silver stage: one cleaned, wide row per unit, with its label and test time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, size, when, zeroifnull

from sensorlake.functions.readings import n_missing
from sensorlake.functions.times import DAY_FIRST, is_invalid_time, parse_test_time
from sensorlake.operators.cleaning import CleaningRules, SensorMap
from sensorlake.operators.layout import (
    pack_columns,
    get_sensor_columns,
    unpack_sensor_array,
)
from sensorlake.plans.bronze import RAW_LABELS, RAW_SENSORS
from sensorlake.reports import log_report
from sensorlake.sources.tables import TableSource, local_table
from sensorlake.sources.zones import Zone

SILVER_DATA = "silver_data"
SENSOR_MAP = "sensor_map"
QUALITY_REPORT = "quality_report"
INVALID_TIMES = "invalid_times"

DELIVERY_POSITION_COLUMNS = ["delivery_id", "row_no"]


def run_silver(
    bronze: TableSource,
    silver: Zone,
    rules: CleaningRules = CleaningRules(),
    **notes: str | int,
) -> None:
    """Replace the silver table, sensor map, quality report and invalid timestamps table.

    Sensors are reselected on every run, so the table's schema can change between runs.
    """
    sensors = bronze.read(RAW_SENSORS)
    labels = bronze.read(RAW_LABELS)
    sensor_map = SensorMap.fit(sensors, rules)
    key_columns = get_unit_key_columns(sensors)
    # Collect quality metrics during the write to avoid an extra scan of the matrix.
    observation = Observation()
    units = (
        impute_and_join_labels(sensors, labels, sensor_map, rules.ts_format)
        .observe(observation, *quality_metrics(sensor_map))
        .select(*key_columns, "has_readings", "sensors", "label", "tested_at")
    )
    is_invalid = is_invalid_time(col("ts_text"), rules.ts_format)
    invalid_times = labels.where(is_invalid).select(*key_columns, "ts_text")
    with silver.release(**notes) as release:
        release.replace_all(
            {
                SILVER_DATA: unpack_sensor_array(units, "sensors", len(sensor_map)),
                SENSOR_MAP: sensor_map.to_frame(silver.spark),
                INVALID_TIMES: invalid_times,
            }
        )
        schema = ", ".join(f"{name} bigint" for name in observation.get)
        release.replace(
            QUALITY_REPORT,
            local_table(silver.spark, [observation.get.values()], schema),
        )
    log_report(QUALITY_REPORT, release.read(QUALITY_REPORT))


def get_unit_key_columns(df: DataFrame) -> list[str]:
    """Return the unit key columns: ``row_id`` if present, otherwise the delivery position."""
    return ["row_id"] if "row_id" in df.columns else DELIVERY_POSITION_COLUMNS


def impute_and_join_labels(
    sensors: DataFrame,
    labels: DataFrame,
    sensor_map: SensorMap,
    ts_format: str = DAY_FIRST,
) -> DataFrame:
    """Impute the selected sensors and full outer join the labels on the unit's positional key.

    Unmatched units are retained with nulls for the missing side. Units with no sensor row are not
    imputed, since a row of medians would be mistaken for real measurements.
    """
    key_columns = get_unit_key_columns(sensors)
    imputed_sensors = sensors.select(
        *key_columns,
        sensor_map.filled().alias("sensors"),
        size("readings").alias("n_readings"),
    ).withColumn("n_gaps", n_missing(col("sensors")))
    parsed_labels = labels.select(
        *key_columns,
        "label",
        parse_test_time("ts_text", ts_format).alias("tested_at"),
        col("ts_text").isNotNull().alias("has_time_text"),
    )
    # Join keys are unique, so the shuffle is not skewed.
    joined_df = imputed_sensors.join(parsed_labels, key_columns, "full")
    return joined_df.withColumn("has_readings", col("n_readings").isNotNull())


def quality_metrics(sensor_map: SensorMap) -> list[Column]:
    """Build data quality aggregate expressions for the output of ``impute_and_join_labels``.

    ``sensor_map`` must have been fitted on the same units.
    """
    has_time_text = col("has_time_text")
    metrics = {
        "n_sensors_before": F.max("n_readings"),
        "n_sensors_after": lit(len(sensor_map)),
        "n_null_before": F.round(
            count_if("has_readings") * math.fsum(sensor_map.null_ratios)
        ),
        "n_null_after": F.sum("n_gaps"),
        "n_unmatched_rows": count_if(~col("has_readings") | has_time_text.isNull()),
        "n_invalid_times": count_if(has_time_text & col("tested_at").isNull()),
    }
    return [
        zeroifnull(expr).cast("bigint").alias(name) for name, expr in metrics.items()
    ]


def packed(silver_data: DataFrame) -> DataFrame:
    """Pack the silver table's sensor columns into one array to give it a stable schema."""
    sensor_array = when(
        col("has_readings"), pack_columns(get_sensor_columns(silver_data))
    ).alias("sensors")
    return silver_data.select(
        *get_unit_key_columns(silver_data), sensor_array, "label", "tested_at"
    )
