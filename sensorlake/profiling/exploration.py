"""Exploratory profiling of delivered files, used to choose cleaning rules before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from sensorlake.operators import parsing
from sensorlake.plans.bronze import validate_files
from sensorlake.profiling.audits import PREVIEW_ROWS
from sensorlake.profiling.missing import (
    count_missing_by_sensor,
    build_profile,
    count_sensors_above_threshold,
)
from sensorlake.reports import log_report
from sensorlake.sources.text_files import loading_files
from sensorlake.sources.zones import Zone

FILE_PROFILE = "file_profile"
FIRST_SENSOR_ROWS = "first_sensor_rows"
FIRST_LABEL_ROWS = "first_label_rows"
MISSING_BY_SENSOR = "missing_by_sensor"
SENSORS_ABOVE_THRESHOLD = "sensors_above_threshold"


def profile_files(report_zone: Zone, sensor_path: str, label_path: str) -> DataFrame:
    """Publish previews and missing-value reports of the files, and return their one-row profile."""
    with loading_files(report_zone.spark), report_zone.release() as release:
        validated_lines = validate_files(report_zone.spark, sensor_path, label_path)
        sensor_lines, label_lines = (
            lines.where(col("reason").isNull()) for lines in validated_lines
        )
        # Collect row counts as observed metrics while computing the previews.
        observations = (Observation(), Observation())
        n_lines = count("*").alias("n")
        first_sensors, first_labels = (
            lines.observe(observation, n_lines)
            .orderBy("delivery_id", "row_no")
            .limit(PREVIEW_ROWS)
            for lines, observation in zip((sensor_lines, label_lines), observations)
        )
        previews = {
            FIRST_SENSOR_ROWS: parsing.get_accepted_sensor_rows(first_sensors),
            FIRST_LABEL_ROWS: parsing.get_accepted_label_rows(first_labels),
        }
        release.replace_all(previews)
        n_units, n_labels = (observation.get["n"] for observation in observations)
        sensors = parsing.get_accepted_sensor_rows(sensor_lines)
        release.replace(MISSING_BY_SENSOR, count_missing_by_sensor(sensors, n_units))
        missing_counts = release.read(MISSING_BY_SENSOR)
        summaries = {
            SENSORS_ABOVE_THRESHOLD: count_sensors_above_threshold(missing_counts),
            FILE_PROFILE: build_profile(missing_counts, n_units, n_labels),
        }
        release.replace_all(summaries)
    for table in (*previews, MISSING_BY_SENSOR, *summaries):
        log_report(table, release.read(table))
    return release.read(FILE_PROFILE)
