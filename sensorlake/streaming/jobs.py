"""Streaming job entry points that run on a folder of input tables.

Each job reads its table as a file stream, processes the files added since its last run on the same
``lake_dir``, and returns the table it maintains. Without a ``lake_dir`` it starts from scratch in
a new lake under ``spark.checkpoint.dir``.

A backlog is committed in micro-batches of ``batch_files`` files. File order doesn't affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.times import DAY_FIRST
from sensorlake.operators.cleaning import SensorMap
from sensorlake.operators.layout import explode_non_missing_cells
from sensorlake.operators.moments import compute_sensor_moments
from sensorlake.operators.scaling import compute_scaling_stats
from sensorlake.plans import silver
from sensorlake.sources.tables import TableFolder
from sensorlake.sources.zones import Lake
from sensorlake.streaming import ingest, monitors
from sensorlake.streaming.sinks import run_available_now

SENSOR_LIMITS = "sensor_limits"
MAX_FILES_PER_TRIGGER = 1000


def stream_silver_join(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
    ts_format: str = DAY_FIRST,
) -> DataFrame:
    """Join incoming units to their labels, cleaning with the sensor map fitted on the first run."""
    tables = TableFolder(spark, data_dir)
    zone = Lake.at(spark, lake_dir).stream("silver")
    if not zone.has(silver.SENSOR_MAP):
        zone.publish(
            silver.SENSOR_MAP, SensorMap.fit(tables.read("raw_sensors")).to_frame(spark)
        )
    sensor_map = SensorMap.from_frame(zone.read(silver.SENSOR_MAP))
    sensors, labels = (
        tables.stream(name, batch_files) for name in ("raw_sensors", "raw_labels")
    )
    run_available_now(
        ingest.join_into_silver(sensors, labels, sensor_map, zone, ts_format=ts_format)
    )
    return silver.packed(zone.read(silver.SILVER_DATA))


def stream_yield_by_month(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
    ts_format: str = DAY_FIRST,
) -> DataFrame:
    """Incrementally update monthly test counts and yield from the label feed."""
    tables = TableFolder(spark, data_dir)
    zone = Lake.at(spark, lake_dir).stream("monthly_yield")
    feed = tables.stream("label_feed", batch_files)
    run_available_now(monitors.track_monthly_yield(feed, zone, ts_format=ts_format))
    return zone.read(monitors.TESTS_BY_MONTH)


def stream_missing_ratio(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Track each sensor's missing ratio as units are loaded."""
    tables = TableFolder(spark, data_dir)
    zone = Lake.at(spark, lake_dir).stream("missing_ratios")
    run_available_now(
        monitors.track_missing_ratios(tables.stream("raw_sensors", batch_files), zone)
    )
    return zone.read(monitors.MISSING_RATIOS)


def stream_mean_shift(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Incrementally update each sensor's pass mean, fail mean and their difference."""
    tables = TableFolder(spark, data_dir)
    zone = Lake.at(spark, lake_dir).stream("class_means")
    run_available_now(
        monitors.track_class_means(tables.stream("tested_units", batch_files), zone)
    )
    return zone.read(monitors.CLASS_MEANS)


def stream_sensor_daily(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Aggregate the reading feed by sensor and day, quarantining late readings."""
    tables = TableFolder(spark, data_dir)
    zone = Lake.at(spark, lake_dir).stream("daily_readings")
    run_available_now(
        monitors.track_daily_readings(tables.stream("reading_feed", batch_files), zone)
    )
    return zone.read(monitors.DAILY_READINGS).drop("month")


def stream_limit_alerts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Alert on feed readings outside the control limits computed from bronze on the first run."""
    tables = TableFolder(spark, data_dir)
    zone = Lake.at(spark, lake_dir).stream("limit_alerts")
    if not zone.has(SENSOR_LIMITS):
        history = explode_non_missing_cells(tables.read("raw_sensors"))
        zone.publish(
            SENSOR_LIMITS, compute_scaling_stats(compute_sensor_moments(history))
        )
    feed = tables.stream("reading_feed", batch_files)
    run_available_now(monitors.emit_limit_alerts(feed, zone.read(SENSOR_LIMITS), zone))
    return zone.read(monitors.LIMIT_ALERTS)
