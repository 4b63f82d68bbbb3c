"""Profiling and audit jobs that run on a directory of input tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorlake.concurrency import run_concurrently
from sensorlake.functions.times import DAY_FIRST, ISO, MONTH_FIRST
from sensorlake.operators.cleaning import SensorMap
from sensorlake.plans.frozen_silver import BASELINE_END, loaded_before
from sensorlake.profiling import audits, cleaning_effects, distributions, feeds, missing
from sensorlake.sources.tables import TableFolder, read_table


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bronze tables' shape and the distribution of missing counts across sensors."""
    tables = TableFolder(spark, data_dir)
    sensors = tables.read("raw_sensors")
    labels = tables.read("raw_labels")
    return missing.build_profile(
        missing.count_missing_by_sensor(sensors), sensors.count(), labels.count()
    )


def missing_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's missing readings."""
    return missing.count_missing_by_sensor(read_table(spark, data_dir, "raw_sensors"))


def missing_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five missing-ratio thresholds by sensors dropped and cells left to impute."""
    return missing.sweep_thresholds(_load_missingness_index(spark, data_dir))


def missing_by_month(
    spark: SparkSession, data_dir: str, ts_format: str = DAY_FIRST
) -> DataFrame:
    """Compute monthly missing ratios to detect sensor outages."""
    labels = read_table(spark, data_dir, "raw_labels")
    return missing.missing_by_month(
        _load_missingness_index(spark, data_dir), labels, ts_format=ts_format
    )


def missing_pattern_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors with identical missingness patterns, such as those on the same instrument."""
    return missing.group_by_missing_pattern(_load_missingness_index(spark, data_dir))


def missingness_vs_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show for each sensor whether units fail more often when its reading is missing."""
    labels = read_table(spark, data_dir, "raw_labels")
    return missing.compare_fail_rates_by_missingness(
        _load_missingness_index(spark, data_dir), labels
    )


def yield_by_filled_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield by the number of imputed readings per unit."""
    labels = read_table(spark, data_dir, "raw_labels")
    return missing.compute_yield_by_imputed_count(
        _load_missingness_index(spark, data_dir), labels
    )


def sensor_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every raw sensor, including exact quartiles."""
    return distributions.describe_sensors(read_table(spark, data_dir, "raw_sensors"))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's distinct count to detect stuck or low-resolution sensors."""
    return distributions.estimate_distinct_readings(
        read_table(spark, data_dir, "raw_sensors")
    )


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's median and tail quantiles, per month and overall."""
    return distributions.estimate_monthly_quantiles(
        read_table(spark, data_dir, "tested_units")
    )


def preview_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bronze units with their labels."""
    tables = TableFolder(spark, data_dir)
    return audits.first_rows(tables.read("raw_sensors"), tables.read("raw_labels"))


def label_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag test timestamps that are missing, invalid or ambiguous."""
    return audits.audit_timestamps(read_table(spark, data_dir, "raw_labels"))


def declared_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly yield and unparseable rows for day-first, month-first and ISO formats."""
    labels = read_table(spark, data_dir, "raw_labels")
    return audits.compute_yield_by_time_format(labels, (DAY_FIRST, MONTH_FIRST, ISO))


def delivery_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery's sensor and label files are aligned."""
    tables = TableFolder(spark, data_dir)
    return audits.alignment_audit(
        tables.read("sensor_lines"), tables.read("label_lines")
    )


def positional_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sensor and label lines by position and assign each pair a row id."""
    tables = TableFolder(spark, data_dir)
    return audits.join_by_position(
        tables.read("sensor_lines"), tables.read("label_lines")
    )


def repeated_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate units whose readings were already loaded under another id."""
    return audits.find_duplicate_units(read_table(spark, data_dir, "raw_sensors"))


def feed_delay_profile(
    spark: SparkSession, data_dir: str, ts_format: str = DAY_FIRST
) -> DataFrame:
    """Profile the arrival latency of the label and reading feeds."""
    tables = TableFolder(spark, data_dir)
    return feeds.profile_feed_delays(
        tables.read("label_feed"), tables.read("reading_feed"), ts_format
    )


def sensor_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's repeatability from units that were measured more than once."""
    return feeds.compute_repeatability(read_table(spark, data_dir, "reading_feed"))


def silver_column_changes(
    spark: SparkSession, data_dir: str, baseline_end: datetime = BASELINE_END
) -> DataFrame:
    """Report which baseline silver columns a rebuild on all units would rename or drop."""
    sensors = read_table(spark, data_dir, "raw_sensors")
    datasets = (sensors.where(loaded_before(baseline_end)), sensors)
    before, after = run_concurrently(
        spark, *(partial(SensorMap.fit, units) for units in datasets)
    )
    return cleaning_effects.diff_sensor_maps(
        before.to_frame(spark), after.to_frame(spark)
    )


def gold_fill_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive the largest pass/fail differences are to imputation."""
    tables = TableFolder(spark, data_dir)
    sensors = tables.read("raw_sensors")
    labels = tables.read("raw_labels")
    return cleaning_effects.compute_imputation_sensitivity(
        sensors, labels, SensorMap.fit(sensors)
    )


def _load_missingness_index(
    spark: SparkSession, data_dir: str
) -> missing.MissingnessIndex:
    return missing.MissingnessIndex.of(read_table(spark, data_dir, "raw_sensors"))
