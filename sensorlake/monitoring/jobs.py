"""Yield and process monitoring jobs that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.times import DAY_FIRST
from sensorlake.monitoring import drift, limits, shifts, tools, yields
from sensorlake.plans.gold import N_TOP_SENSORS
from sensorlake.sources.tables import TableFolder, read_table


def yield_rollup_tool_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yield by tool and month, with subtotals."""
    return yields.rollup_by_tool_and_month(read_table(spark, data_dir, "tested_units"))


def daily_yield_excursions(
    spark: SparkSession, data_dir: str, sigmas: float = yields.CONTROL_LIMIT_SIGMAS
) -> DataFrame:
    """Chart daily yield against its lower control limit."""
    return yields.build_daily_control_chart(
        read_table(spark, data_dir, "tested_units"), sigmas
    )


def fail_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failing units on each tool."""
    return yields.find_failure_streaks(read_table(spark, data_dir, "tested_units"))


def excursion_key_sensors(
    spark: SparkSession, data_dir: str, top: int = N_TOP_SENSORS
) -> DataFrame:
    """List the sensors that deviate most from their baseline on each yield excursion day."""
    return shifts.excursion_key_sensors(
        read_table(spark, data_dir, "tested_units"), top
    )


def pass_fail_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's pass and fail means, as used in the gold ranking, with their counts."""
    return shifts.pass_fail_means(read_table(spark, data_dir, "tested_units"))


def monthly_top_shift(
    spark: SparkSession, data_dir: str, top: int = N_TOP_SENSORS
) -> DataFrame:
    """List the sensors with the largest pass/fail mean difference in each month."""
    return shifts.monthly_top_shift(read_table(spark, data_dir, "tested_units"), top)


def sensor_monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month drift in each sensor's mean."""
    return shifts.monthly_drift(read_table(spark, data_dir, "tested_units"))


def unit_limit_violations(
    spark: SparkSession, data_dir: str, sigmas: float = limits.LIMIT_SIGMAS
) -> DataFrame:
    """List each unit's sensors that read over ``sigmas`` standard deviations from their mean."""
    return limits.limit_violations(read_table(spark, data_dir, "tested_units"), sigmas)


def fail_rate_by_sensor_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate per sensor decile, since failures may cluster in both tails."""
    return limits.fail_rate_by_decile(read_table(spark, data_dir, "tested_units"))


def first_pass_yield(
    spark: SparkSession, data_dir: str, ts_format: str = DAY_FIRST
) -> DataFrame:
    """Compare each month's first-pass yield with its final yield after retests."""
    tables = TableFolder(spark, data_dir)
    return yields.first_pass_yield(
        tables.read("raw_labels"), tables.read("label_feed"), ts_format
    )


def sensor_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the strongest change point in each sensor's mean."""
    return shifts.change_points(read_table(spark, data_dir, "tested_units"))


def tool_fail_commonality(
    spark: SparkSession, data_dir: str, sigmas: float = yields.CONTROL_LIMIT_SIGMAS
) -> DataFrame:
    """Find tools with a higher failure rate than the rest of the line on the same days."""
    return tools.fail_commonality(read_table(spark, data_dir, "tested_units"), sigmas)


def tool_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals in which a sensor's EWMA on a tool was outside its control limits."""
    return drift.drift_alarms(read_table(spark, data_dir, "tested_units"))


def tool_sensor_offsets(
    spark: SparkSession, data_dir: str, top: int = tools.SENSORS_PER_TOOL
) -> DataFrame:
    """List each tool's sensors with the largest offsets from the other tools."""
    return tools.sensor_offsets(read_table(spark, data_dir, "tested_units"), top)
