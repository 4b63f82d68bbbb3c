"""Sensor mean shifts over time, on excursion days, and between passing and failing units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    first,
    month,
    row_number,
    to_date,
    try_divide,
    when,
    year,
)

from sensorlake.functions.labels import has_result
from sensorlake.functions.times import format_month, month_start
from sensorlake.monitoring.yields import build_daily_control_chart
from sensorlake.operators.joins import join_lookup
from sensorlake.operators.layout import SensorMatrix, explode_non_missing_cells
from sensorlake.operators.moments import (
    compute_class_means,
    add_missing_sensor_rows,
    merge_moments,
    sample_std,
    compute_sensor_moments,
    select_top_sensors,
    is_non_constant,
)
from sensorlake.plans.gold import N_TOP_SENSORS
from sensorlake.scratch import checkpoint

# Explained variance is rounded to this many decimals for ranking; ties go to the earliest day.
_EXPLAINED_VARIANCE_DECIMALS = 12


def pass_fail_means(units: DataFrame) -> DataFrame:
    """Return each sensor's pass and fail counts and means, and the absolute mean difference."""
    matrix = SensorMatrix.of(units).where(has_result())
    return class_means_by_sensor_name(
        compute_class_means(matrix.cells("label")), matrix
    )


def class_means_by_sensor_name(means: DataFrame, matrix: SensorMatrix) -> DataFrame:
    """Key the output of ``compute_class_means`` by sensor name, including all-missing sensors."""
    all_sensor_means = add_missing_sensor_rows(means, matrix.width).fillna(
        0, ["n_pass", "n_fail"]
    )
    return all_sensor_means.select(matrix.name(), "*").drop("sensor_idx")


def monthly_top_shift(units: DataFrame, count: int = N_TOP_SENSORS) -> DataFrame:
    """Return each month's largest pass/fail mean differences and how often each sensor appears."""
    matrix = _timestamped_matrix(units).where(has_result())
    means = compute_class_means(
        matrix.cells(month_start("tested_at").alias("month"), "label"), "month"
    )
    difference = col("mean_difference")
    top_sensors = select_top_sensors(
        means.where(difference.isNotNull()), difference, count, "month"
    )
    return top_sensors.select(
        format_month("month").alias("month"),
        matrix.name(),
        difference,
        F.count("*")
        .over(Window.partitionBy("sensor_idx"))
        .cast("int")
        .alias("n_months_listed"),
    )


def monthly_drift(units: DataFrame) -> DataFrame:
    """Compute the change in each sensor's mean from the previous calendar month.

    The change is scaled by the sensor's overall standard deviation.
    """
    matrix = _timestamped_matrix(units)
    monthly_moments = checkpoint(
        compute_sensor_moments(
            matrix.cells(month_start("tested_at").alias("month")), "month"
        )
    )
    sensor_stds = broadcast(
        merge_moments(monthly_moments)
        .where(is_non_constant())
        .select("sensor_idx", sample_std().alias("overall_std"))
    )
    month_idx = year("month") * 12 + month("month")
    previous_month_window = (
        Window.partitionBy("sensor_idx").orderBy(month_idx).rangeBetween(-1, -1)
    )
    mean_change = col("mean") - first("mean").over(previous_month_window)
    return monthly_moments.join(sensor_stds, "sensor_idx", "left").select(
        matrix.name(),
        format_month("month").alias("month"),
        col("n").alias("n_present"),
        "mean",
        try_divide(mean_change, "overall_std").alias("drift"),
    )


def excursion_key_sensors(units: DataFrame, count: int = N_TOP_SENSORS) -> DataFrame:
    """Return the sensors that deviate most from their non-excursion baseline per excursion day."""
    matrix = _timestamped_matrix(units)
    excursions = (
        build_daily_control_chart(units)
        .where("is_excursion")
        .select(col("test_day").alias("day"), "test_day")
    )
    # Non-excursion days are unmatched in the left join and form one group with a null test_day.
    dated_bands = matrix.bands(to_date("tested_at").alias("day"))
    joined_bands = join_lookup(dated_bands, excursions, ["day"], "left")
    moments = compute_sensor_moments(
        explode_non_missing_cells(joined_bands, "test_day"), "test_day"
    )
    is_baseline = col("test_day").isNull() & is_non_constant()
    sensor_window = Window.partitionBy("sensor_idx")
    baseline_mean = F.max(when(is_baseline, col("mean"))).over(sensor_window)
    baseline_std = F.max(when(is_baseline, sample_std())).over(sensor_window)
    shift = try_divide(col("mean") - baseline_mean, baseline_std).alias("shift")
    shifts = moments.select("test_day", "sensor_idx", shift).dropna()
    top_sensors = select_top_sensors(shifts, F.abs("shift"), count, "test_day")
    return top_sensors.select("test_day", matrix.name(), "shift")


def change_points(units: DataFrame) -> DataFrame:
    """Find the date of the strongest change point in each non-constant sensor's mean.

    ``explained`` is the fraction of the sensor's variance explained by that single step change.
    A recalibration or part replacement shows up as a high value.
    """
    matrix = _timestamped_matrix(units)
    n, mean = col("n"), col("mean")
    # Each sensor's window partition holds only one row per day.
    sensor_window = Window.partitionBy("sensor_idx")
    prior_days_window = sensor_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    deviation = mean - col("level")
    n_before = col("n_before")
    n_after = col("n_all") - col("n_before")
    cusum = col("surplus_before")
    candidates = (
        compute_sensor_moments(matrix.cells(to_date("tested_at").alias("day")), "day")
        .withColumn(
            "level", F.sum(n * mean).over(sensor_window) / F.sum(n).over(sensor_window)
        )
        .withColumns(
            {
                "n_all": F.sum(n).over(sensor_window),
                "n_before": F.sum(n).over(prior_days_window),
                "surplus_before": F.sum(n * deviation).over(prior_days_window),
                "scatter": F.sum(col("scatter") + n * deviation**2).over(sensor_window),
                "low": F.min("low").over(sensor_window),
                "high": F.max("high").over(sensor_window),
            }
        )
        .where(is_non_constant() & n_before.isNotNull())
        .withColumn(
            "explained", try_divide(cusum**2 * (1 / n_before + 1 / n_after), "scatter")
        )
    )
    rank_window = sensor_window.orderBy(
        F.round("explained", _EXPLAINED_VARIANCE_DECIMALS).desc(), "day"
    )
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .where(col("place") == 1)
        .select(
            matrix.name(),
            col("day").alias("change_day"),
            (col("level") + cusum / n_before).alias("mean_before"),
            (col("level") - cusum / n_after).alias("mean_after"),
            "explained",
        )
    )


def _timestamped_matrix(units: DataFrame) -> SensorMatrix:
    return SensorMatrix.of(units).where(col("tested_at").isNotNull())
