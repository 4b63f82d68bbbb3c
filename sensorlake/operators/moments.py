"""Per-sensor counts, means and dispersion, overall and by test result.

*Moments* are the columns ``n``, ``mean``, ``scatter`` (the sum of squared deviations from the
mean), ``low`` and ``high``. Partial moments can be merged exactly, so the result of one scan can
be rolled up to any coarser grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    least,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from sensorlake.functions.labels import is_fail, is_pass

MOMENT_COLUMNS = ("n", "mean", "scatter", "low", "high")


def compute_sensor_moments(cells: DataFrame, *keys: str) -> DataFrame:
    """Compute the moments of ``value``, grouped by ``keys`` and sensor."""
    n = count("*")
    low = F.min("value")
    high = F.max("value")
    return cells.groupBy(*keys, "sensor_idx").agg(
        n.alias("n"),
        _clamp(avg("value"), low, high).alias("mean"),
        (var_pop("value") * n).alias("scatter"),
        low.alias("low"),
        high.alias("high"),
    )


def merge_moments(moments: DataFrame, *keys: str) -> DataFrame:
    """Merge partial moments, grouped by ``keys`` and sensor."""
    n, mean = col("n"), col("mean")
    window = Window.partitionBy(*keys, "sensor_idx")
    weighted_mean = F.sum(n * mean).over(window) / F.sum(n).over(window)
    pooled_mean = _clamp(
        weighted_mean, F.min(mean).over(window), F.max(mean).over(window)
    )
    return (
        moments.withColumn("centre", pooled_mean)
        .groupBy(*keys, "sensor_idx")
        .agg(
            F.sum(n).alias("n"),
            F.max("centre").alias("mean"),
            F.sum(col("scatter") + n * (mean - col("centre")) ** 2).alias("scatter"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )


def is_non_constant() -> Column:
    """Check whether the moments cover at least two distinct values."""
    return col("low") < col("high")


def sample_std() -> Column:
    """Compute the sample standard deviation from moments, or null for fewer than two values."""
    return sqrt(try_divide(col("scatter"), col("n") - 1))


def pivot_by_label(moments: DataFrame, *keys: str) -> DataFrame:
    """Pivot moments on ``label`` into ``n_pass, mean_pass, ...`` and ``n_fail, mean_fail, ...``."""
    return moments.groupBy(*keys, "sensor_idx").agg(
        *(
            F.max(when(in_class, col(moment))).alias(f"{moment}_{suffix}")
            for suffix, in_class in (("pass", is_pass()), ("fail", is_fail()))
            for moment in MOMENT_COLUMNS
        )
    )


def compute_class_means(cells: DataFrame, *keys: str) -> DataFrame:
    """Compute each sensor's pass and fail counts and means, and absolute ``mean_difference``."""
    pass_value = when(is_pass(), col("value"))
    fail_value = when(is_fail(), col("value"))
    return cells.groupBy(*keys, "sensor_idx").agg(
        count(pass_value).alias("n_pass"),
        count(fail_value).alias("n_fail"),
        avg(pass_value).alias("mean_pass"),
        avg(fail_value).alias("mean_fail"),
        F.abs(avg(pass_value) - avg(fail_value)).alias("mean_difference"),
    )


def add_missing_sensor_rows(statistics: DataFrame, n_sensors: int) -> DataFrame:
    """Add a row of nulls for each sensor missing from a per-sensor statistics table."""
    sensors = statistics.sparkSession.range(n_sensors, numPartitions=1)
    return sensors.select(col("id").cast("int").alias("sensor_idx")).join(
        broadcast(statistics), "sensor_idx", "left"
    )


def select_top_sensors(
    scored: DataFrame, score: Column, top_n: int, *keys: str
) -> DataFrame:
    """Return the ``top_n`` rows per group by score, with nulls last and ties in sensor index order.

    A group has one row per sensor, so its size is bounded by the width of the matrix.
    """
    sort_cols = [score.desc_nulls_last(), col("sensor_idx")]
    if not keys:
        return scored.orderBy(*sort_cols).limit(top_n)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return (
        scored.withColumn("_place", rank).where(col("_place") <= top_n).drop("_place")
    )


def _clamp(mean: Column, low: Column, high: Column) -> Column:
    """Clamp the mean to its bounds so floating-point error can't shift a constant sensor's mean."""
    return least(greatest(mean, low), high)
