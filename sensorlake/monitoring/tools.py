"""Compare each tool's test results and sensor readings with the rest of the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
)

from sensorlake.functions.labels import has_result, result_counts
from sensorlake.monitoring.yields import CONTROL_LIMIT_SIGMAS
from sensorlake.operators.joins import join_lookup
from sensorlake.operators.layout import SensorMatrix
from sensorlake.operators.moments import (
    merge_moments,
    sample_std,
    compute_sensor_moments,
    select_top_sensors,
    is_non_constant,
)
from sensorlake.scratch import checkpoint

SENSORS_PER_TOOL = 10


def fail_commonality(
    units: DataFrame, sigmas: float = CONTROL_LIMIT_SIGMAS
) -> DataFrame:
    """Compare each tool's failure count with the expected count for the days it ran.

    Stratifying by day (the Mantel-Haenszel test) avoids attributing a line-wide excursion to the
    tools that were busiest at the time. A tool is flagged when its z-score exceeds ``sigmas``.
    """
    daily_tool_counts = checkpoint(
        units.where(has_result())
        .select("tool_id", to_date("tested_at").alias("day"), "label")
        .dropna()
        .groupBy("tool_id", "day")
        .agg(*result_counts())
    )
    daily_line_stats = daily_tool_counts.groupBy("day").agg(
        F.sum("n_units").alias("n_line"),
        (F.sum("n_fail") / F.sum("n_units")).alias("rate"),
    )
    n_units = col("n_units")
    n_line = col("n_line")
    fail_rate = col("rate")
    variance = F.sum(
        n_units * fail_rate * (1 - fail_rate) * try_divide(n_line - n_units, n_line - 1)
    )
    z_score = try_divide(F.sum("n_fail") - F.sum(n_units * fail_rate), sqrt(variance))
    return (
        join_lookup(daily_tool_counts, daily_line_stats, ["day"])
        .groupBy("tool_id")
        .agg(
            F.sum(n_units).alias("n_units"),
            F.sum("n_fail").alias("n_fail"),
            F.sum(n_units * fail_rate).alias("expected_fail"),
            z_score.alias("z_score"),
            coalesce(z_score > sigmas, lit(False)).alias("is_suspect"),
        )
    )


def sensor_offsets(units: DataFrame, top_n: int = SENSORS_PER_TOOL) -> DataFrame:
    """Return each tool's sensors whose mean differs most from that of all other known tools.

    ``shift`` is that difference in fleet-wide standard deviations.
    """
    matrix = SensorMatrix.of(units).where(col("tool_id").isNotNull())
    tool_moments = checkpoint(
        compute_sensor_moments(matrix.cells("tool_id"), "tool_id")
    )
    fleet_struct = struct("n", "mean", sample_std().alias("std")).alias("fleet")
    sensor_stats = broadcast(
        merge_moments(tool_moments)
        .where(is_non_constant())
        .select("sensor_idx", fleet_struct)
    )
    other_tools_fraction = 1 - col("n") / col("fleet.n")
    offset = try_divide(col("mean") - col("fleet.mean"), other_tools_fraction)
    shifts = (
        tool_moments.join(sensor_stats, "sensor_idx")
        .withColumns(
            {
                "others_mean": col("mean") - offset,
                "shift": try_divide(offset, "fleet.std"),
            }
        )
        .dropna(subset="shift")
    )
    return select_top_sensors(shifts, F.abs("shift"), top_n, "tool_id").select(
        "tool_id",
        matrix.name(),
        col("n").alias("n_present"),
        "mean",
        "others_mean",
        "shift",
    )
