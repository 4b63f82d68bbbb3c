"""Per-sensor distribution statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    stddev_samp,
    when,
    xxhash64,
)

from sensorlake.functions.readings import nan_to_null
from sensorlake.functions.times import format_month, month_start
from sensorlake.operators.layout import (
    SensorMatrix,
    explode_cells,
    explode_non_missing_cells,
)
from sensorlake.operators.quantiles import compute_exact_quantiles
from sensorlake.operators.sketches import STRIP_WIDTH, compute_approx_quantiles

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
TAIL_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# Maximum rank error of an approximate quantile, as a fraction of the value count.
RANK_TOLERANCE = 0.002
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def describe_sensors(sensors: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact quartiles per bronze sensor."""
    summary_stats = (
        explode_cells(sensors)
        .withColumn("value", nan_to_null(col("value")))
        .groupBy("sensor_idx")
        .agg(
            count("value").alias("n_present"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    quartiles_by_sensor = broadcast(
        compute_exact_quantiles(
            explode_non_missing_cells(sensors), ["sensor_idx"], QUARTILES
        )
    )
    return summary_stats.join(quartiles_by_sensor, "sensor_idx", "left").select(
        "sensor_idx",
        "n_present",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
        col("min_value").eqNullSafe(col("max_value")).alias("is_constant"),
    )


def estimate_distinct_readings(sensors: DataFrame) -> DataFrame:
    """Compute the approximate distinct count for each sensor. ``is_constant`` is exact."""
    # Adding zero normalizes -0.0 to 0.0, so that the two count as one value.
    value_hash = when(col("value").isNotNull(), xxhash64(col("value") + 0.0))
    return (
        explode_cells(sensors)
        .withColumn("value", nan_to_null(col("value")))
        .groupBy("sensor_idx")
        .agg(
            count("value").alias("n_present"),
            hll_sketch_estimate(hll_sketch_agg(value_hash, SKETCH_BITS)).alias(
                "n_distinct"
            ),
            F.min("value").eqNullSafe(F.max("value")).alias("is_constant"),
        )
    )


def estimate_monthly_quantiles(
    units: DataFrame, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Estimate each sensor's p1, p50 and p99 per test month and overall (``all``) in one scan."""
    matrix = SensorMatrix.of(units).where(col("tested_at").isNotNull())
    # Each sketch buffers many readings, so limit each task to STRIP_WIDTH sensors.
    bands = matrix.bands(
        month_start("tested_at").alias("month"), most_sensors=STRIP_WIDTH
    )
    bands_by_period = bands.withColumn(
        "month", explode_outer(array("month", lit(None)))
    )
    return compute_approx_quantiles(
        bands_by_period, ["month"], list(TAIL_QUANTILES.values()), tolerance
    ).select(
        matrix.name(),
        coalesce(format_month("month"), lit("all")).alias("period"),
        col("n").alias("n_present"),
        *(col("estimate")[idx].alias(name) for idx, name in enumerate(TAIL_QUANTILES)),
    )
