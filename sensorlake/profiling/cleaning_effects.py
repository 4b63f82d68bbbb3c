"""Side effects of cleaning that aren't visible in the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, try_divide, when, zeroifnull

from sensorlake.functions.labels import has_result, result_counts
from sensorlake.operators.cleaning import SensorMap
from sensorlake.operators.layout import explode_non_missing_cells
from sensorlake.operators.moments import compute_class_means, select_top_sensors
from sensorlake.plans.gold import N_TOP_SENSORS


def diff_sensor_maps(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two sensor map tables and classify the schema change for each silver column.

    Retained sensors are numbered consecutively, so adding or dropping one renames all later ones.
    Consumers that reference a ``renamed`` column by name would silently read a different sensor.
    """

    def add_suffix(sensor_map: DataFrame, suffix: str) -> DataFrame:
        suffixed_columns = (
            col(name).alias(f"{name}_{suffix}") for name in ("sensor", "median")
        )
        return sensor_map.select("sensor_idx", *suffixed_columns)

    old_name = col("sensor_before")
    new_name = col("sensor_after")
    change_type = (
        when(old_name.isNull(), "added")
        .when(new_name.isNull(), "dropped")
        .when(old_name != new_name, "renamed")
        .otherwise("same")
    )
    joined = add_suffix(before, "before").join(
        add_suffix(after, "after"), "sensor_idx", "full"
    )
    return joined.withColumn("change", change_type)


def compute_imputation_sensitivity(
    sensors: DataFrame,
    labels: DataFrame,
    sensor_map: SensorMap,
    top_n: int = N_TOP_SENSORS,
) -> DataFrame:
    """Recompute the gold ranking from bronze, reporting differences with and without imputation.

    Imputation biases both class means towards the median. If failing units have a higher missing
    rate than passing units, it can either create a spurious difference or mask a real one.
    """
    valid_labels = labels.where(has_result()).select("row_id", "label")
    units = sensors.join(valid_labels, "row_id")
    class_counts = units.agg(*result_counts()).first()

    def centered_imputed_mean(class_name: str) -> Column:
        centered_sum = col(f"n_{class_name}") * col(f"mean_{class_name}")
        return try_divide(
            zeroifnull(centered_sum), lit(class_counts[f"n_{class_name}"])
        )

    sensor_lookup = sensor_map.to_frame(sensors.sparkSession)
    centered_means = compute_class_means(
        explode_non_missing_cells(units, "label")
        .join(broadcast(sensor_lookup), "sensor_idx")
        .withColumn("value", col("value") - col("median"))
    )
    differences = sensor_lookup.join(centered_means, "sensor_idx", "left").select(
        "sensor",
        "sensor_idx",
        "null_ratio",
        F.abs(centered_imputed_mean("pass") - centered_imputed_mean("fail")).alias(
            "filled_difference"
        ),
        col("mean_difference").alias("measured_difference"),
    )
    return select_top_sensors(differences, col("filled_difference"), top_n)
