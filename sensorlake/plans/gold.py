"""The gold stage: three reporting tables for production line yield."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from sensorlake.functions.labels import has_result, is_fail, is_pass, yield_rate
from sensorlake.functions.times import format_month
from sensorlake.operators.layout import SensorMatrix, get_sensor_columns
from sensorlake.operators.moments import (
    compute_class_means,
    add_missing_sensor_rows,
    select_top_sensors,
)
from sensorlake.reports import log_report
from sensorlake.sources.zones import Zone

YIELD_BY_MONTH = "gold_yield_by_month"
SENSOR_CORRELATION = "gold_sensor_correlation"
SUMMARY = "gold_summary"

N_TOP_SENSORS = 20


def run_gold(
    silver_data: DataFrame, gold: Zone, count: int = N_TOP_SENSORS, **notes: str | int
) -> None:
    """Replace all three gold tables in one release."""
    tables = {
        YIELD_BY_MONTH: yield_by_month(silver_data),
        SENSOR_CORRELATION: top_mean_differences(silver_data, count),
        SUMMARY: summary(silver_data),
    }
    with gold.release(**notes) as release:
        release.replace_all(tables)
    for table in tables:
        log_report(table, release.read(table))


def yield_by_month(units: DataFrame) -> DataFrame:
    """Compute yield per calendar month, sorted by month. Units with no test time are excluded."""
    return (
        units.where(col("tested_at").isNotNull())
        .groupBy(format_month("tested_at").alias("month"))
        .agg(yield_rate())
        .orderBy("month")
    )


def top_mean_differences(units: DataFrame, count: int = N_TOP_SENSORS) -> DataFrame:
    """Return the top sensors by mean difference between passing and failing units, descending.

    Differences are not normalized, so sensors with larger scales rank higher. The rankings in
    ``sensorlake.selection`` are scale-invariant.
    """
    matrix = SensorMatrix.of(units).where(has_result())
    class_means = add_missing_sensor_rows(
        compute_class_means(matrix.cells("label")), matrix.width
    )
    top_sensors = select_top_sensors(class_means, col("mean_difference"), count)
    return top_sensors.select(matrix.name(), "mean_difference")


def summary(units: DataFrame) -> DataFrame:
    """Return one row with unit counts, overall yield, test time range and sensor count."""
    return units.agg(
        F.count("*").alias("total_units"),
        count_if(is_pass()).alias("total_pass"),
        count_if(is_fail()).alias("total_fail"),
        yield_rate(),
        F.min("tested_at").alias("date_start"),
        F.max("tested_at").alias("date_end"),
        lit(len(get_sensor_columns(units))).cast("bigint").alias("n_sensors"),
    )


def union_gold_tables(gold: Zone) -> DataFrame:
    """Union the three stored gold tables in long format: ``gold_table, item, amount, moment``."""
    latest_release = gold.latest()
    metric_columns = [
        "total_units",
        "total_pass",
        "total_fail",
        "yield_rate_pct",
        "n_sensors",
    ]

    def read_with_table_name(table: str) -> DataFrame:
        return latest_release.read(table).select(lit(table).alias("gold_table"), "*")

    summary_df = read_with_table_name(SUMMARY)
    return (
        summary_df.unpivot("gold_table", metric_columns, "item", "amount")
        .union(read_with_table_name(YIELD_BY_MONTH))
        .union(read_with_table_name(SENSOR_CORRELATION))
        .unionByName(
            summary_df.unpivot(
                "gold_table", ["date_start", "date_end"], "item", "moment"
            ),
            allowMissingColumns=True,
        )
    )
