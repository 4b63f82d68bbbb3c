"""Job entry points that run the stages and merges on a directory of input tables.

Each job takes the session and input directory, and returns its result. Jobs that write tables use
the lake at ``lake_dir``, or a new one under ``spark.checkpoint.dir`` if none is given.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, length

from sensorlake.functions.literals import array_literal
from sensorlake.functions.readings import filter_missing_sensors
from sensorlake.functions.times import DAY_FIRST
from sensorlake.operators import layout
from sensorlake.operators.cleaning import (
    MAX_MISSING_RATIO,
    CleaningRules,
    SensorMap,
    clean_per_group,
    get_imputed_cells,
)
from sensorlake.plans import (
    bronze,
    frozen_silver,
    gold,
    incremental_yield,
    label_merge,
    reading_merge,
    silver,
)
from sensorlake.plans.frozen_silver import BASELINE_END, loaded_before
from sensorlake.sources.tables import TableFolder, read_table
from sensorlake.sources.zones import Lake

# Maximum rank error of an approximate median, as a fraction of the sensor's value count.
MEDIAN_TOLERANCE = 0.001


def bronze_rejected_lines(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed input lines and return their locations and rejection reasons."""
    tables = TableFolder(spark, data_dir)
    rejected_df = bronze.rejected_lines(
        tables.read("sensor_lines"), tables.read("label_lines")
    )
    return (
        Lake.at(spark, lake_dir)
        .bronze.publish("rejected_lines", rejected_df)
        .drop("line_text")
    )


def bronze_wide_table(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the bronze matrix with one column per sensor, and list each unit's null columns."""
    wide_df = bronze.to_wide_sensors(
        read_table(spark, data_dir, "raw_sensors"), "row_id"
    )
    published_df = Lake.at(spark, lake_dir).bronze.publish(bronze.WIDE_SENSORS, wide_df)
    sensor_columns = published_df.columns[1:]
    null_columns = filter_missing_sensors(
        col("readings"), array_literal(list(map(int, sensor_columns)), "int")
    )
    packed_df = published_df.select(
        "row_id", layout.pack_columns(sensor_columns).alias("readings")
    )
    return packed_df.withColumn("null_columns", null_columns.cast("array<string>"))


def silver_transform(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    max_missing: float = MAX_MISSING_RATIO,
    tolerance: float = 0.0,
    ts_format: str = DAY_FIRST,
) -> DataFrame:
    """Run the silver stage on the bronze tables, and return the silver table."""
    zone = Lake.at(spark, lake_dir).silver
    rules = CleaningRules(max_missing, tolerance, ts_format)
    silver.run_silver(TableFolder(spark, data_dir), zone, rules)
    return silver.packed(zone.read(silver.SILVER_DATA))


def approx_silver_transform(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    ts_format: str = DAY_FIRST,
) -> DataFrame:
    """Run the silver stage with approximate medians, computed in a single scan of the matrix."""
    return silver_transform(
        spark, data_dir, lake_dir, tolerance=MEDIAN_TOLERANCE, ts_format=ts_format
    )


def silver_sensor_map(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the mapping from each silver column to its bronze sensor and fill value."""
    sensor_map = SensorMap.fit(read_table(spark, data_dir, "raw_sensors"))
    return Lake.at(spark, lake_dir).silver.publish(
        silver.SENSOR_MAP, sensor_map.to_frame(spark)
    )


def silver_quality_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    ts_format: str = DAY_FIRST,
) -> DataFrame:
    """Publish quality metrics for cleaning the bronze tables, without writing the silver table."""
    tables = TableFolder(spark, data_dir)
    sensors = tables.read("raw_sensors")
    sensor_map = SensorMap.fit(sensors)
    units = silver.impute_and_join_labels(
        sensors, tables.read("raw_labels"), sensor_map, ts_format
    )
    quality_report = units.agg(*silver.quality_metrics(sensor_map))
    return Lake.at(spark, lake_dir).silver.publish(
        silver.QUALITY_REPORT, quality_report
    )


def silver_imputed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the imputed cells so they can be distinguished from measured values."""
    sensors = read_table(spark, data_dir, "raw_sensors")
    return get_imputed_cells(sensors, SensorMap.fit(sensors))


def silver_per_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean units with sensor selection and median imputation computed per tool."""
    cleaned_df = clean_per_group(read_table(spark, data_dir, "raw_sensors"), "tool_id")
    return cleaned_df.select("row_id", "tool_id", "kept_idx", "sensors")


def silver_append_frozen(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    baseline_end: datetime = BASELINE_END,
) -> DataFrame:
    """Append new units to the frozen silver table, using the baseline's sensors and medians."""
    sensors = read_table(spark, data_dir, "raw_sensors")
    in_baseline = loaded_before(baseline_end)
    zone = Lake.at(spark, lake_dir).silver
    if not zone.has(frozen_silver.FROZEN_DATA):
        frozen_silver.initialize_frozen_silver(zone, sensors.where(in_baseline))
    frozen_silver.append_units(zone, sensors.where(~in_baseline))
    frozen_df = zone.read(frozen_silver.FROZEN_DATA)
    sensor_array = layout.pack_columns(layout.get_sensor_columns(frozen_df)).alias(
        "sensors"
    )
    return frozen_df.select("row_id", "appended", sensor_array, "n_filled")


def silver_unpivot(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Unpivot the tested units to long format, one reading per row, and publish the result."""
    readings = layout.unpivot(read_table(spark, data_dir, "tested_units"))
    return Lake.at(spark, lake_dir).silver.publish("silver_readings", readings)


def gold_transform(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the gold stage on the tested units, and return the union of its three tables."""
    zone = Lake.at(spark, lake_dir).gold
    gold.run_gold(read_table(spark, data_dir, "tested_units"), zone)
    return gold.union_gold_tables(zone)


def gold_yield_by_month(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the percentage of passing units in each month."""
    monthly_yield = gold.yield_by_month(read_table(spark, data_dir, "tested_units"))
    return (
        Lake.at(spark, lake_dir)
        .gold.publish(gold.YIELD_BY_MONTH, monthly_yield)
        .orderBy("month")
    )


def gold_sensor_correlation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the sensors whose mean differs most between passing and failing units."""
    top_sensors = gold.top_mean_differences(read_table(spark, data_dir, "tested_units"))
    published_df = Lake.at(spark, lake_dir).gold.publish(
        gold.SENSOR_CORRELATION, top_sensors
    )
    return published_df.orderBy(
        desc_nulls_last("mean_difference"), length("sensor"), "sensor"
    )


def gold_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the one-row summary of all tested units."""
    summary_df = gold.summary(read_table(spark, data_dir, "tested_units"))
    return Lake.at(spark, lake_dir).gold.publish(gold.SUMMARY, summary_df)


def label_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    ts_format: str = DAY_FIRST,
) -> DataFrame:
    """Merge the label feed into the bronze labels, keeping each unit's latest result."""
    tables = TableFolder(spark, data_dir)
    zone = Lake.at(spark, lake_dir).bronze
    if not zone.has(label_merge.MERGED_LABELS):
        label_merge.initialize_merged_labels(zone, tables.read("raw_labels"), ts_format)
    label_merge.merge_labels(zone, tables.read("label_feed"), ts_format)
    return zone.read(label_merge.MERGED_LABELS).drop("month")


def reading_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge the reading feed into the bronze sensor matrix, cell by cell."""
    tables = TableFolder(spark, data_dir)
    zone = Lake.at(spark, lake_dir).bronze
    if not zone.has(reading_merge.MERGED_SENSORS):
        reading_merge.initialize_merged_sensors(zone, tables.read("raw_sensors"))
    reading_merge.merge_readings(zone, tables.read("reading_feed"))
    return reading_merge.summarize_merge(zone)


def gold_yield_incremental(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    ts_format: str = DAY_FIRST,
) -> DataFrame:
    """Incrementally update the stored monthly yield, batching results by arrival month."""
    tables = TableFolder(spark, data_dir)
    zone = Lake.at(spark, lake_dir).gold
    if not zone.has(incremental_yield.CURRENT_YIELD):
        incremental_yield.initialize_current_yield(
            zone, tables.read("raw_labels"), ts_format
        )
    incremental_yield.apply_label_feed(zone, tables.read("label_feed"), ts_format)
    return zone.read(incremental_yield.CURRENT_YIELD)
