"""The bronze stage: ingest delivered text files into typed tables and quarantine invalid lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
    zeroifnull,
)

from sensorlake.concurrency import run_concurrently
from sensorlake.functions.times import DAY_FIRST, is_invalid_time
from sensorlake.functions.tokens import parse_time_text
from sensorlake.operators import parsing
from sensorlake.operators.joins import join_lookup
from sensorlake.reports import log_report
from sensorlake.sources.text_files import (
    list_deliveries,
    loading_files,
    read_delivery_files,
)
from sensorlake.sources.zones import Release, Zone

RAW_SENSORS = "raw_sensors"
RAW_LABELS = "raw_labels"
REJECTED_SENSOR_LINES = "rejected_sensor_lines"
REJECTED_LABEL_LINES = "rejected_label_lines"
DELIVERY_STATUSES = "delivery_verdicts"
WIDE_SENSORS = "raw_sensors_wide"


def run_bronze(
    bronze: Zone,
    sensor_path: str | None = None,
    label_path: str | None = None,
    **notes: str | int,
) -> None:
    """Overwrite the bronze and quarantine tables for each file type whose path is given."""
    loaders = ((_load_sensors, sensor_path), (_load_labels, label_path))
    with loading_files(bronze.spark), bronze.release(**notes) as release:
        run_concurrently(
            bronze.spark,
            *(partial(load, release, path) for load, path in loaders if path),
        )


def run_strict_bronze(
    bronze: Zone,
    sensor_path: str,
    label_path: str,
    ts_format: str = DAY_FIRST,
    **notes: str | int,
) -> None:
    """Like ``run_bronze``, but load only deliveries with no validation errors in either file.

    An error is a rejected line, or a label line whose timestamp is present but invalid. The
    ``delivery_verdicts`` table records which deliveries were loaded.
    """
    spark = bronze.spark
    ts_text = parse_time_text(col("line_text"))
    invalid_time_reason = when(is_invalid_time(ts_text, ts_format), "invalid_time")
    with loading_files(spark), bronze.release(**notes) as release:
        deliveries = list_deliveries(spark, sensor_path).union(
            list_deliveries(spark, label_path)
        )
        sensors, labels = validate_files(spark, sensor_path, label_path)
        labels = labels.withColumn("reason", coalesce("reason", invalid_time_reason))
        release.replace(
            DELIVERY_STATUSES, _compute_delivery_statuses(deliveries, sensors, labels)
        )
        statuses = release.read(DELIVERY_STATUSES).select("delivery_id", "loaded")
        n_deliveries = statuses.count()

        def filter_loaded_or_rejected(lines: DataFrame) -> DataFrame:
            with_status = join_lookup(
                lines, statuses, ["delivery_id"], n_rows=n_deliveries
            )
            return with_status.where(col("loaded") | col("reason").isNotNull())

        run_concurrently(
            spark,
            lambda: write_sensor_lines(release, filter_loaded_or_rejected(sensors)),
            lambda: write_label_lines(release, filter_loaded_or_rejected(labels)),
        )
    log_report(
        "refused deliveries", release.read(DELIVERY_STATUSES).where(~col("loaded"))
    )


def validate_files(
    spark: SparkSession, sensor_path: str, label_path: str
) -> list[DataFrame]:
    """Return the numbered, validated sensor lines and label lines, in that order."""
    return run_concurrently(
        spark,
        lambda: parsing.validate_sensor_files(read_delivery_files(spark, sensor_path)),
        lambda: parsing.validate_label_files(read_delivery_files(spark, label_path)),
    )


def write_sensor_lines(
    release: Release, validated: DataFrame, append: bool = False
) -> None:
    """Write accepted lines to the sensor table and quarantine rejected lines, in one pass."""
    tables = {
        RAW_SENSORS: parsing.sensor_value_columns(),
        REJECTED_SENSOR_LINES: parsing.sensor_error_columns(),
    }
    _write_lines(release, validated, tables, append)


def write_label_lines(release: Release, validated: DataFrame) -> None:
    tables = {
        RAW_LABELS: parsing.label_value_columns(),
        REJECTED_LABEL_LINES: parsing.label_error_columns(),
    }
    _write_lines(release, validated, tables, append=False)


def to_wide_sensors(sensors: DataFrame, *keys: str) -> DataFrame:
    """Return ``keys`` and one column per sensor (``0, 1, ...``), with missing readings as null."""
    (width,) = sensors.agg(zeroifnull(F.max(size("readings")))).first()
    sensor_exprs = (
        f"nanvl(get(readings, {idx}), null) as `{idx}`" for idx in range(width)
    )
    return sensors.selectExpr(*keys, *sensor_exprs)


def summarize_strict_load(bronze: Zone) -> DataFrame:
    """Return each delivery's load status and its row counts in the bronze tables."""
    snapshot = bronze.latest()

    def read_tagged_rows(table: str) -> DataFrame:
        return snapshot.read(table).select("delivery_id", lit(table).alias("table"))

    def count_rows(table: str) -> Column:
        return count_if(col("table") == table)

    return (
        snapshot.read(DELIVERY_STATUSES)
        .unionByName(
            read_tagged_rows(RAW_SENSORS).union(read_tagged_rows(RAW_LABELS)),
            allowMissingColumns=True,
        )
        .groupBy("delivery_id")
        .agg(
            F.max("loaded").alias("loaded"),
            F.max("n_faults").alias("n_faults"),
            count_rows(RAW_SENSORS).alias("n_sensor_rows"),
            count_rows(RAW_LABELS).alias("n_label_rows"),
        )
    )


def rejected_lines(sensor_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Return the lines a load would reject, given tables of ``delivery_id, line_no, line_text``."""
    sensors = parsing.get_rejected_sensor_lines(
        parsing.validate_sensor_lines(sensor_lines), "line_no"
    )
    labels = parsing.get_rejected_label_lines(
        parsing.validate_label_lines(label_lines), "line_no"
    )
    return sensors.select(lit("sensors").alias("file_kind"), "*").unionByName(
        labels.select(lit("labels").alias("file_kind"), "*"), allowMissingColumns=True
    )


def _compute_delivery_statuses(
    deliveries: DataFrame, sensors: DataFrame, labels: DataFrame
) -> DataFrame:
    return (
        sensors.select("delivery_id", "reason")
        .union(labels.select("delivery_id", "reason"))
        .unionByName(deliveries, allowMissingColumns=True)
        .groupBy("delivery_id")
        .agg((count("reason") == 0).alias("loaded"), count("reason").alias("n_faults"))
    )


def _load_sensors(release: Release, path: str) -> None:
    lines = read_delivery_files(release.zone.spark, path)
    write_sensor_lines(release, parsing.validate_sensor_files(lines))


def _load_labels(release: Release, path: str) -> None:
    lines = read_delivery_files(release.zone.spark, path)
    write_label_lines(release, parsing.validate_label_files(lines))


def _write_lines(
    release: Release,
    validated: DataFrame,
    tables: dict[str, dict[str, Column]],
    append: bool,
) -> None:
    """Route lines to two tables. ``tables`` maps names to columns: accepted, then rejected."""
    (accepted_table, value_cols), (rejected_table, error_cols) = tables.items()
    is_accepted = col("reason").isNull()
    position_cols = ["delivery_id", "row_no"]
    error_cols = {"file_path": col("file_path")} | error_cols
    lines = validated.select(
        *position_cols,
        *(when(is_accepted, expr).alias(name) for name, expr in value_cols.items()),
        *(when(~is_accepted, expr).alias(name) for name, expr in error_cols.items()),
        when(is_accepted, accepted_table).otherwise(rejected_table).alias("table"),
    )
    release.write_divided(
        lines,
        {
            accepted_table: [*position_cols, *value_cols],
            rejected_table: [*position_cols, *error_cols],
        },
        append,
    )
