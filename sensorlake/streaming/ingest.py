"""Streaming ingestion into the bronze and silver layers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count, lit, size, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from sensorlake.functions.times import DAY_FIRST, parse_test_time
from sensorlake.operators import parsing
from sensorlake.operators.cleaning import SensorMap
from sensorlake.operators.layout import unpack_sensor_array
from sensorlake.plans.bronze import (
    RAW_SENSORS,
    REJECTED_SENSOR_LINES,
    write_sensor_lines,
)
from sensorlake.plans.silver import SILVER_DATA
from sensorlake.scratch import spill
from sensorlake.sources.tables import local_table
from sensorlake.sources.text_files import loading_files
from sensorlake.sources.zones import Release, Zone
from sensorlake.streaming.sinks import write_stream_to_zone

# Maximum difference between the load times of a unit and its label.
JOIN_WINDOW = timedelta(hours=168)

PENDING_UNITS = "waiting_units"
PENDING_LABELS = "waiting_labels"

_TOTALS_SCHEMA = "delivery_id bigint, n_accepted bigint, n_rejected bigint, n_missing bigint, last_row_no bigint"


def ingest_sensor_files(lines: DataFrame, zone: Zone) -> DataStreamWriter:
    """Append deliveries from ``stream_delivery_files`` to the bronze and quarantine tables.

    A delivery must arrive atomically, as one file or a folder moved into place, because its lines
    are numbered within a single micro-batch. Its splits are still read in parallel.
    """

    def ingest_batch(batch_df: DataFrame, release: Release) -> None:
        with loading_files(batch_df.sparkSession):
            write_sensor_lines(
                release, parsing.validate_sensor_files(batch_df), append=True
            )

    return write_stream_to_zone(lines, zone, ingest_batch)


def compute_delivery_totals(zone: Zone) -> DataFrame:
    """Count accepted rows, rejected lines and missing cells per delivery in the stored tables."""
    snapshot = zone.latest()
    if RAW_SENSORS not in snapshot.tables:
        return local_table(zone.spark, [], _TOTALS_SCHEMA)
    n_nulls = size("readings") - size(array_compact("readings"))
    accepted = snapshot.read(RAW_SENSORS).select(
        "delivery_id", "row_no", n_nulls.alias("n_nulls")
    )
    rejected = snapshot.read(REJECTED_SENSOR_LINES).select("delivery_id", "reason")
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("delivery_id")
        .agg(
            count("row_no").alias("n_accepted"),
            count("reason").alias("n_rejected"),
            zeroifnull(F.sum("n_nulls")).alias("n_missing"),
            F.max("row_no").alias("last_row_no"),
        )
    )


def join_into_silver(
    sensors: DataFrame,
    labels: DataFrame,
    sensor_map: SensorMap,
    zone: Zone,
    join_window: timedelta = JOIN_WINDOW,
    ts_format: str = DAY_FIRST,
) -> DataStreamWriter:
    """Append a cleaned unit to silver once its readings and its label have both been loaded.

    Both must be loaded within ``join_window`` of each other. Unmatched rows are buffered in a
    pending table until their match arrives, so files may arrive in any order and in batches of any
    size. No state is retained for units that have already been matched.
    """
    units = sensors.select(
        "row_id",
        sensor_map.filled().alias("sensors"),
        col("loaded_at").alias("unit_loaded"),
    )
    parsed_labels = labels.select(
        "row_id",
        "label",
        parse_test_time("ts_text", ts_format).alias("tested_at"),
        col("loaded_at").alias("label_loaded"),
    )
    unit_loaded = col("unit_loaded")
    label_loaded = col("label_loaded")
    max_gap = lit(join_window)

    def join_batch(batch_df: DataFrame, release: Release) -> None:
        def union_with_pending(table: str, columns: list[str]) -> DataFrame:
            new_rows = spilled_batch.select(columns).dropna(subset=columns[-1])
            return (
                new_rows.union(release.read(table))
                if table in release.tables
                else new_rows
            )

        spilled_batch = spill(batch_df)
        join_sides = {
            PENDING_UNITS: units.columns,
            PENDING_LABELS: parsed_labels.columns,
        }
        all_units, all_labels = (
            union_with_pending(*side) for side in join_sides.items()
        )
        joined = spill(all_units.join(all_labels, "row_id", "full"))
        matched = joined.where(
            label_loaded.between(unit_loaded - max_gap, unit_loaded + max_gap)
        ).select(
            "row_id", lit(True).alias("has_readings"), "sensors", "label", "tested_at"
        )
        release.append(
            SILVER_DATA, unpack_sensor_array(matched, "sensors", len(sensor_map))
        )
        release.replace_all(
            {
                PENDING_UNITS: joined.where(label_loaded.isNull()).select(
                    units.columns
                ),
                PENDING_LABELS: joined.where(unit_loaded.isNull()).select(
                    parsed_labels.columns
                ),
            }
        )

    return write_stream_to_zone(
        units.unionByName(parsed_labels, allowMissingColumns=True), zone, join_batch
    )
