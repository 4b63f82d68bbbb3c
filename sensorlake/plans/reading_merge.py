"""Upsert late-arriving and repeated measurements into individual cells of the sensor matrix.

Alongside ``readings``, each row of the merged table has ``merged_cells``, which records the source
message of each updated cell and whether the cell was originally missing. This allows batches to
arrive out of order. The table is partitioned by load month, and only partitions with a changed
unit are rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    get,
    greatest,
    map_filter,
    map_from_entries,
    map_zip_with,
    size,
    struct,
    transform,
    when,
)

from sensorlake.functions.literals import positions
from sensorlake.functions.readings import is_missing, reading_at
from sensorlake.functions.times import format_month
from sensorlake.operators.joins import broadcast_if_small, join_lookup
from sensorlake.operators.layout import repartition_if_small
from sensorlake.plans.quarantine import quarantine_messages
from sensorlake.scratch import checkpoint
from sensorlake.sources.zones import Zone

MERGED_SENSORS = "merged_sensors"
REJECTED_READING_MESSAGES = "rejected_reading_messages"

_BYTES_PER_UPDATE = 128
_WIDTH_METADATA_KEY = "merged_sensors_width"
_MESSAGE_TYPE = (
    "struct<measured_at: timestamp_ntz, message_id: bigint, reading: double>"
)
_MERGED_CELLS_TYPE = f"map<int, struct<message: {_MESSAGE_TYPE}, was_missing: boolean>>"


def initialize_merged_sensors(bronze: Zone, raw_sensors: DataFrame) -> None:
    """Overwrite the merged table with the raw sensor matrix, padding every row to full width."""
    width = raw_sensors.agg(F.max(size("readings"))).first()[0] or 0
    padded_df = repartition_if_small(raw_sensors).withColumns(
        {
            "readings": transform(
                positions(width), lambda i: reading_at(col("readings"), i)
            ),
            "merged_cells": create_map().cast(_MERGED_CELLS_TYPE),
            "load_month": format_month("loaded_at"),
        }
    )
    with bronze.release(**{_WIDTH_METADATA_KEY: width}) as release:
        release.replace(MERGED_SENSORS, padded_df, partition_by="load_month")


def merge_readings(bronze: Zone, messages: DataFrame) -> None:
    """Upsert a reading feed batch. Idempotent and independent of batch order.

    Each cell keeps the most recently measured reading. Ties go to the higher message id.
    """
    with bronze.release() as release:
        matched_units = checkpoint(
            release.read(MERGED_SENSORS)
            .select("row_id", "load_month")
            .join(messages.groupBy("row_id").count(), "row_id")
        )
        months, n_units, n_messages = matched_units.agg(
            collect_set("load_month"), count("*"), F.sum("count")
        ).first()
        messages_with_month = join_lookup(
            messages, matched_units.drop("count"), ["row_id"], "left", n_rows=n_units
        )
        flagged_messages = messages_with_month.withColumn(
            "reason", _rejection_reason(release.notes[_WIDTH_METADATA_KEY])
        )
        if months:
            updates = _get_latest_updates(
                flagged_messages.where(col("reason").isNull())
            )
            units = release.read(MERGED_SENSORS, months)
            merged_df = _apply_updates(
                units, broadcast_if_small(updates, n_messages * _BYTES_PER_UPDATE)
            )
            release.replace_partitions(MERGED_SENSORS, merged_df, "load_month", months)
        quarantine_messages(
            release, REJECTED_READING_MESSAGES, flagged_messages.drop("load_month")
        )


def summarize_merge(bronze: Zone) -> DataFrame:
    """Return each unit's readings, with counts of merged cells and backfilled missing values."""
    backfilled_cells = map_filter("merged_cells", lambda _, cell: cell["was_missing"])
    return bronze.read(MERGED_SENSORS).select(
        "row_id",
        "readings",
        size("merged_cells").alias("n_merged"),
        size(backfilled_cells).alias("n_gaps_closed"),
    )


def _rejection_reason(width: int) -> Column:
    sensor_idx = col("sensor_idx")
    return (
        when(col("load_month").isNull(), "unknown_unit")
        .when(sensor_idx.isNull() | ~sensor_idx.between(0, width - 1), "unknown_sensor")
        .when(col("measured_at").isNull(), "no_time")
        .when(is_missing(col("reading")), "no_reading")
    )


def _get_latest_updates(valid_messages: DataFrame) -> DataFrame:
    """Build a per-unit map of each cell's latest message, bounded in size by the matrix width."""
    return (
        valid_messages.groupBy("row_id", "sensor_idx")
        .agg(F.max(struct("measured_at", "message_id", "reading")).alias("message"))
        .groupBy("row_id")
        .agg(
            map_from_entries(collect_list(struct("sensor_idx", "message"))).alias(
                "offers"
            )
        )
    )


def _apply_updates(units: DataFrame, updates: DataFrame) -> DataFrame:
    def merge_cell(sensor_idx: Column, cell: Column, update: Column) -> Column:
        was_missing = coalesce(
            cell["was_missing"], get("readings", sensor_idx).isNull()
        )
        return struct(
            greatest(cell["message"], update).alias("message"),
            was_missing.alias("was_missing"),
        )

    def resolve_reading(stored_reading: Column, sensor_idx: Column) -> Column:
        return coalesce(
            col("merged_cells")[sensor_idx]["message"]["reading"], stored_reading
        )

    merged_cells = coalesce(
        map_zip_with("merged_cells", "offers", merge_cell), "merged_cells"
    )
    return (
        units.join(updates, "row_id", "left")
        .withColumn("merged_cells", merged_cells)
        .withColumn("readings", transform("readings", resolve_reading))
        .select(units.columns)
    )
