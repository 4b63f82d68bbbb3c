"""Data quality audits for deliveries: file alignment, timestamp validity and duplicate units."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    dayofmonth,
    exists,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from sensorlake.functions.labels import yield_rate
from sensorlake.functions.readings import is_missing, nan_to_null
from sensorlake.functions.times import format_month, parse_test_time
from sensorlake.functions.tokens import has_tokens, tokens
from sensorlake.operators.joins import join_lookup
from sensorlake.operators.numbering import number_rows
from sensorlake.operators.parsing import drop_blank_lines
from sensorlake.scratch import checkpoint

PREVIEW_ROWS = 5


def first_rows(
    sensors: DataFrame, labels: DataFrame, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``count`` bronze units by ``row_id``, joined with their labels."""
    id_dfs = [
        df.select("row_id").orderBy("row_id").limit(count) for df in (sensors, labels)
    ]
    first_ids = sorted({row_id for (row_id,) in id_dfs[0].union(id_dfs[1]).collect()})[
        :count
    ]
    # Collecting the ids first lets Parquet predicate pushdown skip the readings of other units.
    id_filter = col("row_id").isin(first_ids)
    return (
        sensors.where(id_filter)
        .select("row_id", transform("readings", nan_to_null).alias("readings"))
        .join(
            labels.where(id_filter).select("row_id", "label", "ts_text"),
            "row_id",
            "full",
        )
        .orderBy("row_id")
    )


def audit_timestamps(labels: DataFrame) -> DataFrame:
    """Parse each label's test timestamp and assign it a validation status.

    A timestamp is ``ambiguous`` if a month-first parser would silently read it as a different
    date.
    """
    day = dayofmonth("tested_at")
    month = F.month("tested_at")
    status = (
        when(col("ts_text").isNull(), "absent")
        .when(col("tested_at").isNull(), "invalid")
        .when((day <= 12) & (day != month), "ambiguous")
        .otherwise("clear")
    )
    return labels.withColumn("tested_at", parse_test_time("ts_text")).select(
        "row_id",
        "tested_at",
        format_month("tested_at").alias("month"),
        status.alias("status"),
    )


def compute_yield_by_time_format(
    labels: DataFrame, ts_formats: Sequence[str]
) -> DataFrame:
    """Compute monthly yield per timestamp format, grouping unparseable rows under ``unread``."""
    parsed_timestamps = (
        struct(
            lit(fmt).alias("ts_format"), parse_test_time("ts_text", fmt).alias("time")
        )
        for fmt in ts_formats
    )
    return (
        labels.select("label", inline_outer(array(*parsed_timestamps)))
        .groupBy(
            "ts_format", coalesce(format_month("time"), lit("unread")).alias("month")
        )
        .agg(
            F.count("*").alias("n_units"),
            yield_rate(),
            F.min("time").alias("date_start"),
            F.max("time").alias("date_end"),
        )
    )


def alignment_audit(sensor_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Check each delivery for matching file row counts and a consistent sensor line width."""
    is_sensor = col("is_sensor")
    n_tokens = col("n_tokens")
    line = col("line_text")
    # Blank lines count towards neither file. Pre-aggregate each delivery to one row per line width
    # to keep the window partitions small.
    counts_by_width = (
        _union_sensor_and_label_lines(sensor_lines, label_lines)
        .withColumn("is_sensor", when(has_tokens(line), is_sensor))
        .withColumn("n_tokens", when(is_sensor, size(tokens(line))))
        .groupBy("delivery_id", "is_sensor", "n_tokens")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )
    first_width = min_by(n_tokens, when(is_sensor, col("first_line_no")))

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_lines")).otherwise(0))

    row_count_diff = count_lines_where(is_sensor) - count_lines_where(~is_sensor)
    return (
        counts_by_width.withColumn(
            "width", first_width.over(Window.partitionBy("delivery_id"))
        )
        .groupBy("delivery_id")
        .agg(
            count_lines_where(is_sensor).alias("n_sensor_rows"),
            count_lines_where(~is_sensor).alias("n_label_rows"),
            F.abs(row_count_diff).alias("n_unmatched"),
            F.max("width").alias("width"),
            count_lines_where(n_tokens < col("width")).alias("n_short"),
            count_lines_where(n_tokens > col("width")).alias("n_wide"),
            when(row_count_diff > 0, "labels_short")
            .when(row_count_diff < 0, "sensors_short")
            .otherwise("aligned")
            .alias("status"),
        )
    )


def join_by_position(sensor_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Pair each delivery's n-th sensor line with its n-th label line.

    ``row_no`` is the position within the delivery, and ``row_id`` is a consecutive id across all
    deliveries. If one file is shorter, its line number is null for the unmatched rows.
    """
    is_sensor = col("is_sensor")
    line_no = col("line_no")
    # Sorting scans its input twice, so drop the text column and checkpoint first.
    lines = checkpoint(
        drop_blank_lines(_union_sensor_and_label_lines(sensor_lines, label_lines)).drop(
            "line_text"
        )
    )
    pairs = (
        number_rows(lines, ["delivery_id", "is_sensor"], ["line_no"], "row_no")
        .groupBy("delivery_id", "row_no")
        .agg(
            F.max(when(is_sensor, line_no)).alias("sensor_line_no"),
            F.max(when(~is_sensor, line_no)).alias("label_line_no"),
        )
    )
    pair_counts = lines.groupBy("delivery_id").agg(
        greatest(count_if(is_sensor), count_if(~is_sensor)).alias("n_pairs")
    )
    offset = F.sum("n_pairs").over(Window.orderBy("delivery_id")) - col("n_pairs")
    offsets = pair_counts.select("delivery_id", offset.alias("offset"))
    row_id = (col("offset") + col("row_no")).alias("row_id")
    return join_lookup(pairs, offsets, ["delivery_id"]).select(row_id, *pairs.columns)


def find_duplicate_units(sensors: DataFrame) -> DataFrame:
    """Return units whose readings duplicate those of a unit with a lower ``row_id``.

    Hundreds of readings won't match by chance, so these units were most likely delivered twice.
    Units are compared by fingerprint to avoid shuffling readings. Units with no readings are
    ignored.
    """
    fingerprints = checkpoint(compute_unit_fingerprints(sensors)).where(
        col("fingerprint").isNotNull()
    )
    duplicate_groups = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("n_alike"))
        .where(col("n_alike") > 1)
    )
    return (
        join_lookup(fingerprints, duplicate_groups, ["fingerprint"], row_bytes=128)
        .where(col("row_id") > col("first_row_id"))
        .select("row_id", "first_row_id", "n_alike")
    )


def compute_unit_fingerprints(sensors: DataFrame) -> DataFrame:
    """Return ``row_id`` and a 128-bit hash of its non-missing readings, or null if it has none."""

    def to_indexed_reading(value: Column, idx: Column) -> Column:
        # Hashing skips nulls, so include each reading's index. Adding zero normalizes -0.0 to 0.0.
        return when(~is_missing(value), struct(idx, value + 0.0))

    left_hash, right_hash = (
        xxhash64(lit(salt), "placed").alias(salt) for salt in ("left", "right")
    )
    fingerprint = when(exists("placed", isnotnull), struct(left_hash, right_hash))
    units = sensors.select(
        "row_id", transform("readings", to_indexed_reading).alias("placed")
    )
    return units.select("row_id", fingerprint.alias("fingerprint"))


def _union_sensor_and_label_lines(
    sensor_lines: DataFrame, label_lines: DataFrame
) -> DataFrame:
    sensors = sensor_lines.withColumn("is_sensor", lit(True))
    return sensors.unionByName(label_lines.withColumn("is_sensor", lit(False)))
