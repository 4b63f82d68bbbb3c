"""Streaming monitors for yield, missing values and sensor readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    broadcast,
    col,
    count_if,
    current_timestamp,
    lit,
    to_date,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from sensorlake.functions.labels import has_result, percentage, result_counts
from sensorlake.functions.readings import is_missing, nan_to_null
from sensorlake.functions.times import (
    DAY_FIRST,
    as_event_time,
    format_month,
    parse_test_time,
)
from sensorlake.monitoring.limits import LIMIT_SIGMAS
from sensorlake.monitoring.shifts import class_means_by_sensor_name
from sensorlake.operators.cleaning import MAX_MISSING_RATIO
from sensorlake.operators.layout import SensorMatrix, explode_cells
from sensorlake.operators.moments import compute_class_means
from sensorlake.scratch import checkpoint
from sensorlake.sources.zones import Release, Zone
from sensorlake.streaming.sinks import write_stream_to_zone

TESTS_BY_MONTH = "tests_by_month"
MISSING_RATIOS = "missing_ratios"
CLASS_MEANS = "class_means"
DAILY_READINGS = "daily_readings"
QUARANTINED_READINGS = "set_aside_readings"
LIMIT_ALERTS = "limit_alerts"

# Readings that take longer than this to arrive are excluded from the daily summaries.
ALLOWED_LATENESS = timedelta(hours=24)


def deduplicate_messages(
    feed: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Drop duplicate messages from a stream that uses the ``update`` output mode.

    ``dropDuplicates`` would send every duplicate of a hot key to a single task. Grouping partially
    aggregates duplicates before the shuffle, and emits each group only in its first micro-batch.

    By default state is retained for every message, which is correct for any arrival order. If the
    feed is ordered by ``received_at`` to within ``watermark_delay``, older state is evicted: a
    duplicate carries the original arrival time, so the watermark drops it.
    """
    messages = feed.withColumn("batch_time", current_timestamp())
    if watermark_delay is not None:
        arrival = as_event_time(col("received_at"))
        messages = messages.withColumn("arrival", arrival).withWatermark(
            "arrival", watermark_delay
        )
    return (
        messages.groupBy(messages.drop("batch_time").columns)
        .agg(F.min("batch_time").alias("first_seen"))
        .where(col("first_seen") == current_timestamp())
        .select(feed.columns)
    )


def track_monthly_yield(
    feed: DataFrame,
    zone: Zone,
    watermark_delay: str | None = None,
    ts_format: str = DAY_FIRST,
) -> DataStreamWriter:
    """Maintain monthly test counts and yield. Retests count as separate tests."""
    month = format_month(parse_test_time("ts_text", ts_format)).alias("month")
    messages = feed.select("message_id", "received_at", "label", month).dropna(
        subset="month"
    )

    def merge_batch(batch_df: DataFrame, release: Release) -> None:
        counts = batch_df.groupBy("month").agg(*result_counts(total="n_tests"))
        if TESTS_BY_MONTH in release.tables:
            combined = counts.union(release.read(TESTS_BY_MONTH).select(counts.columns))
            counts = combined.groupBy("month").sum().toDF(*counts.columns)
        monthly_yield = counts.withColumn(
            "yield_rate_pct", percentage("n_pass", "n_tests")
        )
        release.replace(TESTS_BY_MONTH, monthly_yield)

    return write_stream_to_zone(
        deduplicate_messages(messages, watermark_delay), zone, merge_batch, "update"
    )


def track_missing_ratios(
    sensors: DataFrame, zone: Zone, max_missing_ratio: float = MAX_MISSING_RATIO
) -> DataStreamWriter:
    """Maintain each sensor's missing ratio and whether cleaning would retain the sensor."""
    # Prepend a sentinel reading to every unit so the same aggregation also counts the units.
    with_sentinel = sensors.select(array_prepend("readings", 0.0).alias("readings"))
    present_counts = (
        explode_cells(with_sentinel)
        .groupBy((col("sensor_idx") - 1).alias("sensor_idx"))
        .agg(count_if(~is_missing(col("value"))).alias("n_present"))
    )

    def overwrite_ratios(batch_df: DataFrame, release: Release) -> None:
        counts = checkpoint(batch_df)
        n_units = lit(counts.agg(F.max("n_present")).first()[0]).cast("bigint")
        n_missing = n_units - col("n_present")
        ratios = counts.where(col("sensor_idx") >= 0).select(
            "sensor_idx",
            n_units.alias("n_units"),
            n_missing.alias("n_missing"),
            (n_missing / n_units).alias("null_ratio"),
            (n_missing / n_units < max_missing_ratio).alias("kept"),
        )
        release.replace(MISSING_RATIOS, ratios)

    return write_stream_to_zone(present_counts, zone, overwrite_ratios, "complete")


def track_class_means(units: DataFrame, zone: Zone) -> DataStreamWriter:
    """Maintain each sensor's pass and fail means from a stream of wide-format rows."""
    matrix = SensorMatrix.of(units).where(has_result())

    def overwrite_means(batch_df: DataFrame, release: Release) -> None:
        release.replace(CLASS_MEANS, class_means_by_sensor_name(batch_df, matrix))

    return write_stream_to_zone(
        compute_class_means(matrix.cells("label")), zone, overwrite_means, "complete"
    )


def track_daily_readings(
    feed: DataFrame,
    zone: Zone,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    watermark_delay: str | None = None,
) -> DataStreamWriter:
    """Maintain summaries by sensor and measurement day, quarantining late or invalid readings.

    Lateness is computed from each message's own timestamps, so results don't depend on feed order
    or batch boundaries. A batch rewrites only the affected month partitions. Set
    ``watermark_delay`` only if the feed stays within it: older messages are treated as duplicates.
    """
    quarantine_reason = (
        when(col("sensor_idx").isNull(), "no_sensor")
        .when(col("measured_at").isNull(), "no_time")
        .when(col("received_at") > col("measured_at") + lit(allowed_lateness), "late")
    )

    def merge_batch(batch_df: DataFrame, release: Release) -> None:
        messages = checkpoint(batch_df)
        release.append(QUARANTINED_READINGS, messages.where(col("reason").isNotNull()))
        summaries = _to_daily_summaries(messages.where(col("reason").isNull()))
        months = [month for (month,) in summaries.select("month").distinct().collect()]
        if DAILY_READINGS in release.tables:
            summaries = summaries.unionByName(release.read(DAILY_READINGS, months))
        release.replace_partitions(
            DAILY_READINGS, _merge_summaries(summaries), "month", months
        )

    flagged = deduplicate_messages(feed, watermark_delay).withColumn(
        "reason", quarantine_reason
    )
    return write_stream_to_zone(flagged, zone, merge_batch, "update")


def emit_limit_alerts(
    feed: DataFrame,
    limits: DataFrame,
    zone: Zone,
    sigmas: float = LIMIT_SIGMAS,
    watermark_delay: str | None = None,
) -> DataStreamWriter:
    """Append one alert per reading more than ``sigmas`` standard deviations from the sensor mean.

    ``limits`` has one row of ``sensor_idx, mean, std`` per sensor. Deduplication runs after the
    filter, so state is retained only for alerts.
    """
    z_score = (nan_to_null(col("reading")) - col("mean")) / col("std")
    violations = (
        feed.join(broadcast(limits), "sensor_idx")
        .withColumn("score", z_score)
        .where(F.abs("score") > sigmas)
        .select("message_id", "row_id", "sensor_idx", "reading", "score", "received_at")
    )
    alerts = deduplicate_messages(violations, watermark_delay).drop("received_at")

    def append_alerts(batch_df: DataFrame, release: Release) -> None:
        release.append(LIMIT_ALERTS, batch_df)

    return write_stream_to_zone(alerts, zone, append_alerts, "update")


def _to_daily_summaries(messages: DataFrame) -> DataFrame:
    """Convert each message to a partial daily summary covering only that message."""
    reading = nan_to_null(col("reading"))
    return messages.select(
        format_month("measured_at").alias("month"),
        "sensor_idx",
        to_date("measured_at").alias("measured_day"),
        lit(1).alias("n_messages"),
        reading.isNull().cast("int").alias("n_missing"),
        *(reading.alias(name) for name in ("mean", "min_value", "max_value")),
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    n_present = col("n_messages") - col("n_missing")
    return summaries.groupBy("month", "sensor_idx", "measured_day").agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_missing").alias("n_missing"),
        try_divide(F.sum(col("mean") * n_present), F.sum(n_present)).alias("mean"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
