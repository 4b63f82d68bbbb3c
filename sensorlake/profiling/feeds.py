"""Profiles of the plant's feeds: arrival latency and measurement repeatability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    unix_micros,
    var_pop,
)

from sensorlake.functions.labels import percentage
from sensorlake.functions.readings import is_missing
from sensorlake.functions.times import DAY_FIRST, as_event_time, parse_test_time
from sensorlake.operators.quantiles import compute_exact_quantiles
from sensorlake.scratch import checkpoint

DELAY_QUANTILES = {
    "p50_hours": 0.5,
    "p90_hours": 0.9,
    "p99_hours": 0.99,
    "max_hours": 1.0,
}

_MICROSECONDS_PER_HOUR = 3.6e9


def profile_feed_delays(
    label_feed: DataFrame, reading_feed: DataFrame, ts_format: str = DAY_FIRST
) -> DataFrame:
    """Compute exact quantiles of the delay in hours from event time to arrival, for each feed.

    These show how much late data a watermark would drop. Messages without a valid timestamp are
    excluded.
    """

    def compute_delays(
        feed_name: str, feed: DataFrame, event_time: Column
    ) -> DataFrame:
        start, end = (
            unix_micros(as_event_time(ts)) for ts in (event_time, col("received_at"))
        )
        delay_hours = (end - start) / _MICROSECONDS_PER_HOUR
        return feed.select(
            lit(feed_name).alias("feed"), "message_id", delay_hours.alias("value")
        )

    label_delays = compute_delays(
        "labels", label_feed, parse_test_time("ts_text", ts_format)
    )
    reading_delays = compute_delays("readings", reading_feed, col("measured_at"))
    delays = checkpoint(
        label_delays.union(reading_delays).dropna().distinct().drop("message_id")
    )
    return compute_exact_quantiles(delays, ["feed"], DELAY_QUANTILES).withColumnRenamed(
        "n", "n_messages"
    )


def compute_repeatability(reading_feed: DataFrame) -> DataFrame:
    """Compute how much of each sensor's variation in the feed is measurement noise.

    ``repeat_std`` is the pooled within-unit standard deviation, and ``noise_pct`` expresses it as a
    percentage of the overall standard deviation. A gauge above 30% is commonly considered
    unacceptable.
    """
    n = col("n")
    degrees_of_freedom = F.sum(col("n") - 1)
    readings = (
        reading_feed.where(~is_missing(col("reading")))
        .select("message_id", "row_id", "sensor_idx", "reading")
        .dropna()
        .distinct()
    )
    overall_stats = readings.groupBy("sensor_idx").agg(
        stddev_samp("reading").alias("overall_std")
    )
    return (
        readings.groupBy("sensor_idx", "row_id")
        .agg(count("*").alias("n"), var_pop("reading").alias("variance"))
        .groupBy("sensor_idx")
        .agg(
            count_if(n > 1).alias("n_repeated_units"),
            sqrt(try_divide(F.sum(n * col("variance")), degrees_of_freedom)).alias(
                "repeat_std"
            ),
        )
        .join(overall_stats, "sensor_idx")
        .withColumn("noise_pct", percentage("repeat_std", "overall_std"))
    )
