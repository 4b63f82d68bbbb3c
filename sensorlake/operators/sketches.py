"""Approximate per-sensor quantiles, computed in one scan that shuffles only sketches.

By default, a Spark task holds sketches for 128 groups before falling back to sort-based
aggregation, which sorts its remaining rows on disk. To avoid this, each group covers a *strip* of
adjacent sensors, with one sketch per sensor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    get,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
)

from sensorlake.functions.readings import nan_to_null
from sensorlake.operators.layout import first_sensor_idx
from sensorlake.operators.quantiles import approx_quantile

STRIP_WIDTH = 32


def compute_approx_quantiles(
    packed: DataFrame,
    keys: Sequence[str],
    probabilities: float | Sequence[float],
    tolerance: float,
) -> DataFrame:
    """Compute the non-missing count ``n`` and quantile ``estimate`` per group and ``sensor_idx``.

    Accepts the packed or bands layout. Sensors with no readings in a group are omitted from it.
    """
    strip_starts = sequence(
        lit(0), greatest(size("readings") - 1, lit(0)), lit(STRIP_WIDTH)
    )
    start = col("start")
    value_cols = {
        f"value_{offset}": nan_to_null(get("readings", start + offset))
        for offset in range(STRIP_WIDTH)
    }

    def summarize(col_name: str) -> Column:
        estimate = approx_quantile(probabilities, tolerance, col_name)
        return struct(count(col_name).alias("n"), estimate.alias("estimate"))

    return (
        packed.withColumn("start", explode_outer(strip_starts))
        .withColumns(value_cols | {"first": first_sensor_idx(packed) + start})
        .groupBy(*keys, "first")
        .agg(array(*map(summarize, value_cols)).alias("summaries"))
        .select(*keys, "first", posexplode_outer("summaries").alias("place", "summary"))
        .select(*keys, (col("first") + col("place")).alias("sensor_idx"), "summary.*")
        .where(col("n") > 0)
    )
