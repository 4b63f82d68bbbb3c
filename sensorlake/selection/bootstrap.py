"""Bootstrap confidence intervals for the largest pass/fail mean differences."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    percentile,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from sensorlake.functions.labels import FAIL, PASS, has_result, is_fail
from sensorlake.functions.literals import array_literal
from sensorlake.functions.readings import is_missing
from sensorlake.operators.blocks import to_list_array, to_matrix, to_vector
from sensorlake.operators.layout import SensorMatrix
from sensorlake.operators.moments import compute_class_means, select_top_sensors
from sensorlake.plans.gold import N_TOP_SENSORS

REPLICATES = 2000
CONFIDENCE_LEVEL = 0.95
# The expected number of units that one task resamples at a time.
STRATUM_SIZE = 2048

_REPLICATES_PER_DRAW = 50


def bootstrap_mean_shift_intervals(
    units_df: DataFrame,
    top_n: int = N_TOP_SENSORS,
    confidence: float = CONFIDENCE_LEVEL,
    replicates: int = REPLICATES,
) -> DataFrame:
    """Compute bootstrap confidence intervals for the top sensors' fail mean minus pass mean.

    Returns ``sensor, difference, low_bound, high_bound``.

    Each class is hashed into strata. Each replicate's draws are allocated to the strata
    multinomially and then sampled within them, which is equivalent to sampling the whole class.
    Strata and seeds are derived from the unit ids, so the bounds don't depend on partitioning.
    """
    labelled = SensorMatrix.of(units_df).where(has_result())
    means_df = compute_class_means(labelled.cells("label")).dropna()
    top = (
        select_top_sensors(means_df, col("mean_difference"), top_n)
        .toArrow()
        .sort_by("sensor_idx")
    )
    matrix = labelled.only(to_vector(top, "sensor_idx"))
    class_sizes = {PASS: to_vector(top, "n_pass"), FAIL: to_vector(top, "n_fail")}
    differences = array_literal(
        to_vector(top, "mean_fail") - to_vector(top, "mean_pass"), "double"
    )

    def resample_stratum(stratum: pa.Table, spans: pa.Table) -> pa.Table:
        label = stratum["label"][0].as_py()
        sorted_values = np.sort(to_matrix(stratum), axis=0)
        # Sensors with the same span share their draws; this doesn't affect any individual interval.
        sensors_by_span = defaultdict(list)
        for span in spans.to_pylist():
            sensor = span["sensor_idx"]
            sensors_by_span[
                span["start"], span["end"], class_sizes[label][sensor]
            ].append(sensor)
        sums = np.zeros((sorted_values.shape[1], replicates))
        for (start, end, size), sensors in sensors_by_span.items():
            draw_start, draw_end = (
                _count_draws_below(idx, size, label, replicates) for idx in (start, end)
            )
            seed = [label == FAIL, start, end, size, 1]
            sums[sensors] = _compute_resampled_sums(
                sorted_values[: end - start, sensors], draw_end - draw_start, seed
            )
        # Fails are labelled 1 and passes -1, so a sensor's contributions sum to its difference.
        contributions = label * sums / class_sizes[label][:, None]
        by_sensor = to_list_array(contributions.ravel(), np.full(*contributions.shape))
        return pa.table(
            {"sensor_idx": np.arange(len(sums), dtype=np.int32), "shares": by_sensor}
        )

    n_strata = {
        label: int(n.max(initial=0)) // STRATUM_SIZE + 1
        for label, n in class_sizes.items()
    }
    n_strata_col = when(is_fail(), n_strata[FAIL]).otherwise(n_strata[PASS])
    seed = xxhash64("label", pmod(xxhash64("unit_id"), n_strata_col)).alias("seed")
    tail_prob = (1 - confidence) / 2
    strata_df = matrix.packed("label", seed).where(
        exists("readings", lambda x: ~is_missing(x))
    )
    # A span is the index range a stratum covers when a sensor's values are ordered by stratum.
    end = F.sum("count").over(Window.partitionBy("label", "sensor_idx").orderBy("seed"))
    counts_df = (
        matrix.cells("label", seed).groupBy("label", "seed", "sensor_idx").count()
    )
    spans_df = counts_df.select("label", "seed", "sensor_idx", end - col("count"), end)
    spans_df = spans_df.toDF("label", "seed", "sensor_idx", "start", "end")
    # Resampling is CPU-heavy for its input size, so fix the partition count to prevent coalescing.
    n_partitions = int(units_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        strata_df.repartition(n_partitions, "label", "seed")
        .groupBy("label", "seed")
        .cogroup(spans_df.groupBy("label", "seed"))
        .applyInArrow(resample_stratum, "sensor_idx int, shares array<double>")
        .select("sensor_idx", posexplode("shares").alias("replicate", "share"))
        .groupBy("sensor_idx", "replicate")
        .agg(F.sum("share").alias("redrawn"))
        .groupBy("sensor_idx")
        .agg(percentile("redrawn", [tail_prob, 1 - tail_prob]).alias("bounds"))
        .select(
            matrix.name(),
            differences[col("sensor_idx")].alias("difference"),
            col("bounds")[0].alias("low_bound"),
            col("bounds")[1].alias("high_bound"),
        )
    )


def _count_draws_below(
    index: int, size: int, label: int, replicates: int
) -> np.ndarray:
    """Count, per replicate, how many of ``size`` draws from ``range(size)`` fall below ``index``.

    Each range's draws are split between its halves using a seed derived from the range, so all
    strata see the same multinomial sample without having to coordinate.
    """
    low, high = 0, size
    n_below = np.zeros(replicates, int)
    n_within = np.full(replicates, size)
    while low < index < high:
        mid = (low + high) // 2
        rng = np.random.default_rng([label == FAIL, low, high])
        n_lower_half = rng.binomial(n_within, (mid - low) / (high - low))
        if index < mid:
            high, n_within = mid, n_lower_half
        else:
            low = mid
            n_below = n_below + n_lower_half
            n_within = n_within - n_lower_half
    return n_below if index == low else n_below + n_within


def _compute_resampled_sums(
    values: np.ndarray, n_draws: np.ndarray, seed: list[int]
) -> np.ndarray:
    """Sum ``n_draws`` rows sampled with replacement, returning a (sensors, replicates) array."""
    rng = np.random.default_rng(seed)
    size = len(values)
    sums = []
    for batch in np.array_split(n_draws, len(n_draws) // _REPLICATES_PER_DRAW + 1):
        samples = np.split(rng.integers(size, size=batch.sum()), batch.cumsum()[:-1])
        draw_counts = np.array(
            [np.bincount(sample, minlength=size) for sample in samples], float
        )
        sums.append(draw_counts @ values)
    return np.vstack(sums).T
