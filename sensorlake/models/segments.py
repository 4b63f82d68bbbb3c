"""A small set of interpretable rules that split the units into segments of high and low fail rate.

The rules are the leaves of a shallow decision tree. Each level takes one scan, which builds a
histogram of readings per segment and sensor, and every bucket boundary is evaluated as a split
threshold. The number of buckets barely grows with the number of units, and only counts are shuffled.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lead,
    lit,
    log1p,
    signum,
    struct,
    try_divide,
    when,
)

from sensorlake.functions.labels import has_result, is_fail
from sensorlake.functions.literals import array_literal
from sensorlake.functions.readings import nan_to_null
from sensorlake.operators.layout import SensorMatrix
from sensorlake.operators.scaling import ScalingParams
from sensorlake.sources.tables import local_table

MAX_CONDITIONS = 4
# Approximate buckets per standard deviation near a sensor's mean. Buckets widen in the tails.
BUCKETS_PER_SPREAD = 1024

_SCHEMA = (
    "rule_no int, sensors array<string>, limits array<double>, above array<boolean>,"
    " n_units bigint, n_fail bigint, fail_pct double"
)


class _Segment(NamedTuple):
    """A tree node whose i-th condition is ``(sensors[i] > limits[i]) == above[i]``."""

    n_units: int
    n_fail: int
    sensors: tuple[str, ...] = ()
    limits: tuple[float, ...] = ()
    above: tuple[bool, ...] = ()

    def holds(self) -> Column:
        conditions = (
            coalesce(nan_to_null(col(f"`{sensor}`")) > threshold, lit(False)) == above
            for sensor, threshold, above in zip(self.sensors, self.limits, self.above)
        )
        return reduce(operator.and_, conditions, lit(True))

    def halves(self, split: Row) -> list[_Segment]:
        sensors = (*self.sensors, split.sensor)
        thresholds = (*self.limits, split.limit)
        remaining_counts = (
            self.n_units - split.n_above,
            self.n_fail - split.n_fail_above,
        )
        return [
            _Segment(
                split.n_above,
                split.n_fail_above,
                sensors,
                thresholds,
                (*self.above, True),
            ),
            _Segment(*remaining_counts, sensors, thresholds, (*self.above, False)),
        ]


def fail_rules(units: DataFrame, max_depth: int = MAX_CONDITIONS) -> DataFrame:
    """Return one row per rule, highest fail rate first. Each pass or fail matches exactly one.

    A missing reading never exceeds a threshold. Each segment is split on the condition that most
    reduces its impurity (fails * passes / units); ties go to the lower sensor, then lower threshold.
    """
    labelled = SensorMatrix.of(units).where(has_result())
    scaling = ScalingParams.fit(labelled)
    segments = [_Segment(*labelled.wide.agg(count("*"), count_if(is_fail())).first())]
    for _ in range(max_depth):
        splits = _find_best_splits(
            labelled.only(scaling.sensor_idxs), scaling, segments
        )
        if not splits:
            break
        segments = [
            leaf
            for idx, segment in enumerate(segments)
            for leaf in (segment.halves(splits[idx]) if idx in splits else [segment])
        ]

    segment_stats = labelled.wide.groupBy(_segment_number(segments)).agg(
        count("*"), count_if(is_fail()), F.min("unit_id")
    )
    ranked = sorted(segment_stats.collect(), key=lambda row: (-row[2] / row[1], row[3]))
    rules = (
        (rule_no, *segments[idx][2:], n_units, n_fail, 100 * n_fail / n_units)
        for rule_no, (idx, n_units, n_fail, _) in enumerate(ranked, start=1)
    )
    return local_table(units.sparkSession, rules, _SCHEMA)


def _segment_number(segments: list[_Segment]) -> Column:
    cases = (when(segment.holds(), idx) for idx, segment in enumerate(segments))
    return coalesce(*cases).alias("segment")


def _bucket(scaling: ScalingParams) -> Column:
    """Bucket ``value`` monotonically. Quantized scales keep rounding error from shifting edges."""
    scales = 2.0 ** np.round(np.log2(scaling.spreads))
    centres = np.floor(scaling.means / scales + 1 / np.pi) * scales
    centre, scale = (
        array_literal(x, "double")[col("sensor_idx")] for x in (centres, scales)
    )
    scaled_value = (col("value") - centre) / scale
    return floor(signum(scaled_value) * log1p(F.abs(scaled_value)) * BUCKETS_PER_SPREAD)


def _find_best_splits(
    matrix: SensorMatrix, scaling: ScalingParams, segments: list[_Segment]
) -> dict[int, Row]:
    """Return ``sensor, limit, n_above, n_fail_above`` of each segment's best split, if gain > 0."""
    n_units, n_fail = (
        array_literal(counts, "double")[col("segment")]
        for counts in list(zip(*segments))[:2]
    )
    desc_window = Window.partitionBy("segment", "sensor_idx").orderBy(desc("bucket"))
    n_above = col("n_above")
    bucket_min = col("low")
    below_min = bucket_min - greatest(F.abs(bucket_min), lit(1.0))
    excess_fails = col("n_fail_above") * n_units - n_fail * n_above
    gain = try_divide(
        excess_fails * excess_fails, n_units * (n_above * (n_units - n_above))
    )
    candidate = struct(-col("gain"), "sensor_idx", "limit", "n_above", "n_fail_above")
    best_splits = (
        matrix.cells("label", _segment_number(segments))
        .groupBy("segment", "sensor_idx", _bucket(scaling).alias("bucket"))
        .agg(count("*"), count_if(is_fail()), F.min("value"), F.max("value"))
        .toDF("segment", "sensor_idx", "bucket", "n_units", "n_fail", "low", "high")
        .withColumns(
            {
                "n_above": F.sum("n_units").over(desc_window),
                "n_fail_above": F.sum("n_fail").over(desc_window),
                "limit": coalesce(lead("high").over(desc_window), below_min),
            }
        )
        .withColumn("gain", gain)
        .where(col("gain") > 0)
        .groupBy("segment")
        .agg(F.min(candidate).alias("best"))
        .select("segment", "best.*")
    )
    return {
        row.segment: row for row in best_splits.select("*", matrix.name()).collect()
    }
