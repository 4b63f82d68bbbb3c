"""Missing-value profiles, and the impact of dropping sensors or imputing readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_prepend,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    percentile,
    sequence,
    size,
    stddev_samp,
    struct,
    transform,
    zeroifnull,
)

from sensorlake.functions.fingerprints import set_fingerprint
from sensorlake.functions.labels import (
    has_result,
    is_fail,
    percentage,
    result_counts,
    yield_rate,
)
from sensorlake.functions.literals import array_literal, positions
from sensorlake.functions.readings import is_missing, filter_missing_sensors
from sensorlake.functions.times import DAY_FIRST, format_month, parse_test_time
from sensorlake.operators.cleaning import MAX_MISSING_RATIO
from sensorlake.operators.layout import explode_cells
from sensorlake.operators.moments import add_missing_sensor_rows
from sensorlake.scratch import checkpoint

THRESHOLDS_PCT = (10, 20, 30, 40, 50)


def count_missing_by_sensor(
    sensors: DataFrame, n_units: int | None = None
) -> DataFrame:
    """Return each sensor's missing count and its null ratio over all units."""
    n_units = sensors.count() if n_units is None else n_units
    n_missing = n_units - count_if(~is_missing(col("value")))
    return (
        explode_cells(sensors)
        .groupBy("sensor_idx")
        .agg(n_missing.alias("n_missing"), (n_missing / n_units).alias("null_ratio"))
    )


def count_sensors_above_threshold(
    missing_counts: DataFrame, thresholds_pct: Sequence[int] = THRESHOLDS_PCT
) -> DataFrame:
    """Count ``count_missing_by_sensor`` rows with a null ratio strictly above each threshold."""
    counts = [
        struct(
            lit(pct).alias("threshold_pct"),
            count_if(col("null_ratio") > pct / 100).alias("n_dropped"),
        )
        for pct in thresholds_pct
    ]
    return missing_counts.agg(array(*counts).alias("counts")).select(inline("counts"))


def build_profile(
    missing_counts: DataFrame, n_sensor_rows: int, n_label_rows: int
) -> DataFrame:
    """Summarize the data's shape and the distribution of missing counts across sensors.

    ``missing_counts`` has only one row per sensor, so Spark's built-in exact percentile is safe.
    """
    return missing_counts.agg(
        lit(n_sensor_rows).cast("bigint").alias("n_sensor_rows"),
        lit(n_label_rows).cast("bigint").alias("n_label_rows"),
        F.count("*").alias("n_sensors"),
        zeroifnull(F.sum("n_missing")).alias("total_missing"),
        avg("n_missing").alias("missing_mean"),
        stddev_samp("n_missing").alias("missing_std"),
        F.min("n_missing").alias("missing_min"),
        *(
            percentile("n_missing", pct / 100).alias(f"missing_p{pct}")
            for pct in (25, 50, 75)
        ),
        F.max("n_missing").alias("missing_max"),
    )


@dataclass(frozen=True)
class MissingnessIndex:
    """A sparse index of a sensor matrix's missing cells that keeps joins and later scans small.

    ``units`` has ``row_id`` and ``gaps``, the indices of the unit's missing readings.
    ``n_missing`` holds the missing count for each sensor.
    """

    units: DataFrame
    n_units: int
    n_missing: np.ndarray

    @classmethod
    def of(cls, sensors: DataFrame) -> MissingnessIndex:
        readings = col("readings")
        length = col("length")
        reading_indices = F.slice(sequence(lit(0), length), 1, length)
        unpadded_units = checkpoint(
            sensors.withColumn("length", size(readings)).select(
                "row_id",
                "length",
                filter_missing_sensors(readings, reading_indices).alias("gaps"),
            )
        )
        n_units, width = unpadded_units.agg(
            F.count("*"), zeroifnull(F.max("length"))
        ).first()
        padding_indices = F.slice(positions(width), length + 1, width - length)
        units = unpadded_units.select(
            "row_id", concat("gaps", padding_indices).alias("gaps")
        )

        counts = (
            units.select(explode("gaps").alias("idx")).groupBy("idx").count().toArrow()
        )
        n_missing = np.zeros(width, dtype=np.int64)
        n_missing[counts["idx"].to_numpy()] = counts["count"].to_numpy()
        return cls(units, n_units, n_missing)

    @property
    def width(self) -> int:
        return len(self.n_missing)

    @property
    def null_ratios(self) -> np.ndarray:
        return self.n_missing / self.n_units

    def null_ratio_of(self, sensor_idx: Column) -> Column:
        return array_literal(self.null_ratios, "double")[sensor_idx]

    def by_sensor_within(self, groups: DataFrame, group_key: str) -> DataFrame:
        """Compute ``n_units`` and ``n_missing`` per sensor and group.

        ``groups`` maps each ``row_id`` to a value of the ``group_key`` column.
        """
        # Prepend a sentinel index of -1 to every unit, so that its count gives the group size.
        counts = (
            self.units.join(groups, "row_id")
            .select(group_key, explode(array_prepend("gaps", -1)).alias("idx"))
            .groupBy(group_key, "idx")
            .count()
            .groupBy(group_key)
            .agg(map_from_entries(collect_list(struct("idx", "count"))).alias("counts"))
        )
        return counts.select(
            "*", explode(positions(self.width)).alias("sensor_idx")
        ).select(
            "sensor_idx",
            group_key,
            col("counts")[-1].alias("n_units"),
            zeroifnull(col("counts")[col("sensor_idx")]).alias("n_missing"),
        )


def sweep_thresholds(
    index: MissingnessIndex, thresholds_pct: Sequence[int] = THRESHOLDS_PCT
) -> DataFrame:
    """Count dropped sensors, kept sensors, cells to impute and complete units per threshold.

    Dropped means strictly above the threshold and kept means strictly below it, so a sensor whose
    null ratio equals the threshold is counted as neither.
    """
    # A unit is complete if the lowest null ratio among its missing sensors is >= the threshold.
    min_null_ratio = coalesce(
        array_min(transform("gaps", index.null_ratio_of)), lit(np.inf)
    )

    def build_threshold_stats(threshold_pct: int) -> Column:
        threshold = threshold_pct / 100
        keep_mask = index.null_ratios < threshold
        counts = {
            "n_dropped": (index.null_ratios > threshold).sum(),
            "n_kept": keep_mask.sum(),
            "n_cells_to_fill": index.n_missing[keep_mask].sum(),
        }
        return struct(
            lit(threshold_pct).alias("threshold_pct"),
            *(
                lit(int(count)).cast("bigint").alias(name)
                for name, count in counts.items()
            ),
            count_if(col("densest_gap") >= threshold).alias("n_complete_units"),
        )

    return (
        index.units.select(min_null_ratio.alias("densest_gap"))
        .agg(array(*map(build_threshold_stats, thresholds_pct)).alias("outcomes"))
        .select(inline("outcomes"))
    )


def missing_by_month(
    index: MissingnessIndex,
    labels: DataFrame,
    max_missing_ratio: float = MAX_MISSING_RATIO,
    ts_format: str = DAY_FIRST,
) -> DataFrame:
    """Compute each sensor's null ratio per test month.

    ``hidden_outage`` flags months in which a sensor that cleaning retains has a null ratio of at
    least ``max_missing_ratio``.
    """
    month = format_month(parse_test_time("ts_text", ts_format)).alias("month")
    unit_months = labels.select("row_id", month).dropna()
    null_ratio = col("n_missing") / col("n_units")
    is_retained = index.null_ratio_of(col("sensor_idx")) < max_missing_ratio
    return index.by_sensor_within(unit_months, "month").withColumns(
        {
            "null_ratio": null_ratio,
            "hidden_outage": is_retained & (null_ratio >= max_missing_ratio),
        }
    )


def compare_fail_rates_by_missingness(
    index: MissingnessIndex, labels: DataFrame
) -> DataFrame:
    """For each sensor, compare the fail rates of units with and without a reading."""
    valid_labels = labels.where(has_result()).select("row_id", "label")
    counts = {"missing": col("n_missing"), "present": col("n_units") - col("n_missing")}
    fail_rates = (
        index.by_sensor_within(valid_labels, "label")
        .groupBy("sensor_idx")
        .agg(
            *(F.sum(count).alias(f"n_{status}") for status, count in counts.items()),
            *(
                percentage(F.sum(count * is_fail().cast("int")), F.sum(count)).alias(
                    f"fail_pct_{status}"
                )
                for status, count in counts.items()
            ),
        )
    )
    return add_missing_sensor_rows(fail_rates, index.width).fillna(
        0, ["n_missing", "n_present"]
    )


def compute_yield_by_imputed_count(
    index: MissingnessIndex,
    labels: DataFrame,
    max_missing_ratio: float = MAX_MISSING_RATIO,
) -> DataFrame:
    """Compute yield grouped by the number of cells that cleaning imputes per unit."""
    imputed_indices = F.filter(
        "gaps", lambda sensor_idx: index.null_ratio_of(sensor_idx) < max_missing_ratio
    )
    return (
        index.units.select("row_id", size(imputed_indices).alias("n_filled"))
        .join(labels.select("row_id", "label"), "row_id", "left")
        .groupBy("n_filled")
        .agg(*result_counts(), yield_rate())
    )


def group_by_missing_pattern(index: MissingnessIndex) -> DataFrame:
    """Group the sensors that are missing in exactly the same units.

    Sets of units are compared by size and fingerprint, so they never have to be collected.
    """
    patterns = (
        index.units.select("row_id", explode("gaps").alias("sensor_idx"))
        .groupBy("sensor_idx")
        .agg(F.count("*").alias("n_missing"), set_fingerprint("row_id"))
    )
    pattern_window = Window.partitionBy("n_missing", "fingerprint")
    return add_missing_sensor_rows(patterns, index.width).select(
        "sensor_idx",
        F.min("sensor_idx").over(pattern_window).alias("group_idx"),
        F.count("*").over(pattern_window).cast("int").alias("group_size"),
        zeroifnull("n_missing").alias("n_missing"),
    )
