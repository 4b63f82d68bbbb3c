"""Drop sparse sensors and impute the remaining missing readings with per-sensor medians."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from sensorlake.concurrency import run_concurrently
from sensorlake.functions.literals import array_literal
from sensorlake.functions.readings import (
    evaluate_once,
    filter_missing_sensors,
    reading_at,
)
from sensorlake.functions.times import DAY_FIRST
from sensorlake.operators.joins import join_lookup
from sensorlake.operators.layout import SENSOR_PREFIX, explode_non_missing_cells
from sensorlake.operators.quantiles import compute_exact_quantiles
from sensorlake.operators.sketches import compute_approx_quantiles
from sensorlake.scratch import checkpoint
from sensorlake.sources.tables import local_table

# A sensor is retained if its fraction of missing readings is strictly below this threshold.
MAX_MISSING_RATIO = 0.2

_MAP_SCHEMA = "sensor string, sensor_idx int, null_ratio double, median double"
_BYTES_PER_MAP = 64
_BYTES_PER_KEPT_SENSOR = 12


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for sensor selection, imputation and timestamp parsing.

    ``median_tolerance`` is the allowed relative rank error of a median.
    ``ts_format`` is the only format used to parse test timestamps.
    """

    max_missing_ratio: float = MAX_MISSING_RATIO
    median_tolerance: float = 0.0
    ts_format: str = DAY_FIRST


@dataclass(frozen=True)
class SensorMap:
    """The retained sensors, ordered by index. Entry i describes silver column ``sensor_i``."""

    sensor_idxs: list[int]
    null_ratios: list[float]
    medians: list[float]

    @classmethod
    def fit(
        cls, sensors: DataFrame, rules: CleaningRules = CleaningRules()
    ) -> SensorMap:
        """Select the sensors to retain and compute their medians from a bronze matrix."""
        medians, n_units = run_concurrently(
            sensors.sparkSession,
            lambda: _compute_medians(sensors, [], rules),
            sensors.count,
        )
        return cls.from_frame(
            _drop_sparse_sensors(medians.withColumn("n_units", lit(n_units)), rules)
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> SensorMap:
        """Collect a DataFrame with one row per retained sensor into a ``SensorMap``."""
        table = (
            df.select("sensor_idx", "null_ratio", "median")
            .toArrow()
            .sort_by("sensor_idx")
        )
        return cls(*(column.to_pylist() for column in table.columns))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        names = (f"{SENSOR_PREFIX}{idx}" for idx in range(len(self)))
        rows = zip(names, self.sensor_idxs, self.null_ratios, self.medians)
        return local_table(spark, rows, _MAP_SCHEMA)

    def __len__(self) -> int:
        return len(self.sensor_idxs)

    def filled(self) -> Column:
        """Return the row's ``readings`` for the retained sensors, with missing values imputed."""
        return _impute_readings(
            array_literal(self.sensor_idxs, "int"),
            array_literal(self.medians, "double"),
        )

    def n_gaps(self) -> Column:
        """Count the readings in the row that ``filled`` imputes."""
        return size(
            filter_missing_sensors(
                col("readings"), array_literal(self.sensor_idxs, "int")
            )
        )


def get_imputed_cells(sensors: DataFrame, sensor_map: SensorMap) -> DataFrame:
    """Return one row per imputed cell: ``row_id, sensor_idx, sensor, fill_value``."""
    missing_idxs = filter_missing_sensors(
        col("readings"), array_literal(sensor_map.sensor_idxs, "int")
    )
    sensor_lookup = broadcast(sensor_map.to_frame(sensors.sparkSession))
    return (
        sensors.select("row_id", explode(missing_idxs).alias("sensor_idx"))
        .join(sensor_lookup, "sensor_idx")
        .select("row_id", "sensor_idx", "sensor", col("median").alias("fill_value"))
    )


def clean_per_group(
    sensors: DataFrame, group_col: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Add ``kept_idx`` and the imputed ``sensors``, using each group's own statistics.

    Rows with a null ``group_col`` form their own group.
    """
    group_sizes = sensors.groupBy(group_col).agg(count("*").alias("n_units"))
    retained = _drop_sparse_sensors(
        join_lookup(
            _compute_medians(sensors, [group_col], rules), group_sizes, [group_col]
        ),
        rules,
    )
    sorted_entries = sort_array(collect_list(struct("sensor_idx", "median")))
    sensor_maps = checkpoint(
        retained.groupBy(group_col).agg(
            sorted_entries["sensor_idx"].alias("kept_idx"),
            sorted_entries["median"].alias("medians"),
        )
    )
    n_maps, max_sensors = sensor_maps.agg(count("*"), F.max(size("kept_idx"))).first()
    map_bytes = _BYTES_PER_MAP + _BYTES_PER_KEPT_SENSOR * (max_sensors or 0)
    joined = join_lookup(
        sensors, sensor_maps, [group_col], "left", row_bytes=map_bytes, n_rows=n_maps
    )
    return joined.withColumns(
        {
            "kept_idx": coalesce("kept_idx", array()),
            "sensors": coalesce(
                _impute_readings(col("kept_idx"), col("medians")), array()
            ),
        }
    ).drop("medians")


def _compute_medians(
    sensors: DataFrame, group_cols: list[str], rules: CleaningRules
) -> DataFrame:
    if rules.median_tolerance == 0:
        return compute_exact_quantiles(
            explode_non_missing_cells(sensors, *group_cols),
            [*group_cols, "sensor_idx"],
            {"median": 0.5},
        )
    medians = compute_approx_quantiles(sensors, group_cols, 0.5, rules.median_tolerance)
    return medians.withColumnRenamed("estimate", "median")


def _drop_sparse_sensors(medians: DataFrame, rules: CleaningRules) -> DataFrame:
    null_ratio = (col("n_units") - col("n")) / col("n_units")
    return medians.withColumn("null_ratio", null_ratio).where(
        null_ratio < rules.max_missing_ratio
    )


def _impute_readings(sensor_idxs: Column, medians: Column) -> Column:
    def impute(readings: Column) -> Column:
        return zip_with(
            sensor_idxs,
            medians,
            lambda idx, median: coalesce(reading_at(readings, idx), median),
        )

    return evaluate_once(col("readings"), impute)
