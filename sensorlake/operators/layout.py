"""Sensor matrix layouts and conversions between them.

* *wide*: one column per sensor. This is what silver stores and what users query.
* *packed*: one ``readings`` array per unit. Query plans stay small regardless of the sensor count.
* *bands*: like packed, but with one row per unit and ``band`` of adjacent sensors.
* *cells*: long format, one row per reading. Per-sensor statistics become a single group-by, which
  each task partially aggregates to one row per sensor before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode_outer, zeroifnull

from sensorlake.functions.literals import array_literal
from sensorlake.functions.readings import is_missing, nan_to_null

SENSOR_PREFIX = "sensor_"
# Minimum band width. At 100 columns or fewer, Spark would run codegen for each band's scan.
BAND_WIDTH = 104


def get_sensor_columns(wide: DataFrame) -> list[str]:
    """Return the sensor column names sorted by numeric suffix, with non-numeric suffixes last."""

    def sort_key(name: str) -> tuple[float, str]:
        suffix = name.removeprefix(SENSOR_PREFIX)
        return (int(suffix) if suffix.isdecimal() else float("inf"), name)

    return sorted(
        (name for name in wide.columns if name.startswith(SENSOR_PREFIX)), key=sort_key
    )


def pack_columns(columns: Sequence[str]) -> Column:
    """Combine the given columns into an array of doubles."""
    quoted = ", ".join("`" + name.replace("`", "``") + "`" for name in columns)
    return expr(f"cast(array({quoted}) as array<double>)")


def unpack_sensor_array(packed: DataFrame, array_col: str, n_sensors: int) -> DataFrame:
    """Replace an array column with the columns ``sensor_0, sensor_1, ...`` at the same position."""
    sensor_exprs = [
        f"get({array_col}, {idx}) as {SENSOR_PREFIX}{idx}" for idx in range(n_sensors)
    ]
    position = packed.columns.index(array_col)
    return packed.selectExpr(
        *packed.columns[:position], *sensor_exprs, *packed.columns[position + 1 :]
    )


def first_sensor_idx(packed: DataFrame) -> Column:
    """Return the sensor index of the first element in a row's ``readings``."""
    return col("band")[0] if "band" in packed.columns else lit(0)


def explode_cells(packed: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``readings`` into rows of ``keep_cols``, ``sensor_idx`` and ``value``."""
    first_idx = first_sensor_idx(packed).alias("first")
    position = col("place")
    # With an inner explode, Spark would evaluate the array twice more to filter out empty arrays.
    return (
        packed.select(
            *keep_cols, first_idx, posexplode_outer("readings").alias("place", "value")
        )
        .where(position.isNotNull())
        .select(
            *keep_cols, zeroifnull(col("first") + position).alias("sensor_idx"), "value"
        )
    )


def explode_non_missing_cells(packed: DataFrame, *keep_cols: str) -> DataFrame:
    return explode_cells(packed, *keep_cols).where(~is_missing(col("value")))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that has fewer partitions than cores, so that all cores are used."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


@dataclass(frozen=True)
class SensorMatrix:
    """The sensor columns of a wide table. Column ``sensors[i]`` has index i in other layouts."""

    wide: DataFrame
    sensors: Sequence[str]

    @classmethod
    def of(cls, wide: DataFrame) -> SensorMatrix:
        return cls(wide, get_sensor_columns(wide))

    @property
    def width(self) -> int:
        return len(self.sensors)

    def where(self, condition: Column) -> SensorMatrix:
        return replace(self, wide=self.wide.where(condition))

    def only(self, sensor_idxs: Iterable[int]) -> SensorMatrix:
        """Restrict the matrix to the given sensors, so Spark prunes the other sensor columns."""
        return replace(self, sensors=self.names_at(sensor_idxs))

    def packed(self, *keep_cols: Column | str) -> DataFrame:
        """Return ``keep_cols`` and the full ``readings`` array, for per-unit operations."""
        return self.wide.select(
            *keep_cols, pack_columns(self.sensors).alias("readings")
        )

    def bands(
        self, *keep_cols: Column | str, most_sensors: int | None = None
    ) -> DataFrame:
        """Return ``keep_cols``, ``band`` and the band's ``readings``, for per-sensor operations.

        Each band scans only its own columns, so the table is still read once. Narrow scans fit in
        the CPU cache, which makes them about twice as fast per reading as one wide scan.
        """
        n_bands = max(
            (
                -(-self.width // most_sensors)
                if most_sensors
                else self.width // BAND_WIDTH
            ),
            1,
        )
        bounds = pairwise(self.width * band // n_bands for band in range(n_bands + 1))
        scans = (
            self.only(range(start, stop)).packed(
                *keep_cols, lit([start, stop]).alias("band")
            )
            for start, stop in bounds
        )
        return reduce(DataFrame.union, scans)

    def cells(self, *keep_cols: Column | str) -> DataFrame:
        """Return one row per non-missing reading."""
        bands = self.bands(*keep_cols)
        return explode_non_missing_cells(bands, *bands.columns[: len(keep_cols)])

    def names_at(self, sensor_idxs: Iterable[int]) -> list[str]:
        return [self.sensors[idx] for idx in sensor_idxs]

    def name(self) -> Column:
        """Return a ``sensor`` column with the sensor name for the row's ``sensor_idx``."""
        return array_literal(self.sensors, "string")[col("sensor_idx")].alias("sensor")


def unpivot(wide: DataFrame) -> DataFrame:
    """Unpivot to one row per unit and sensor, keeping missing readings as null."""
    matrix = SensorMatrix.of(wide)
    unit_cols = ("unit_id", "label", "tested_at")
    return explode_cells(matrix.bands(*unit_cols), *unit_cols).select(
        "unit_id",
        matrix.name(),
        nan_to_null(col("value")).alias("reading"),
        "label",
        "tested_at",
    )
