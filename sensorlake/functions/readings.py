"""Missing-value helpers for readings. Null, NaN and out-of-bounds indices all count as missing."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    get,
    isnan,
    lit,
    nanvl,
    transform,
    when,
)


def is_missing(value: Column) -> Column:
    return value.isNull() | isnan(value)


def nan_to_null(value: Column) -> Column:
    return nanvl(value, lit(None))


def n_missing(readings: Column) -> Column:
    """Count the missing elements, with a fast path for arrays that have none."""
    # array_contains returns false only if the array has neither NaN nor null.
    is_complete = ~array_contains(readings, math.nan)
    return when(is_complete, 0).otherwise(array_size(F.filter(readings, is_missing)))


def reading_at(readings: Column, sensor_idx: Column) -> Column:
    """Return the reading at ``sensor_idx``, or null if it is missing."""
    return nan_to_null(get(readings, sensor_idx))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda.

    Spark may inline a column's expression into a lambda and re-evaluate it for every element.
    For a unit's readings array, that would make the cost quadratic.
    """
    return transform(array(value), func)[0]


def filter_missing_sensors(readings: Column, sensor_idxs: Column) -> Column:
    """Return the indices in ``sensor_idxs`` whose reading is missing."""
    return evaluate_once(
        readings,
        lambda arr: F.filter(sensor_idxs, lambda idx: reading_at(arr, idx).isNull()),
    )
