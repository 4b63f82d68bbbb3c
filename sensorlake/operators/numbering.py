"""Consecutive row numbers within groups of any size.

A window function would sort each group in a single task. Instead, each group is divided into
ordered *blocks*, such as file splits, and each task numbers the rows of its own blocks. The window
only processes one row per block, converting block sizes into offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
    xxhash64,
)

from sensorlake.operators.joins import join_lookup
from sensorlake.scratch import spill


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with a zero-based row number within each group, sorted by ``order``."""
    blocks = (
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumn("_block", spark_partition_id())
    )
    # Materialize the monotonic IDs so they stay stable if tasks are rerun.
    return _assign_row_numbers(
        spill(_with_monotonic_id(blocks)), group_cols, ["_block"], name, {}
    ).drop("_block")


def add_row_numbers_by_block(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Sequence[str],
    name: str,
    first_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add row numbers to presorted rows without shuffling or copying them.

    The rows of a block must be contiguous and ordered within one partition, and the ``block``
    columns must define the block order within a group. ``first_values`` maps additional column
    names to expressions, each evaluated on the group's first row.

    The input is scanned twice: to count the rows, then to produce the result. Both scans must see
    the same partitions, which holds for the same files and settings. An uncounted row raises an
    error.
    """
    return _assign_row_numbers(
        _with_monotonic_id(df), group_cols, block, name, first_values or {}
    )


def _with_monotonic_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_serial", monotonically_increasing_id())


def _assign_row_numbers(
    rows: DataFrame,
    group_cols: Sequence[str],
    block: Sequence[str],
    name: str,
    first_values: Mapping[str, Column],
) -> DataFrame:
    block_stats = rows.groupBy(*group_cols, *block).agg(
        count("*").alias("_size"),
        F.min("_serial").alias("_first_serial"),
        # Unlike other aggregates, first() evaluates its expression for only one row.
        *(first(expr).alias(col_name) for col_name, expr in first_values.items()),
    )
    running_window = Window.partitionBy(*group_cols).orderBy(*block)
    # Using a hash instead of a file path lets the offsets of a million blocks fit in one broadcast.
    block_id = xxhash64(*block).alias("_block_id")
    offsets = block_stats.select(
        *group_cols,
        block_id,
        "_size",
        "_first_serial",
        (F.sum("_size").over(running_window) - col("_size")).alias("_offset"),
        *(
            first(col_name).over(running_window).alias(col_name)
            for col_name in first_values
        ),
    )
    position = col("_serial") - col("_first_serial")
    row_number = when(position.between(0, col("_size") - 1), col("_offset") + position)
    input_changed_error = raise_error(
        lit("The input changed while its rows were being numbered.")
    )
    return (
        join_lookup(
            rows.select("*", block_id), offsets, [*group_cols, "_block_id"], "left"
        )
        .withColumn(name, row_number.otherwise(input_changed_error))
        .drop("_serial", "_block_id", "_size", "_first_serial", "_offset")
    )
