"""Exact quantiles for groups of any size.

Spark's ``median`` and ``percentile`` collect all distinct values of a group in one task. This
module uses iterative histogram refinement instead. Each scan counts values into ordered buckets,
and the bucket containing the target rank becomes the *bracket* that the next scan subdivides. Only
bucket counts are shuffled. A bracket has converged once all its values are equal, so readings with
up to four significant digits need two scans; billions of distinct values per group need three or
four.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from sensorlake.operators.joins import join_lookup
from sensorlake.scratch import checkpoint

LEADING_BITS = 6
BUCKETS_PER_BRACKET = 1024
# Brackets with at most this many values use one bucket per distinct value.
SMALL_BRACKET = 100_000


def compute_exact_quantiles(
    cells: DataFrame, keys: Sequence[str], shares: Mapping[str, float]
) -> DataFrame:
    """Compute ``n`` and each quantile in ``shares``, such as ``{"median": 0.5}``, per group.

    Quantile q is linearly interpolated at position ``q * (n - 1)`` of the sorted values.
    """
    positions = {
        name: (col("n") - 1) * probability for name, probability in shares.items()
    }
    ranks = {}
    for name, position in positions.items():
        ranks |= {f"{name}_floor": floor(position), f"{name}_ceil": ceil(position)}

    def interpolate(name: str, position: Column) -> Column:
        low = col(f"{name}_floor")
        high = col(f"{name}_ceil")
        return (low + (position - floor(position)) * (high - low)).alias(name)

    return get_values_at_ranks(cells, keys, ranks).select(
        *keys,
        "n",
        *(interpolate(name, position) for name, position in positions.items()),
    )


def approx_quantile(
    shares: float | Sequence[float], tolerance: float, value: str = "value"
) -> Column:
    """Aggregate ``value`` into the quantiles in ``shares``, with rank error below ``tolerance``."""
    return percentile_approx(value, shares, math.ceil(2 / tolerance))


def get_values_at_ranks(
    cells: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's value count ``n`` and the value at each named rank.

    ``cells`` contains the ``keys``, a finite ``value`` and, if pre-aggregated, its frequency as
    ``weight``. Each rank is a zero-based expression in terms of ``n``.
    """
    low, size = col("low"), col("size")
    is_converged = low == col("high")
    contains_any_rank = reduce(operator.or_, map(_contains_rank, ranks.values()))

    converged = []
    brackets = _build_initial_buckets(cells, keys).where(contains_any_rank)
    while True:
        brackets = checkpoint(brackets)
        pending = brackets.where(~is_converged)
        n_pending, max_size = pending.agg(count("*"), F.max(size)).first()
        if n_pending == 0:
            break
        converged.append(brackets.where(is_converged))
        brackets = _refine_buckets(cells, keys, pending, n_pending).where(
            contains_any_rank
        )
        if max_size <= SMALL_BRACKET:
            break
    return (
        reduce(DataFrame.unionByName, converged, brackets)
        .groupBy(*keys, "n")
        .agg(
            *(
                F.max(when(_contains_rank(rank), low)).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def _contains_rank(rank: Column) -> Column:
    return (col("below") <= rank) & (rank < col("below") + col("size"))


def _bucket_aggregates(cells: DataFrame) -> list[Column]:
    size = F.sum("weight") if "weight" in cells.columns else count("*")
    return [
        size.alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _round_to_leading_bits(value: Column) -> Column:
    """Round to ``LEADING_BITS`` significant bits using Veltkamp splitting.

    This maps values to a bounded number of ordered buckets without knowing their scale in advance.
    """
    value = least(greatest(value, lit(-1e290)), lit(1e290))
    scaled = value * (2.0 ** (53 - LEADING_BITS) + 1)
    return scaled - (scaled - value)


def _build_initial_buckets(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each group's buckets, with their bounds and the count of values ``below`` each."""
    running_window = Window.partitionBy(*keys).orderBy("low")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Spark's fast hash map indexes keys by their low bits, which are 0 in all rounded values.
    # Hashing distributes them without merging buckets, since it is one-to-one on 64-bit inputs.
    bucket = xxhash64(_round_to_leading_bits(col("value")))
    return (
        cells.groupBy(*keys, bucket.alias("bucket"))
        .agg(*_bucket_aggregates(cells))
        .withColumns(
            {
                "n": F.sum("size").over(group_window),
                "below": F.sum("size").over(running_window) - col("size"),
            }
        )
        .drop("bucket")
    )


def _refine_buckets(
    cells: DataFrame, keys: Sequence[str], brackets: DataFrame, n_rows: int
) -> DataFrame:
    """Split the values within ``brackets`` into finer buckets."""
    value = col("value")
    low = col("low")
    high = col("high")
    bucket = when(col("size") <= SMALL_BRACKET, value).otherwise(
        floor((value - low) / (high - low) * BUCKETS_PER_BRACKET)
    )
    bracket_window = Window.partitionBy(*keys, "below").orderBy("low")
    return (
        join_lookup(cells, brackets, keys, n_rows=n_rows)
        .where(value.between(low, high))
        .groupBy(*keys, "n", "below", bucket.alias("bucket"))
        .agg(*_bucket_aggregates(cells))
        .withColumn(
            "below", col("below") + F.sum("size").over(bracket_window) - col("size")
        )
        .drop("bucket")
    )
