"""Skew-aware joins between a large fact table and a lookup table aggregated from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from sensorlake.scratch import checkpoint

BROADCAST_LIMIT_BYTES = 64 << 20
MAX_HOT_KEYS = 20_000


def broadcast_if_small(df: DataFrame, max_size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the upper bound on the size of ``df`` is within the limit."""
    return broadcast(df) if max_size_bytes <= BROADCAST_LIMIT_BYTES else df


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_bytes: int = 64,
    n_rows: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, which has at most a few rows per join key.

    The lookup is counted unless ``n_rows`` is given, and is broadcast if ``n_rows * row_bytes`` is
    within the limit. Otherwise, only the rows for the top k hot keys are broadcast. Each remaining
    key accounts for at most 1/k of the fact rows, so those rows shuffle evenly.

    ``how`` is ``inner`` or ``left``. The join is null-safe.
    """
    if n_rows is None:
        lookup = checkpoint(lookup)
        n_rows = lookup.count()
    if n_rows * row_bytes <= BROADCAST_LIMIT_BYTES:
        return _join(facts, broadcast(lookup), keys, how)

    key_counts = facts.groupBy(*keys).count().orderBy(desc("count"))
    n_hot_keys = min(MAX_HOT_KEYS, BROADCAST_LIMIT_BYTES // row_bytes)
    hot_keys = broadcast(checkpoint(key_counts.limit(n_hot_keys).select(*keys)))
    hot_lookup = broadcast(_join(lookup, hot_keys, keys, "left_semi"))
    broadcast_joined = _join(
        _join(facts, hot_keys, keys, "left_semi"), hot_lookup, keys, how
    )
    shuffle_joined = _join(
        _join(facts, hot_keys, keys, "left_anti"), lookup.hint("merge"), keys, how
    )
    return broadcast_joined.union(shuffle_joined)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    # Plain equality lets Spark use its faster hash table for integer keys.
    conditions = [
        (
            col(key).eqNullSafe(col(right_key))
            if left.schema[key].nullable
            else col(key) == col(right_key)
        )
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
