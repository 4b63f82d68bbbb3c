"""Running totals within groups that may be heavily skewed.

A window over a whole group would run in a single task, so each group is split into *buckets*: one
window runs over the bucket totals, and another over the rows within each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, pmod, sqrt


def salt(row_hash: Column, n_rows: Column) -> Column:
    """Return a salt that splits a group of ``n_rows`` into buckets by ``row_hash``.

    Both the number of buckets and their size grow only with the square root of the group size.
    """
    return pmod(row_hash, ceil(sqrt(n_rows) / 4))


def with_exclusive_running_total(
    df: DataFrame,
    totals: DataFrame,
    group: str,
    bucket: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``before`` to ``df``: the sum of ``amount`` over preceding rows in the same group.

    Rows are ordered by the ``bucket`` columns, then by ``order_by``. ``totals`` has one row per
    group and bucket, with the total ``amount``. None of these keys may be null.
    """

    def exclusive_sum(
        partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("amount").over(window) - col("amount")

    join_keys = [group, *bucket]
    offsets = totals.select(*join_keys, exclusive_sum([group], bucket).alias("before"))
    # The window reuses the join's partitioning, so the rows are shuffled only once.
    joined = df.join(offsets.hint("shuffle_hash"), join_keys)
    return joined.withColumn(
        "before", col("before") + exclusive_sum(join_keys, order_by)
    )
