"""Column expressions for pass/fail labels and yield."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, try_divide

# Label codes from the production line test. Null and any other code are neither a pass nor a fail.
PASS = -1
FAIL = 1


def is_pass() -> Column:
    return col("label").eqNullSafe(PASS)


def is_fail() -> Column:
    return col("label").eqNullSafe(FAIL)


def has_result() -> Column:
    return col("label").isin(PASS, FAIL)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def result_counts(total: str = "n_units") -> list[Column]:
    """Return aggregates for the row count (regardless of label), ``n_pass`` and ``n_fail``."""
    return [
        count("*").alias(total),
        count_if(is_pass()).alias("n_pass"),
        count_if(is_fail()).alias("n_fail"),
    ]


def yield_rate() -> Column:
    """Aggregate passes as a percentage of all rows. Units without a result lower the yield."""
    return percentage(count_if(is_pass()), count("*")).alias("yield_rate_pct")
