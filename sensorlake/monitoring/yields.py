"""Yield rollups, daily and first-pass yield, and failure streaks. No sensor columns are read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    grouping,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from sensorlake.functions.labels import (
    FAIL,
    PASS,
    has_result,
    is_fail,
    percentage,
    result_counts,
)
from sensorlake.functions.times import DAY_FIRST, format_month
from sensorlake.operators.numbering import number_rows
from sensorlake.plans.label_merge import labels_to_results, messages_to_results
from sensorlake.scratch import checkpoint

CONTROL_LIMIT_SIGMAS = 3.0
TRAILING_DAYS = 7
MIN_STREAK_LENGTH = 2


def rollup_by_tool_and_month(units: DataFrame) -> DataFrame:
    """Aggregate yield per tool and month, per tool, per month and overall.

    ``grain`` distinguishes subtotal rows from rows for units with a null ``tool_id``.
    """
    by_tool = grouping("tool_id") == 0
    by_month = grouping("month") == 0
    grain = (
        when(by_tool & by_month, "tool_month")
        .when(by_tool, "tool")
        .when(by_month, "month")
        .otherwise("total")
    )
    count_cols = ("n_units", "n_pass", "n_fail")
    return (
        units.where(col("tested_at").isNotNull())
        .groupBy("tool_id", format_month("tested_at").alias("month"))
        .agg(*result_counts())
        .cube("tool_id", "month")
        .agg(
            grain.alias("grain"),
            *(F.sum(column).alias(column) for column in count_cols),
        )
        .select("grain", "tool_id", "month", *count_cols)
        .withColumn("yield_rate_pct", percentage("n_pass", "n_units"))
    )


def build_daily_control_chart(
    units: DataFrame,
    sigmas: float = CONTROL_LIMIT_SIGMAS,
    trailing_days: int = TRAILING_DAYS,
) -> DataFrame:
    """Build a p-chart of daily yield, with a rolling yield over ``trailing_days`` calendar days.

    A day is an excursion if its yield is more than ``sigmas`` binomial standard errors below the
    overall yield, so days with fewer units have a wider control limit.
    """
    daily_counts = checkpoint(
        units.where(col("tested_at").isNotNull())
        .groupBy(to_date("tested_at").alias("day"))
        .agg(*result_counts())
    )
    overall_yield = (
        daily_counts.agg(try_divide(F.sum("n_pass"), F.sum("n_units"))).first()[0]
        or 0.0
    )
    lower_limit = overall_yield - sigmas * sqrt(
        overall_yield * (1 - overall_yield) / col("n_units")
    )
    daily_yield = col("n_pass") / col("n_units")
    is_current_day = col("age") == 0
    return (
        daily_counts.withColumn(
            "age", explode(sequence(lit(0), lit(trailing_days - 1)))
        )
        .groupBy(date_add("day", "age").alias("test_day"))
        .agg(
            F.max(when(is_current_day, col("n_units"))).alias("n_units"),
            F.max(when(is_current_day, col("n_pass"))).alias("n_pass"),
            percentage(F.sum("n_pass"), F.sum("n_units")).alias("trailing_yield_pct"),
        )
        .where(col("n_units").isNotNull())
        .select(
            "test_day",
            "n_units",
            (daily_yield * 100).alias("yield_rate_pct"),
            "trailing_yield_pct",
            greatest(lower_limit * 100, lit(0.0)).alias("lower_limit_pct"),
            (daily_yield < lower_limit).alias("is_excursion"),
        )
    )


def first_pass_yield(
    raw_labels: DataFrame, label_feed: DataFrame, ts_format: str = DAY_FIRST
) -> DataFrame:
    """Compute first-pass and final yield, grouped by the month of each unit's first test.

    Both are reported because retests raise final yield without any process improvement. A unit is
    recovered if it failed its first test and passed its last. When results share a test timestamp,
    the latest message is treated as a correction rather than a retest.
    """
    last_result_key = struct("tested_at", "message_id", "label")
    message_id = col("message_id")
    first_result_key = struct(
        "tested_at", message_id.isNull(), bitwise_not(message_id), "label"
    )
    first_label = col("first.label")
    last_label = col("last.label")
    return (
        labels_to_results(raw_labels, ts_format)
        .dropna(subset="tested_at")
        .union(messages_to_results(label_feed, ts_format))
        .groupBy("row_id")
        .agg(
            F.min(first_result_key).alias("first"), F.max(last_result_key).alias("last")
        )
        .groupBy(format_month("first.tested_at").alias("month"))
        .agg(
            count("*").alias("n_units"),
            count_if(col("last.tested_at") > col("first.tested_at")).alias(
                "n_retested"
            ),
            count_if((first_label == FAIL) & (last_label == PASS)).alias("n_recovered"),
            percentage(count_if(first_label == PASS), count("*")).alias(
                "first_pass_pct"
            ),
            percentage(count_if(last_label == PASS), count("*")).alias(
                "final_pass_pct"
            ),
        )
    )


def find_failure_streaks(
    units: DataFrame, min_length: int = MIN_STREAK_LENGTH
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive failing units on each tool.

    Uses gaps-and-islands grouping: a failure's row number among the tool's units minus its row
    number among the tool's failures is the count of preceding passes, which identifies its streak.
    """
    results = (
        units.where(has_result())
        .select("tool_id", "tested_at", "unit_id", "label")
        .dropna()
    )
    numbered_results = number_rows(
        results, ["tool_id"], ["tested_at", "unit_id"], "place"
    )
    failures = number_rows(
        numbered_results.where(is_fail()), ["tool_id"], ["place"], "place_among_fails"
    )
    streak_id = col("place") - col("place_among_fails")
    return (
        failures.groupBy("tool_id", streak_id.alias("passes_before"))
        .agg(
            min_by("unit_id", "place").alias("first_unit_id"),
            F.min("tested_at").alias("started_at"),
            F.max("tested_at").alias("ended_at"),
            count("*").alias("n_units"),
        )
        .where(col("n_units") >= min_length)
        .drop("passes_before")
    )
