"""Incrementally update monthly yield from late-arriving results and retests.

Each unit is counted once, using its latest result, so a retest can move it to another month. The
current results are stored alongside the monthly counts, and both are updated in one release.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when, xxhash64

from sensorlake.concurrency import run_concurrently
from sensorlake.functions.labels import PASS, percentage
from sensorlake.functions.times import DAY_FIRST, format_month
from sensorlake.plans.label_merge import (
    apply_changes,
    labels_to_results,
    compute_result_changes,
)
from sensorlake.scratch import checkpoint, spill, temporary_spills
from sensorlake.sources.zones import Zone

CURRENT_YIELD = "current_yield_by_month"
COUNTED_RESULTS = "counted_results"


def initialize_current_yield(
    gold: Zone, raw_labels: DataFrame, ts_format: str = DAY_FIRST
) -> None:
    """Rebuild monthly yield from the raw labels, excluding those without a valid timestamp."""
    results = labels_to_results(raw_labels, ts_format).where(
        col("tested_at").isNotNull()
    )
    with gold.release(applied="{}") as release:
        release.replace(COUNTED_RESULTS, results, partition_by="month")
        counts = release.read(COUNTED_RESULTS).select(
            inline(array(_count_delta("", 1)))
        )
        release.replace(
            CURRENT_YIELD, _aggregate_monthly_yield(counts), partition_by="month"
        )


def apply_label_feed(gold: Zone, feed: DataFrame, ts_format: str = DAY_FIRST) -> None:
    """Apply the label feed in batches by arrival month, skipping unchanged months.

    Each release records a checksum of the messages for every month applied so far.
    """
    applied_checksums = json.loads(gold.latest().notes.get("applied", "{}"))
    feed = feed.withColumn("received_in", format_month("received_at"))
    checksum_expr = F.sum(xxhash64("message_id").cast("decimal(38,0)")).cast("string")
    batch_stats = sorted(
        feed.groupBy("received_in").agg(checksum_expr, count("*")).collect()
    )
    pending_months = [
        month
        for month, checksum, _ in batch_stats
        if applied_checksums.get(month) != checksum
    ]
    if not pending_months:
        return
    with temporary_spills(gold.spark):
        pending_messages = spill(
            feed.where(col("received_in").isin(pending_months)), "received_in"
        )
        for month, checksum, n_messages in batch_stats:
            if month in pending_months:
                applied_checksums[month] = checksum
                batch = pending_messages.where(col("received_in") == month)
                checksums_json = json.dumps(applied_checksums)
                update_current_yield(
                    gold, batch, ts_format, n_messages, applied=checksums_json
                )


def update_current_yield(
    gold: Zone,
    messages: DataFrame,
    ts_format: str = DAY_FIRST,
    n_messages: int | None = None,
    **notes: str,
) -> None:
    """Apply a label feed batch to the affected month partitions. Idempotent."""
    with gold.release(**notes) as release:
        results = release.read(COUNTED_RESULTS)
        changes = checkpoint(
            compute_result_changes(results, messages, ts_format, n_messages)
        )
        deltas = changes.select(
            inline(array(_count_delta("", 1), _count_delta("old_", -1)))
        ).where(col("month").isNotNull())
        months = [month for (month,) in deltas.select("month").distinct().collect()]
        if months:
            existing_counts = release.read(CURRENT_YIELD, months).select(deltas.columns)
            updated_yield = _aggregate_monthly_yield(existing_counts.union(deltas))
            run_concurrently(
                gold.spark,
                lambda: release.replace_partitions(
                    CURRENT_YIELD, updated_yield, "month", months
                ),
                lambda: apply_changes(release, COUNTED_RESULTS, changes, months),
            )


def _count_delta(prefix: str, sign: int) -> Column:
    """Build the signed monthly count delta for the result in the columns with ``prefix``."""
    return struct(
        col(f"{prefix}month").alias("month"),
        lit(sign).alias("n_units"),
        when(col(f"{prefix}label") == PASS, sign).otherwise(0).alias("n_pass"),
    )


def _aggregate_monthly_yield(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("month")
        .agg(F.sum("n_units").alias("n_units"), F.sum("n_pass").alias("n_pass"))
        .where(col("n_units") > 0)
        .withColumn("yield_rate_pct", percentage("n_pass", "n_units"))
    )
