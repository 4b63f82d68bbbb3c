"""Upsert late-arriving test results and retests, keeping the latest result per unit.

A *results* table has ``row_id, label, tested_at, message_id`` and is partitioned by test
``month``. Late results fall in recent months, so a merge leaves most partitions untouched.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from sensorlake.concurrency import run_concurrently
from sensorlake.functions.times import DAY_FIRST, format_month, parse_test_time
from sensorlake.operators.joins import broadcast_if_small
from sensorlake.plans.quarantine import quarantine_messages
from sensorlake.scratch import checkpoint
from sensorlake.sources.zones import Release, Zone

MERGED_LABELS = "merged_labels"
REJECTED_LABEL_MESSAGES = "rejected_label_messages"

_UNDATED_PARTITION = "undated"
_BYTES_PER_KEY = 32


def initialize_merged_labels(
    bronze: Zone, raw_labels: DataFrame, ts_format: str = DAY_FIRST
) -> None:
    """Overwrite the merged table with a copy of the raw labels."""
    with bronze.release() as release:
        release.replace(
            MERGED_LABELS,
            labels_to_results(raw_labels, ts_format),
            partition_by="month",
        )


def merge_labels(bronze: Zone, messages: DataFrame, ts_format: str = DAY_FIRST) -> None:
    """Upsert a label feed batch. Idempotent and independent of batch order."""
    rejection_reason = when(col("row_id").isNull(), "no_row_id").when(
        parse_test_time("ts_text", ts_format).isNull(), "no_valid_time"
    )
    flagged_messages = messages.withColumn("reason", rejection_reason)

    def merge(release: Release) -> None:
        changes = checkpoint(
            compute_result_changes(release.read(MERGED_LABELS), messages, ts_format)
        )
        affected_months = (
            changes.select(explode(array("month", "old_month"))).dropna().distinct()
        )
        apply_changes(
            release,
            MERGED_LABELS,
            changes,
            [month for (month,) in affected_months.collect()],
        )

    with bronze.release() as release:
        run_concurrently(
            bronze.spark,
            lambda: merge(release),
            lambda: quarantine_messages(
                release, REJECTED_LABEL_MESSAGES, flagged_messages
            ),
        )


def labels_to_results(raw_labels: DataFrame, ts_format: str = DAY_FIRST) -> DataFrame:
    """Convert bronze labels to the results schema, with a null ``message_id``."""
    return _to_results(
        raw_labels.withColumn("message_id", lit(None).cast("bigint")), ts_format
    )


def messages_to_results(messages: DataFrame, ts_format: str = DAY_FIRST) -> DataFrame:
    """Convert label messages to results, dropping those missing a row id or valid timestamp."""
    return _to_results(messages, ts_format).dropna(subset=["row_id", "tested_at"])


def compute_result_changes(
    results: DataFrame,
    messages: DataFrame,
    ts_format: str = DAY_FIRST,
    n_messages: int | None = None,
) -> DataFrame:
    """Return the results to upsert, each with the ``old_label`` and ``old_month`` it replaces.

    The latest test time takes precedence. Ties go to the higher message id, with raw labels ranked
    below any message. The comparison is strict, so replaying a batch produces no changes.

    Counts ``messages`` unless ``n_messages`` is provided. If their join keys are small enough to
    broadcast, only the matching stored results are shuffled.
    """
    key_bytes = _BYTES_PER_KEY * (n_messages or messages.count())
    join_keys = broadcast_if_small(messages.select("row_id").distinct(), key_bytes)
    matched_results = results.join(join_keys, "row_id", "left_semi")
    latest_updates = (
        messages_to_results(messages, ts_format)
        .groupBy("row_id")
        .agg(F.max(struct("tested_at", "message_id", "label", "month")).alias("new"))
    )
    new_time = col("new.tested_at")
    old_time = col("tested_at")
    is_newer_message = col("message_id").isNull() | (
        col("new.message_id") > col("message_id")
    )
    return (
        latest_updates.join(matched_results, "row_id", "left")
        .where(
            old_time.isNull()
            | (new_time > old_time)
            | ((new_time == old_time) & is_newer_message)
        )
        .select(
            "row_id",
            "new.*",
            col("label").alias("old_label"),
            col("month").alias("old_month"),
        )
    )


def apply_changes(
    release: Release, table: str, changes: DataFrame, months: Collection[str]
) -> None:
    """Upsert ``changes`` into a results table, rewriting the units' old and new ``months``."""
    if months:
        unchanged_df = release.read(table, months).join(changes, "row_id", "left_anti")
        merged_df = unchanged_df.union(changes.select(unchanged_df.columns))
        release.replace_partitions(table, merged_df, "month", months)


def _to_results(labels: DataFrame, ts_format: str) -> DataFrame:
    results = labels.select(
        "row_id",
        "label",
        parse_test_time("ts_text", ts_format).alias("tested_at"),
        "message_id",
    )
    return results.withColumn(
        "month", coalesce(format_month("tested_at"), lit(_UNDATED_PARTITION))
    )
