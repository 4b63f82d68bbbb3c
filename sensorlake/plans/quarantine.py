"""Quarantine messages that can't be merged so they can be inspected later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sensorlake.sources.zones import Release


def quarantine_messages(release: Release, table: str, messages: DataFrame) -> None:
    """Append messages with a rejection ``reason`` to ``table``, skipping duplicates."""
    rejected_df = messages.where(col("reason").isNotNull()).distinct()
    if table in release.tables:
        existing_ids = release.read(table).select("message_id")
        rejected_df = rejected_df.join(existing_ids, "message_id", "left_anti").select(
            rejected_df.columns
        )
    release.append(table, rejected_df)
