"""Exactly-once delivery of a stream into a zone.

Each stream has a dedicated zone, which also holds its checkpoint. Functions in this package return
a ``DataStreamWriter``: start it with a trigger of your choice, or pass it to ``run_available_now``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sensorlake.scratch import temporary_spills
from sensorlake.session import ROCKSDB_STATE_STORE_CONF, unless_set
from sensorlake.sources.zones import Release, Zone


def write_stream_to_zone(
    stream: DataFrame,
    zone: Zone,
    apply_batch: Callable[[DataFrame, Release], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Publish each micro-batch as one release, populated by ``apply_batch``.

    Spark replays a batch if the job stopped before the checkpoint recorded it. The batch ID is
    stored in the release metadata to make such replays idempotent.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = zone.latest().notes.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint of {zone.path} is lost, or older than its tables."
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_spills(zone.spark), zone.release(batch_id=batch_id) as release:
            apply_batch(batch_df, release)

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{zone.path}/_checkpoint")
        .foreachBatch(publish_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop.

    Uses the RocksDB state store unless the session configures another provider.
    """
    # A no-data micro-batch would only evict expired state, which the next run does anyway.
    no_empty_batches = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    with unless_set(SparkSession.active(), no_empty_batches | ROCKSDB_STATE_STORE_CONF):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
