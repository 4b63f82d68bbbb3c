"""DataFrame helpers for Arrow batch processing, materialization and sampling."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.llm.arrays import find_runs, slice_by_cost
from sensorlake.operators.blocks import to_vector
from sensorlake.scratch import spill
from sensorlake.session import unless_set

Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at a time. A single text over this limit is processed whole.
BLOCK_BYTES = 1 << 20

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The executor and its Python worker each hold several copies of a batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "5m",
}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and clean up its upstream shuffle files."""
    with unless_set(df.sparkSession, _MATERIALIZE_CONF):
        return spill(df)


def text_blocks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BLOCK_BYTES,
    max_rows: int = 1 << 14,
) -> Batches:
    """Split batches into blocks by the byte size of the ``text`` column, keeping each text whole."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[rows]
            for rows in slice_by_cost(sizes.clip(max_bytes // max_rows), max_bytes)
        )


def with_text_results(
    df: DataFrame,
    text: Column,
    compute_columns: Callable[[pa.Array], dict],
    schema: str,
) -> DataFrame:
    """Add the columns that ``compute_columns`` returns for each block of texts to ``df``.

    Only the text is sent to Python, and there is no shuffle. Columns of the same name are replaced.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        blocks = text_blocks([pa.record_batch({"text": texts})])
        block_results = (compute_columns(block["text"]) for block in blocks)
        result_batches = [
            pa.record_batch(columns, schema=arrow_schema) for columns in block_results
        ]
        return pa.concat_batches(result_batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    text_udf = arrow_udf(process_texts, result_type).asNondeterministic()
    temp_column = f"_{uuid.uuid4().hex}"
    fields = {field: col(temp_column)[field] for field in result_type.names}
    return (
        df.withColumn(temp_column, text_udf(text.cast("string")))
        .withColumns(fields)
        .drop(temp_column)
    )


def iter_groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Iterate over each value of column ``key`` and its rows. Input must be sorted by ``key``."""
    slices = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(to_vector(batch, key)))
    )
    return groupby(slices, lambda batch_slice: batch_slice[key][0].as_py())


def map_groups(
    partitioned_df: DataFrame,
    key: str,
    sort_columns: Sequence[str],
    group_fn: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each ``key`` group through ``group_fn``, ordered by ``sort_columns``.

    ``partitioned_df`` must be partitioned by the key. A group is never fully loaded into memory
    unless ``group_fn`` buffers it.
    """

    def process_partition(batches: Batches) -> Batches:
        for _, group in iter_groups(batches, key):
            yield from group_fn(group)

    return partitioned_df.sortWithinPartitions(key, *sort_columns).mapInArrow(
        process_partition, schema
    )


def sample_by_hash(df: DataFrame, key: Column, n_rows: int, max_rows: int) -> DataFrame:
    """Return a deterministic random sample of up to ``max_rows`` of the ``n_rows`` rows in ``df``.

    Rows that are very unlikely to be sampled are filtered out first, so the number of rows sent to
    the final limit doesn't grow with the partition count.
    """
    uniform_hash = xxhash64(lit("sample"), key) / 2.0**64 + 0.5
    return (
        df.where(uniform_hash <= (1.1 * max_rows + 100) / max(n_rows, 1))
        .orderBy(uniform_hash)
        .limit(max_rows)
    )
