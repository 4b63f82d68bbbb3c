"""Distributed dense linear algebra: tasks process blocks of rows and Spark merges the results.

Pairwise products of all sensors are too expensive to compute with column expressions. Their size
depends only on the number of sensors, not on the number of units.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import sensorlake
from sensorlake.session import SHUFFLE_CLEANUP_CONF, WIDE_SCAN_CONF, unless_set

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sensorlake)

BLOCK_ROWS = 2048
# Target input size for each merge in the tree reduction, subject to a minimum fan-in of two.
MERGE_BYTES = 48 << 20
# A summary can be larger than its input, so coalesce up to this many partitions before a shuffle.
PARTITIONS_PER_SUMMARY = 8


def to_matrix(block: pa.RecordBatch | pa.Table, least_width: int = 0) -> np.ndarray:
    """Convert a block's ``readings`` to a units-by-sensors matrix, with NaN for missing values."""
    values = pc.list_flatten(block["readings"]).to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(block["readings"]).to_numpy()
    shape = (len(lengths), int(lengths.max(initial=least_width)))
    if len(values) == math.prod(shape):
        return values.reshape(shape)
    padded = np.full(shape, np.nan)
    padded[np.arange(shape[1]) < lengths[:, None]] = values
    return padded


def to_vector(block: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    return block[column].to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the given ``lengths``."""
    return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), values)


def map_blocks(
    df: DataFrame, transform: Callable[[pa.RecordBatch], dict], schema: str | StructType
) -> DataFrame:
    """Apply ``transform``, which returns a dict of output columns, to each block of ``df``."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(transform(block)) for block in _iter_blocks(batches))

    return df.mapInArrow(transform_partition, schema)


def reduce_blocks(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: Sequence[int],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    block_rows: int | None = None,
) -> np.ndarray:
    """Tree-reduce per-block summaries, each an array of ``shape``. Return zeros for empty input."""

    def merge_and_serialize(
        summaries: Iterator[np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        first = next(summaries, None)
        if first is not None:
            total = reduce(merge, summaries, first).astype(float)
            yield pa.record_batch({"summary": [total.tobytes()]})

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield from (
                np.frombuffer(payload.as_py()).reshape(shape)
                for payload in batch["summary"]
            )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(map(summarize, _iter_blocks(batches, block_rows)))

    schema = "summary binary"
    fan_in = max(MERGE_BYTES // (8 * math.prod(shape) + 1), 2)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    with unless_set(df.sparkSession, WIDE_SCAN_CONF | SHUFFLE_CLEANUP_CONF):
        partials = df.mapInArrow(summarize_partition, schema)
        n_partials = partials.rdd.getNumPartitions()
        if n_partials > max(fan_in, parallelism):
            n_partials = max(
                math.ceil(n_partials / PARTITIONS_PER_SUMMARY), fan_in, parallelism
            )
            partials = df.coalesce(n_partials).mapInArrow(summarize_partition, schema)
        while n_partials > fan_in:
            n_partials = math.ceil(n_partials / fan_in)
            repartitioned = partials.repartition(n_partials)
            partials = repartitioned.mapInArrow(
                lambda batches: merge_and_serialize(deserialize(batches)), schema
            )
        return reduce(
            merge, deserialize(partials.toArrow().to_batches()), np.zeros(shape)
        )


def compute_gram_matrices(
    df: DataFrame,
    build_design_matrices: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    widths: Sequence[int],
) -> list[np.ndarray]:
    """Compute ``X.T @ X`` over all rows for several design matrices X in a single pass.

    ``build_design_matrices`` yields each X for a block, and ``widths`` gives their column counts.
    Tasks emit only the upper triangles.
    """

    def build_upper_mask(width: int) -> np.ndarray:
        return ~np.tri(width, k=-1, dtype=bool)

    def compute_upper_triangles(block: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(
            [
                (x.T @ x)[build_upper_mask(x.shape[1])]
                for x in build_design_matrices(block)
            ]
        )

    end_offsets = np.cumsum([width * (width + 1) // 2 for width in widths])
    packed_triangles = reduce_blocks(df, compute_upper_triangles, [end_offsets[-1]])
    gram_matrices = []
    for width, triangle in zip(widths, np.split(packed_triangles, end_offsets[:-1])):
        upper = np.zeros((width, width))
        upper[build_upper_mask(width)] = triangle
        gram_matrices.append(upper + np.triu(upper, 1).T)
    return gram_matrices


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    rows = rows or BLOCK_ROWS
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))
