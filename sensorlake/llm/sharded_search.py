"""Run queries against every shard of an index and merge the top-k hits exactly.

Neither side has to fit in memory. Queries are partitioned into blocks and rows into shards. Each
task processes a *tile*: one block held in memory and one streamed shard. Blocks run sequentially
and free their shuffle files, so only one shuffled copy of the rows is on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from sensorlake.llm.frames import Batches, iter_groups, map_groups, materialize
from sensorlake.operators.blocks import to_list_array

SHARD_BYTES = 64 << 20
QUERY_BLOCK_BYTES = 32 << 20

_MERGED_AT_ONCE = 1024


def n_shards_for(rows: DataFrame, n_bytes: int, shard_bytes: int | None = None) -> int:
    """Return a shard count that keeps shards small and is a multiple of the core count."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(n_bytes / (shard_bytes or SHARD_BYTES) / cores), 1)


def search_top_k(
    queries: DataFrame,
    query_bytes: int,
    rows: DataFrame,
    n_shards: int,
    search: Callable[[pa.RecordBatch, Batches], pa.ListArray],
    hit_fields: str,
    k: int,
) -> DataFrame:
    """Return ``query_id, hits``: each query's ``k`` smallest hits across shards, sorted ascending.

    ``queries`` is about ``query_bytes`` in size, with a unique ``query_id``. ``rows`` has a
    ``shard`` below ``n_shards``. ``search`` takes a query block and one shard's rows, and returns
    each query's smallest hits in that shard as structs of ``hit_fields``, compared field by field.
    """
    n_blocks = query_bytes // QUERY_BLOCK_BYTES + 1
    block_id = pmod(xxhash64("query_id"), lit(n_blocks))
    results = [
        _search_query_block(
            queries.where(block_id == block), rows, n_shards, search, hit_fields, k
        )
        for block in range(n_blocks)
    ]
    return reduce(DataFrame.union, results)


def _search_query_block(
    queries: DataFrame,
    rows: DataFrame,
    n_shards: int,
    search: Callable[[pa.RecordBatch, Batches], pa.ListArray],
    hit_fields: str,
    k: int,
) -> DataFrame:
    def search_tile(batches: Batches) -> Batches:
        block = None
        for is_row, side in iter_groups(batches, "is_row"):
            if not is_row:
                block = pa.concat_batches(list(side))
            elif block is not None:
                yield block.select(["query_id", "shard"]).append_column(
                    "hits", search(block, side)
                )

    shard_ids = explode(sequence(lit(0), lit(n_shards - 1).cast("bigint")))
    replicated = queries.withColumn("shard", shard_ids).withColumn("is_row", lit(False))
    tiled = replicated.unionByName(
        rows.withColumn("is_row", lit(True)), allowMissingColumns=True
    )
    partitioned = tiled.repartitionById(n_shards, col("shard").cast("int"))
    schema = f"query_id bigint, shard bigint, hits array<struct<{hit_fields}>>"
    results = map_groups(partitioned, "shard", ["is_row"], search_tile, schema)

    top_k = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while True:
        n_shards = math.ceil(n_shards / _MERGED_AT_ONCE)
        results = results.groupBy(
            "query_id", (col("shard") % n_shards).alias("shard")
        ).agg(top_k)
        if n_shards == 1:
            return materialize(results.drop("shard"))


def to_hit_lists(is_hit: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Convert query-by-position matrices to one list of structs per query, masked by ``is_hit``."""
    hits = pa.record_batch({name: values[is_hit] for name, values in fields.items()})
    return to_list_array(hits.to_struct_array(), is_hit.sum(axis=1))


def explode_ranked_hits(results: DataFrame, hits: Column) -> DataFrame:
    """Return one row per hit with ``query_id``, a 1-based ``rank`` and the hit's fields."""
    exploded = results.select("query_id", posexplode(hits).alias("place", "hit"))
    return exploded.select("query_id", (col("place") + 1).alias("rank"), "hit.*")
