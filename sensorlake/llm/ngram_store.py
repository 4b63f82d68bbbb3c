"""Corpus n-gram counts: quantised counts in a Bloom filter, plus exact counts for single words.

N-grams are 64-bit keys, range-partitioned into *shards*. Tasks pre-aggregate each block of text and
emit one packed row per shard, so a frequent n-gram adds only one entry per block to the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import StructType

from sensorlake.llm import bloom
from sensorlake.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    pack,
    slice_by_cost,
    count_by_key,
    unpack,
)
from sensorlake.llm.frames import Batches, map_groups, materialize, text_blocks
from sensorlake.llm.ngram_keys import (
    COUNTED_KEY_COLUMNS,
    KEY_COLUMNS,
    KeyLayout,
    is_word,
    pack_masked,
)

_COUNT_BLOCK_BYTES = 2 << 20
_SHARDS_PER_TASK = 4
_KEYS_BEFORE_MERGING = 1 << 21
_KEYS_PER_PROBE = 1 << 16
_PART_BYTES = 8 << 20
# Lookup requests are larger than their text. This many waves need no more disk than counting did.
_WAVES = 3


class Counts(NamedTuple):
    """Lookup result: each key's quantised count level, and its exact count if it is a word."""

    levels: np.ndarray
    exact: np.ndarray


KeysFn = Callable[[pa.RecordBatch], np.ndarray]
LookupFn = Callable[[np.ndarray], Counts]
ResultsFn = Callable[[pa.RecordBatch, LookupFn], pa.RecordBatch]


@dataclass(frozen=True)
class NgramStore:
    """N-gram counts. ``shards`` has a ``shard, cells, words, counts`` row per non-empty shard."""

    shards: DataFrame
    layout: KeyLayout
    n_bytes: int
    n_tokens: int
    n_words: int

    @classmethod
    def count(
        cls, texts: DataFrame, keys_fn: KeysFn, approx_n_keys: int, bits_per_pair: float
    ) -> NgramStore:
        """Count the keys in all blocks of ``texts``. ``approx_n_keys`` only sets the shard size."""
        layout = KeyLayout.for_filter(approx_n_keys, bits_per_pair)

        def count_blocks(batches: Batches) -> Batches:
            for block in text_blocks(batches, _COUNT_BLOCK_BYTES):
                yield layout.to_counted_rows(
                    *count_by_key(layout.fitted(keys_fn(block)))
                )

        def build_shard_row(batches: Batches) -> Batches:
            shard, keys, counts = _merge_shard_counts(layout, batches)
            words = keys[is_word(keys)]
            word_counts = counts[is_word(keys)]
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "cells": [bloom.build_shard(keys, counts, bits_per_pair).tobytes()],
                    "words": [words.tobytes()],
                    "counts": [word_counts.tobytes()],
                    "n_tokens": [word_counts.sum()],
                    "n_words": [len(words)],
                }
            )

        partial_counts = texts.mapInArrow(count_blocks, COUNTED_KEY_COLUMNS)
        task_id = floor(col("shard") / _SHARDS_PER_TASK).cast("int")
        partitioned = partial_counts.repartitionById(
            layout.n_shards // _SHARDS_PER_TASK, task_id
        )
        schema = (
            "shard bigint, cells binary, words binary, counts binary,"
            " n_tokens bigint, n_words bigint"
        )
        n_bytes = octet_length("cells") + octet_length("words") + octet_length("counts")
        shards = map_groups(partitioned, "shard", [], build_shard_row, schema)
        shards = materialize(shards.withColumn("n_bytes", n_bytes))
        size_columns = ["n_bytes", "n_tokens", "n_words"]
        totals = shards.agg(
            *(zeroifnull(F.sum(column)) for column in size_columns)
        ).first()
        return cls(shards.drop(*size_columns), layout, *totals)

    def map_with_copy(
        self, texts: DataFrame, results_fn: ResultsFn, schema: StructType
    ) -> DataFrame:
        """Apply ``results_fn`` to each block of ``texts``, using a broadcast copy of the store.

        The store is broadcast in parts so the driver's Python process never holds it all in memory.
        """
        sc = texts.sparkSession.sparkContext
        layout = self.layout
        n_parts = self.n_bytes // _PART_BYTES + 1
        shard_bounds = [
            part * layout.n_shards // n_parts for part in range(n_parts + 1)
        ]
        broadcasts = []
        for start, end in zip(shard_bounds, shard_bounds[1:]):
            rows = self.shards.where(col("shard").between(start, end - 1)).toArrow()
            broadcasts.append(
                sc.broadcast(tuple(_ShardGroup.of(rows.sort_by("shard").to_pylist())))
            )

        def look_up(keys: np.ndarray) -> Counts:
            splits = np.searchsorted(layout.shard_of(keys), shard_bounds[1:-1])
            requests = zip(broadcasts, np.split(keys, splits))
            counts = (
                _ShardGroup(*part.value).look_up(subset, layout)
                for part, subset in requests
            )
            return Counts(*map(np.concatenate, zip(*counts)))

        def process_blocks(batches: Batches) -> Batches:
            # Free memory this worker used for counting before loading the broadcast.
            pa.default_memory_pool().release_unused()
            for block in text_blocks(batches):
                yield results_fn(block, _deduplicated_lookup(layout, look_up))

        return materialize(texts.mapInArrow(process_blocks, schema))

    def map_with_requests(
        self,
        texts: DataFrame,
        keys_fn: KeysFn,
        results_fn: ResultsFn,
        schema: StructType,
    ) -> DataFrame:
        """Like ``map_with_copy``, but shuffle keys to their shards to support a store of any size.

        ``results_fn`` must look up the keys returned by ``keys_fn`` in a single call. Blocks are
        processed in waves, and each wave's shuffle files are freed before the next begins.
        """
        layout = self.layout

        def serialize_blocks(batches: Batches) -> Batches:
            for block in text_blocks(batches):
                yield pa.record_batch({"rows": [_serialize_block(block)]})

        def build_requests(batches: Batches) -> Batches:
            for batch in batches:
                for block_id, rows in zip(batch["block"], batch["rows"]):
                    requests = layout.to_rows(
                        count_by_key(layout.fitted(keys_fn(_deserialize_block(rows))))[
                            0
                        ]
                    )
                    yield requests.append_column(
                        "block", pa.repeat(block_id, len(requests))
                    )

        def probe(batches: Batches) -> Batches:
            shard_group = _ShardGroup.of([])
            for batch in batches:
                if not batch["block"][0].is_valid:
                    shard_group = _ShardGroup.of(batch[:1].to_pylist())
                    batch = batch[1:]
                keys, lengths = layout.from_rows(batch)
                counts = shard_group.look_up(keys, layout)
                yield pa.record_batch(
                    {
                        "block": batch["block"],
                        "shard": batch["shard"],
                        "levels": pack(counts.levels, lengths),
                        "exact": pack_masked(counts.exact, is_word(keys), lengths),
                    }
                )

        def process_block(batches: Batches) -> Batches:
            responses = pa.concat_batches(list(batches))

            def look_up(keys: np.ndarray) -> Counts:
                exact = np.zeros(len(keys), np.int64)
                exact[is_word(keys)] = unpack(responses["exact"], np.int64)[0]
                return Counts(unpack(responses["levels"])[0], exact)

            yield results_fn(
                _deserialize_block(responses["rows"][0]),
                _deduplicated_lookup(layout, look_up),
            )

        def process_wave(wave: DataFrame) -> DataFrame:
            requests = wave.mapInArrow(build_requests, f"{KEY_COLUMNS}, block bigint")
            # Shard rows have a null block and block rows a null shard, so each sorts first.
            by_shard = requests.unionByName(self.shards, allowMissingColumns=True)
            columns = "block bigint, shard bigint, levels binary, exact binary"
            counts = map_groups(
                by_shard.repartition("shard"), "shard", ["block"], probe, columns
            )
            by_block = counts.unionByName(wave, allowMissingColumns=True).repartition(
                "block"
            )
            return materialize(
                map_groups(by_block, "block", ["shard"], process_block, schema)
            )

        blocks = texts.mapInArrow(serialize_blocks, "rows binary")
        blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
        waves = (blocks.where(col("block") % _WAVES == wave) for wave in range(_WAVES))
        return reduce(DataFrame.union, map(process_wave, waves))


class _ShardGroup(NamedTuple):
    """Shards concatenated into flat arrays in ascending shard order."""

    shards: np.ndarray
    first_cells: np.ndarray
    cells: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: list[Mapping]) -> _ShardGroup:
        def concat_column(
            column: str, dtype: type, sentinel: bytes = b""
        ) -> np.ndarray:
            return np.frombuffer(
                b"".join([*(row[column] for row in rows), sentinel]), dtype
            )

        # Misses get index -1, so append sentinels: a shard with one empty cell and a count of 0.
        return cls(
            np.array([row["shard"] for row in rows], np.int64),
            lengths_to_offsets([len(row["cells"]) // 8 for row in rows] + [1]),
            concat_column("cells", np.uint64, bytes(8)),
            concat_column("words", np.uint64),
            concat_column("counts", np.int64, bytes(8)),
        )

    def look_up(self, keys: np.ndarray, layout: KeyLayout) -> Counts:
        result = Counts(np.zeros(len(keys), np.uint8), np.zeros(len(keys), np.int64))
        cell_offsets = self.first_cells[:-1]
        n_cells = np.diff(self.first_cells)
        for start in range(0, len(keys), _KEYS_PER_PROBE):
            span = slice(start, start + _KEYS_PER_PROBE)
            shard_idx = find_sorted(self.shards, layout.shard_of(keys[span]))
            result.levels[span] = bloom.read_levels(
                self.cells, keys[span], cell_offsets[shard_idx], n_cells[shard_idx]
            )
        word_idx = np.flatnonzero(is_word(keys))
        result.exact[word_idx] = self.counts[find_sorted(self.words, keys[word_idx])]
        return result


def _deduplicated_lookup(layout: KeyLayout, look_up_sorted: LookupFn) -> LookupFn:
    """Wrap a lookup that requires sorted, distinct keys so that it accepts arbitrary keys."""

    def look_up(keys: np.ndarray) -> Counts:
        unique_keys, inverse = np.unique(layout.fitted(keys), return_inverse=True)
        return Counts(*(values[inverse] for values in look_up_sorted(unique_keys)))

    return look_up


def _serialize_block(block: pa.RecordBatch) -> bytes:
    """Serialize a block to one compressed value, keeping its rows together and in order."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_batch(block)
    return sink.getvalue().to_pybytes()


def _deserialize_block(rows: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(rows.as_py(), options=options).read_next_batch()


def _merge_shard_counts(
    layout: KeyLayout, batches: Batches
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return a shard's id, distinct keys and counts, merging incrementally to limit memory use."""
    pending, n_pending = [], 0
    for batch in batches:
        for span in slice_by_cost(unpack(batch["counts"])[1], _KEYS_BEFORE_MERGING):
            if n_pending >= _KEYS_BEFORE_MERGING:
                pending = [count_by_key(*map(np.concatenate, zip(*pending)))]
                n_pending = 0
            pending.append(layout.from_counted_rows(batch[span]))
            n_pending += len(pending[-1][0])
    return batch["shard"][0].as_py(), *count_by_key(*map(np.concatenate, zip(*pending)))
