"""Sharding of 64-bit n-gram keys, and their serialization for the shuffle.

A key consists of a shard ID, a 32-bit *head* and a *tail*. Words are counted exactly and need the
full key. Longer n-grams only go into a Bloom filter, whose false positive rate far exceeds the head
collision rate, so their tails are omitted. The lowest bit of a head flags whether a tail follows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sensorlake.llm.arrays import lengths_to_offsets, pack, find_runs, unpack

# Set in single-word keys and cleared in the keys of longer n-grams.
WORD_BIT = np.uint64(1)

KEY_COLUMNS = "shard bigint, heads binary, tails binary"
COUNTED_KEY_COLUMNS = f"{KEY_COLUMNS}, counts binary, large_counts binary"

_KEYS_PER_SHARD = 1 << 20
_MIN_SHARD_BITS = 5
# In a full shard, 1 in 2,000 n-grams has a head collision. A filter with this many bits per pair
# has a false positive rate of about 1 in 200.
_MAX_BITS_PER_PAIR_WITHOUT_TAILS = 12
# Counts are serialized as one byte. This sentinel means the count is stored in ``large_counts``.
_LARGE_COUNT = 255


@dataclass(frozen=True)
class KeyLayout:
    """Key layout for ``2 ** shard_bits`` shards. Only words have tails unless ``all_have_tails``."""

    shard_bits: int
    all_have_tails: bool

    @classmethod
    def for_filter(cls, estimated_n_keys: int, bits_per_pair: float) -> KeyLayout:
        shard_bits = max(
            (estimated_n_keys // _KEYS_PER_SHARD).bit_length(), _MIN_SHARD_BITS
        )
        return cls(shard_bits, bits_per_pair > _MAX_BITS_PER_PAIR_WITHOUT_TAILS)

    @property
    def n_shards(self) -> int:
        return 1 << self.shard_bits

    def fitted(self, hashes: np.ndarray) -> np.ndarray:
        """Convert hashes to keys in this layout, preserving ``WORD_BIT`` for words."""
        tail_flag = np.uint64(1 << 32 - self.shard_bits)
        has_tail = is_word(hashes) | self.all_have_tails
        return np.where(has_tail, hashes | tail_flag, hashes & ~(2 * tail_flag - 1))

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 64 - self.shard_bits).view(np.int64)

    def to_rows(self, keys: np.ndarray) -> pa.RecordBatch:
        """Serialize ascending keys into one ``KEY_COLUMNS`` row per shard."""
        shards = self.shard_of(keys)
        local_keys = keys << self.shard_bits
        heads, (starts, lengths) = (local_keys >> 32).astype(np.uint32), find_runs(
            shards
        )
        tails = pack_masked(local_keys.astype(np.uint32), (heads & 1) > 0, lengths)
        columns = {
            "shard": shards[starts],
            "heads": pack(heads, lengths),
            "tails": tails,
        }
        return pa.record_batch(columns)

    def from_rows(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize ``KEY_COLUMNS`` rows, returning the keys and the number of keys per row."""
        heads, lengths = unpack(rows["heads"], np.uint32)
        keys = heads.astype(np.uint64) << 32
        keys[(heads & 1) > 0] |= unpack(rows["tails"], np.uint32)[0]
        keys >>= self.shard_bits
        keys |= np.repeat(
            rows["shard"].to_numpy().view(np.uint64) << 64 - self.shard_bits, lengths
        )
        return keys, lengths

    def to_counted_rows(self, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Serialize ascending keys and their mostly small counts as ``COUNTED_KEY_COLUMNS`` rows."""
        _, lengths = find_runs(self.shard_of(keys))
        small_counts = pack(counts.clip(max=_LARGE_COUNT).astype(np.uint8), lengths)
        large_counts = pack_masked(counts, counts >= _LARGE_COUNT, lengths)
        rows = self.to_rows(keys)
        return rows.append_column("counts", small_counts).append_column(
            "large_counts", large_counts
        )

    def from_counted_rows(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        counts = unpack(rows["counts"])[0].astype(np.int64)
        counts[counts == _LARGE_COUNT] = unpack(rows["large_counts"], np.int64)[0]
        return self.from_rows(rows)[0], counts


def is_word(keys: np.ndarray) -> np.ndarray:
    return (keys & WORD_BIT) > 0


def pack_masked(
    values: np.ndarray, mask: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    """Pack the values selected by ``mask`` in each row. Input row ``lengths`` must be nonzero."""
    n_selected = np.add.reduceat(mask, lengths_to_offsets(lengths)[:-1], dtype=np.int64)
    return pack(values[mask], n_selected)
