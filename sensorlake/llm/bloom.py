"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007).

A key with count c has *level* ``1 + floor(log2(c))``. The filter stores the pairs
``(key, 1), ..., (key, level)``, and a lookup probes increasing levels until a pair is absent.
Levels are never underestimated. The probability of overestimating by n is the false positive rate
to the power of n.
"""

from __future__ import annotations

import math

import numpy as np

from sensorlake.llm.arrays import mix64

_LEVELS = 63
# Each pair sets three bits in each of two 64-bit cells. This is nearly as accurate as six
# independent bits and needs a third of the memory accesses.
_FACTORS = mix64(np.arange(1, 2 * _LEVELS + 1, dtype=np.uint64)).reshape(_LEVELS, 2) | 1
# Precompute the three-bit masks, since a table lookup is cheaper than generating them.
_N_PATTERNS = 1 << 12
_PATTERNS = np.bitwise_or.reduce(
    1
    << (mix64(np.arange(3 * _N_PATTERNS, dtype=np.uint64)) & 63).reshape(3, _N_PATTERNS)
)

# Estimated count for each level: the geometric mean of its minimum and maximum count.
COUNT_OF_LEVEL = np.sqrt(
    2.0 ** np.arange(-1, _LEVELS) * (2.0 ** np.arange(_LEVELS + 1) - 1)
)


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_pair: float
) -> np.ndarray:
    """Build a shard sized to fit the given distinct keys and return its cells."""
    levels = np.frexp(counts)[1]
    cells = np.zeros(max(math.ceil(levels.sum() * bits_per_pair / 64), 1), np.uint64)
    for level, factors in enumerate(_FACTORS[: levels.max(initial=0)], 1):
        for factor in factors:
            np.bitwise_or.at(
                cells, *_cell_and_mask(keys, factor, np.uint64(len(cells)))
            )
        remaining = np.flatnonzero(levels > level)
        keys, levels = keys[remaining], levels[remaining]
    return cells


def read_levels(
    cells: np.ndarray, keys: np.ndarray, shard_offsets: np.ndarray, n_cells: np.ndarray
) -> np.ndarray:
    """Look up each key's level. ``shard_offsets`` and ``n_cells`` locate its shard in ``cells``."""
    levels = np.zeros(len(keys), np.uint8)
    active_idxs = np.arange(len(keys))
    n_cells = n_cells.astype(np.uint64)
    for level, factors in enumerate(_FACTORS, 1):
        is_present = np.ones(len(keys), bool)
        for factor in factors:
            cell, mask = _cell_and_mask(keys, factor, n_cells)
            is_present &= (cells[shard_offsets + cell] & mask) == mask
        hits = np.flatnonzero(is_present)
        if len(hits) == 0:
            break
        active_idxs, keys = active_idxs[hits], keys[hits]
        shard_offsets = shard_offsets[hits]
        n_cells = n_cells[hits]
        levels[active_idxs] = level
    return levels


def _cell_and_mask(
    keys: np.ndarray, factor: np.uint64, n_cells: np.ndarray | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bit mask for each key.

    Keys are already hashed, so the high 32 bits of a single multiplication are random enough.
    """
    hashes = keys * factor >> 32
    mask = _PATTERNS[hashes.view(np.int64) & _N_PATTERNS - 1]
    return (hashes * n_cells >> 32).view(np.int64), mask
