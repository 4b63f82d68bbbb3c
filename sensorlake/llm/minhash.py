"""Word shingling, MinHash signatures and Jaccard similarity estimation."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa

from sensorlake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    ranges,
    mix64,
    slice_by_cost,
)
from sensorlake.llm.words import extend_phrase_hashes, word_hashes

_BATCH_SIZE = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct ``width``-word shingles, and the size of each set.

    A text with fewer than ``width`` words, including an empty text, yields a single shingle.
    """
    words, n_words = word_hashes(texts)
    padding = np.maximum(width - n_words, 0)
    words = np.insert(words, np.repeat(np.cumsum(n_words), padding), 1)
    n_words = n_words + padding
    shingles = words
    for shift in range(1, width):
        shingles = extend_phrase_hashes(shingles[:-1], words[shift:])
    n_shingles = n_words - width + 1
    shingles = shingles[ranges(lengths_to_offsets(n_words)[:-1], n_shingles)]

    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1]] = True
    return shingles[is_first], np.add.reduceat(is_first, offsets[:-1], dtype=np.int64)


def fingerprints(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return two 64-bit hashes per set. Identical sets have identical fingerprints."""
    starts = lengths_to_offsets(sizes)[:-1]
    return np.column_stack(
        [np.add.reduceat(hashes, starts) for hashes in (shingles, mix64(shingles))]
    )


def signatures(shingles: np.ndarray, sizes: np.ndarray, n_hashes: int) -> np.ndarray:
    """Return 16-bit MinHash signatures, with one row per set and ``n_hashes`` columns."""
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    values = shingles.astype(np.uint32) | 1
    offsets = lengths_to_offsets(sizes)
    min_hashes = np.empty((n_hashes, len(sizes)), np.uint32)
    for batch in slice_by_cost(sizes, _BATCH_SIZE):
        batch_values = values[offsets[batch.start] : offsets[batch.stop]]
        starts = lengths_to_offsets(sizes[batch])[:-1]
        for row, multiplier in zip(min_hashes, multipliers):
            row[batch] = np.minimum.reduceat(batch_values * multiplier, starts)
    return (min_hashes.T >> 1).astype(np.uint16, order="C")


def threshold_probabilities(threshold: float, n_compared: int) -> list[float]:
    """Return ``P(similarity >= threshold)`` for 0, 1, ... matches in ``n_compared`` MinHash values.

    Under a uniform prior, m matches give a Beta(m + 1, n - m + 1) posterior, whose tail above the
    threshold equals the binomial probability of at most m successes in n + 1 trials.
    """
    n_trials = n_compared + 1
    binomial_pmf = (
        math.comb(n_trials, m) * threshold**m * (1 - threshold) ** (n_trials - m)
        for m in range(n_trials)
    )
    return list(accumulate(binomial_pmf))


class IntersectionCounter:
    """Computes exact intersection sizes for sets in the same group.

    Each set is stored as a bitset, with one bit per shingle that occurs more than once in its group.
    """

    def __init__(
        self, shingles: np.ndarray, sizes: np.ndarray, group_ids: np.ndarray
    ) -> None:
        """``group_ids`` holds the zero-based group ID of each set and must be sorted ascending."""
        set_idx = parent_indices(sizes)
        salted_shingles = pa.array(
            shingles + mix64(group_ids.astype(np.uint64))[set_idx]
        )
        # Dictionary IDs are assigned in order of first appearance, so a group's IDs are contiguous.
        shingle_ids = salted_shingles.dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(shingle_ids) > 1
        group_by_shingle = np.empty(len(is_shared), np.int64)
        group_by_shingle[shingle_ids] = group_ids[set_idx]
        n_shared = np.bincount(group_by_shingle[is_shared], minlength=group_ids[-1] + 1)
        bit_by_shingle = (
            np.cumsum(is_shared) - 1 - lengths_to_offsets(n_shared)[group_by_shingle]
        )

        self.n_cells = (n_shared // 64 + 1)[group_ids]
        self.first_cell = lengths_to_offsets(self.n_cells)
        self.cells = np.zeros(self.first_cell[-1], np.uint64)
        set_idx = set_idx[is_shared[shingle_ids]]
        bit_idx = bit_by_shingle[shingle_ids[is_shared[shingle_ids]]]
        np.add.at(
            self.cells,
            self.first_cell[set_idx] + (bit_idx >> 6),
            1 << (bit_idx & 63).view(np.uint64),
        )

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_sizes = np.empty(len(left), np.int64)
        for batch in slice_by_cost(self.n_cells[left], _BATCH_SIZE):
            n_cells = self.n_cells[left[batch]]
            left_idx, right_idx = (
                ranges(self.first_cell[side[batch]], n_cells) for side in (left, right)
            )
            popcounts = np.bitwise_count(self.cells[left_idx] & self.cells[right_idx])
            intersection_sizes[batch] = np.add.reduceat(
                popcounts, lengths_to_offsets(n_cells)[:-1], dtype=np.int64
            )
        return intersection_sizes
