"""Helpers for ragged arrays, represented within tasks as a flat values array plus row lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def count_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their frequencies, or summed ``counts`` if given."""
    if counts is None:
        keys = np.sort(keys)
        starts, lengths = find_runs(keys)
        return keys[starts], lengths
    # Pre-aggregated keys arrive as sorted runs, so the stable sort only has to merge them.
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts, _ = find_runs(keys)
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def find_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in the ascending array ``sorted_keys``, or -1 if not found."""
    if len(sorted_keys) == 0:
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_keys[:-1], keys)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def slice_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``max_cost``. Oversized items get their own slice."""
    cum_costs, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            int(np.searchsorted(cum_costs, cum_costs[start] + max_cost, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys ^= keys >> 27
    keys *= 0x94D049BB133111EB
    keys ^= keys >> 31
    return keys


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialize each row as one binary value, which Spark transfers without decoding."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def unpack(column: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of a binary or string column. Null rows are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets) // values.itemsize
