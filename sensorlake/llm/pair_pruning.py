"""Prune candidate pairs by MinHash signature within a task, and verify the remaining pairs.

A *tile* is a set of rows whose signatures match on one band. Within a tile, side 0 is self-joined
and side 1 is cross-joined with side 2. Batches are sorted by tile and side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sensorlake.llm import minhash
from sensorlake.llm.arrays import (
    parent_indices,
    ranges,
    find_runs,
    slice_by_cost,
    unpack,
)
from sensorlake.llm.components import merge_local_components
from sensorlake.llm.frames import Batches
from sensorlake.operators.blocks import to_vector

_PAIRS_PER_BATCH = 1 << 17
_ROWS_PER_BATCH = 1 << 14
_SHINGLES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class PairFilters:
    """Candidate pair filters. ``least_agreeing`` is the minimum cumulative match count per band."""

    threshold: float
    width: int
    band_size: int
    least_agreeing: tuple[int, ...]

    @classmethod
    def with_tolerance(
        cls,
        tolerance: float,
        threshold: float,
        width: int,
        n_bands: int,
        band_size: int,
    ) -> PairFilters:
        """Drop a pair once its probability of reaching the threshold is below ``tolerance``."""
        n_compared = range(band_size, n_bands * band_size + 1, band_size)
        band_probs = (minhash.threshold_probabilities(threshold, n) for n in n_compared)
        # Always keep pairs with identical signatures, even if the threshold is 1.
        min_matches = (
            int(np.searchsorted(probs[:-1], tolerance)) for probs in band_probs
        )
        return cls(threshold, width, band_size, tuple(min_matches))

    def needed_rows(self, batches: Batches) -> Batches:
        """Yield ``node, band, tile, side`` for rows in at least one pair that passes pruning."""
        for tiles in _rebatch_by_tile(batches, None, _ROWS_PER_BATCH):
            is_needed = np.zeros(len(tiles), bool)
            for left, right in self._plausible(tiles):
                is_needed[left] = is_needed[right] = True
            yield tiles.select(["node", "band", "tile", "side"]).filter(is_needed)

    def links(self, batches: Batches) -> Batches:
        """Yield both ids and the similarity of each verified pair."""
        for tiles in _rebatch_by_tile(batches, "size", _SHINGLES_PER_BATCH):
            for left, right, similarity in self._verified(tiles):
                pair_ids = {
                    "one": tiles["id"].take(left),
                    "other": tiles["id"].take(right),
                }
                yield pa.record_batch(pair_ids | {"similarity": similarity})

    def digests(self, batches: Batches) -> Batches:
        """Yield each linked node's smallest connected node and near-duplicate count, per batch."""
        for tiles in _rebatch_by_tile(batches, "size", _SHINGLES_PER_BATCH):
            nodes, node_idx = np.unique(to_vector(tiles, "node"), return_inverse=True)
            parents = np.arange(len(nodes))
            n_near = np.zeros(len(nodes), np.int64)
            copies = to_vector(tiles, "copies")
            for left, right, _ in self._verified(tiles):
                np.add.at(n_near, node_idx[left], copies[right])
                np.add.at(n_near, node_idx[right], copies[left])
                parents = merge_local_components(
                    parents, node_idx[left], node_idx[right]
                )
            summary = pa.record_batch(
                {"node": nodes, "root": nodes[parents], "n_near": n_near}
            )
            yield summary.filter(n_near > 0)

    def _verified(self, tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row pairs that meet the threshold, with their exact Jaccard similarity."""
        shingles, sizes = minhash.shingle_sets(tiles["text"], self.width)
        counter = minhash.IntersectionCounter(shingles, sizes, _tile_numbers(tiles))
        for left, right in self._plausible(tiles):
            intersection = counter.between(left, right)
            similarity = intersection / (sizes[left] + sizes[right] - intersection)
            is_link = similarity >= self.threshold
            yield left[is_link], right[is_link], similarity[is_link]

    def _plausible(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row pairs that pass the size and signature filters and match no earlier band."""
        sizes = to_vector(tiles, "size")
        bands = to_vector(tiles, "band")
        signatures = unpack(tiles["signature"], np.uint16)[0].reshape(len(tiles), -1)
        signatures = np.ascontiguousarray(signatures.T).reshape(
            -1, self.band_size, len(tiles)
        )
        for left, right in _pairs_in_tiles(tiles):
            ratio = np.minimum(sizes[left], sizes[right]) / np.maximum(
                sizes[left], sizes[right]
            )
            left, right = left[ratio >= self.threshold], right[ratio >= self.threshold]
            total_matches = np.zeros(len(left), np.int16)
            for band, (columns, min_matches) in enumerate(
                zip(signatures, self.least_agreeing)
            ):
                band_matches = sum(
                    (col[left] == col[right]).view(np.int8) for col in columns
                )
                total_matches += band_matches
                no_earlier_match = (band_matches < self.band_size) | (
                    bands[left] <= band
                )
                keep = no_earlier_match & (total_matches >= min_matches)
                if not keep.all():
                    left, right, total_matches = (
                        left[keep],
                        right[keep],
                        total_matches[keep],
                    )
            yield left, right


def _rebatch_by_tile(batches: Batches, cost_column: str | None, limit: int) -> Batches:
    """Rebatch on tile boundaries, up to ``limit`` rows or total cost unless one tile exceeds it."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts, n_rows = find_runs(to_vector(batch, "tile"))
        costs = (
            np.add.reduceat(to_vector(batch, cost_column), starts)
            if cost_column
            else n_rows
        )
        chunks = [
            batch.slice(starts[span.start], n_rows[span].sum())
            for span in slice_by_cost(costs, limit)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _tile_numbers(tiles: pa.RecordBatch) -> np.ndarray:
    return parent_indices(find_runs(to_vector(tiles, "tile"))[1])


def _pairs_in_tiles(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sides = to_vector(tiles, "side")
    row_idx = np.arange(len(tiles))
    sort_keys = 3 * _tile_numbers(tiles) + sides
    starts = np.where(
        sides == 0, row_idx + 1, np.searchsorted(sort_keys, sort_keys, "right")
    )
    n_partners = np.searchsorted(sort_keys, sort_keys + (sides == 1), "right") - starts
    for span in slice_by_cost(n_partners, _PAIRS_PER_BATCH):
        yield np.repeat(row_idx[span], n_partners[span]), ranges(
            starts[span], n_partners[span]
        )
