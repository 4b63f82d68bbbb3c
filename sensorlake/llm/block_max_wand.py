"""Block-max WAND (Ding and Suel, 2011) for a batch of queries over one inverted index segment.

Each query tracks its top-k hits, and the k-th score is its *threshold*. A document is fully scored
only if its score upper bound reaches the threshold, which rises as the search progresses:

1. A query skips the segment unless the sum of its posting lists' maxima reaches the threshold.
2. Otherwise it traverses the blocks in order. A document is a *pivot* if the sum of the query's
   block maxima at that document reaches the threshold. A short list has few postings per block,
   so each of its postings is treated as its own block, which keeps the bound tight.
3. Long lists, which hold most of a query's postings, are scored only in blocks with a pivot: first
   in single precision, then exactly for the candidates that may still reach the threshold.

All long lists share the same block boundaries, so similar queries can be processed in lockstep,
with one vectorized pruning decision for the whole group. A list is classified as long only for
query groups that use it frequently.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sensorlake.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    parent_indices,
    ranges,
    find_runs,
    slice_by_cost,
)

BLOCK_DOCS = 64
LONG_LISTS = 2048
# Scores are rounded so that floating-point summation order cannot affect tie-breaking.
DECIMALS = 7

_QUERIES_IN_STEP = 512
_BLOCKS_PER_STRIDE = 8
# A list is long if it contributes to more than this fraction of all (query, document) pairs.
_LONG_LIST_FRACTION = 1 / 250
# Short lists are padded to full rows of this many postings, and each row is read contiguously.
_ROW_POSTINGS = 8
_POSTINGS_PER_BATCH = 1 << 15
_COMMON_TERMS = 256
_MAX_CLUSTERS = 16
_SLACK = 10.0**-DECIMALS


@dataclass(frozen=True)
class Segment:
    """Posting lists for a subset of documents, concatenated in ``terms`` order.

    Each posting has an index into ``doc_ids`` and an *impact*: its score per unit of query weight.
    """

    doc_ids: np.ndarray
    terms: np.ndarray
    n_postings: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray


def order_by_cluster(
    terms: np.ndarray, texts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return text indices sorted by cluster (e.g. language), then by descending length.

    ``terms`` and ``texts`` hold each posting's zero-based term and text index. Each text is assigned
    to the closest principal direction of the common-term incidence matrix. The ordering keeps block
    maxima low and does not affect search results.
    """
    doc_freqs = np.bincount(terms)
    common = np.argsort(-doc_freqs)[:_COMMON_TERMS]
    column = np.full(len(doc_freqs), _COMMON_TERMS)
    column[common] = np.arange(len(common))
    incidence = np.zeros((len(lengths), _COMMON_TERMS + 1), bool)
    incidence[texts, column[terms]] = True
    incidence = incidence[:, :-1].astype(np.float32)
    projections = (
        incidence @ np.linalg.eigh(incidence.T @ incidence)[1][:, -_MAX_CLUSTERS:]
    )
    return np.lexsort((-lengths, np.hstack([projections, -projections]).argmax(axis=1)))


class _Cursors(NamedTuple):
    """Parallel arrays with one entry per query term: query index, posting list and term weight."""

    query: np.ndarray
    posting_list: np.ndarray
    weight: np.ndarray

    def where(self, mask: np.ndarray) -> _Cursors:
        indices = np.flatnonzero(mask)
        return _Cursors(*(field[indices] for field in self))


class TopHits:
    """Running top-k hits for a batch of queries, ordered by descending score, then ascending id."""

    def __init__(
        self, terms: np.ndarray, weights: np.ndarray, n_terms: np.ndarray, k: int
    ) -> None:
        """Initialize from flat ``terms`` and positive ``weights``, with ``n_terms`` per query."""
        self.vocabulary, terms = np.unique(terms, return_inverse=True)
        order = order_by_cluster(terms, parent_indices(n_terms), n_terms)
        offsets = lengths_to_offsets(n_terms)
        self.groups = []
        for start in range(0, len(order), _QUERIES_IN_STEP):
            rows = order[start : start + _QUERIES_IN_STEP]
            indices = ranges(offsets[rows], n_terms[rows])
            self.groups.append(
                (rows, parent_indices(n_terms[rows]), terms[indices], weights[indices])
            )
        self.scores = np.full((len(n_terms), k), -np.inf)
        self.doc_ids = np.zeros((len(n_terms), k), np.int64)
        self.blocks_met = self.blocks_scored = self.docs_scored_exactly = 0

    def search(self, segment: Segment) -> None:
        lists = _PostingLists(segment, self.vocabulary)
        self.blocks_met += len(self.scores) * lists.n_blocks
        for rows, query, posting_list, weight in self.groups:
            maxima = lists.maxima[posting_list]
            is_active = np.bincount(query, weight * maxima, len(rows)) > self._floors(
                rows
            )
            cursors = _Cursors(query, posting_list, weight)
            if not is_active.all():
                reindexed = cursors._replace(query=(np.cumsum(is_active) - 1)[query])
                cursors = reindexed.where(is_active[query])
            if is_active.any():
                self._traverse(lists, rows[is_active], cursors)

    def _traverse(
        self, lists: _PostingLists, rows: np.ndarray, cursors: _Cursors
    ) -> None:
        """Traverse the blocks for the queries in ``rows``. ``cursors.query`` indexes ``rows``."""
        long_lists, long_cursors, short_cursors = lists.divide(len(rows), cursors)
        approx_weights = np.zeros((len(rows), len(long_lists)), np.float32)
        approx_weights[long_cursors.query, long_cursors.posting_list] = (
            long_cursors.weight
        )
        # All summands are non-negative, so this bounds the relative error of a float32 sum.
        rel_error = (len(long_lists) + 4) * 2.0**-23
        short_scores, upper_bounds = lists.short_scores(len(rows), short_cursors)
        upper_bounds += (1 + rel_error) * (
            approx_weights @ lists.block_maxima[long_lists]
        )

        # Score the first block separately to establish a threshold for the rest.
        all_blocks = np.arange(lists.n_blocks)
        for blocks in np.split(all_blocks, all_blocks[1::_BLOCKS_PER_STRIDE]):
            has_pivot = upper_bounds[:, blocks] > self._floors(rows)[:, None]
            active = np.flatnonzero(has_pivot.any(axis=1))
            blocks = blocks[has_pivot.any(axis=0)]
            if len(active) == 0:
                continue
            self.blocks_scored += len(active) * len(blocks)
            docs = (blocks[:, None] * BLOCK_DOCS + np.arange(BLOCK_DOCS)).ravel()
            impacts = lists.rough_impacts[np.ix_(long_lists, blocks)].reshape(
                -1, len(docs)
            )
            approx_scores = short_scores[np.ix_(active, blocks)].reshape(-1, len(docs))
            approx_scores += approx_weights[active] @ impacts
            query, doc_idxs = self._contenders(rows[active], approx_scores, rel_error)
            query, doc = active[query], docs[doc_idxs]
            scores = short_scores[(query, *divmod(doc, BLOCK_DOCS))]
            scores += lists.long_scores(long_lists, long_cursors, query, doc)
            self._offer(rows[query], scores, lists.doc_ids[doc])

    def _floors(self, rows: np.ndarray) -> np.ndarray:
        """Return the cutoff a score must exceed to reach each query's threshold after rounding."""
        return np.maximum(self.scores[rows, -1] - _SLACK, 0)

    def _contenders(
        self, rows: np.ndarray, scores: np.ndarray, rel_error: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of top-k candidates in the approximate ``scores``."""
        k = self.scores.shape[1]
        cutoffs = self._floors(rows) * (1 - rel_error)
        active_rows = np.flatnonzero(scores.max(axis=1) > cutoffs)
        scores = scores[active_rows]
        cutoffs = cutoffs[active_rows]
        if scores.shape[1] > k:
            cutoffs = np.maximum(
                cutoffs, np.partition(scores, -k)[:, -k] * (1 - 2 * rel_error) - _SLACK
            )
        row, column = np.divmod(
            np.flatnonzero(scores > cutoffs[:, None]), scores.shape[1]
        )
        return active_rows[row], column

    def _offer(self, rows: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge new hits into the top k. Hits for the same query must be contiguous."""
        self.docs_scored_exactly += len(rows)
        k, (starts, counts) = self.scores.shape[1], find_runs(rows)
        rows = rows[starts]
        indices = (parent_indices(counts), ranges(k, counts))
        all_scores = np.full((len(rows), k + counts.max(initial=0)), -np.inf)
        all_ids = np.zeros(all_scores.shape, np.int64)
        all_scores[:, :k], all_scores[indices] = self.scores[rows], scores.round(
            DECIMALS
        )
        all_ids[:, :k], all_ids[indices] = self.doc_ids[rows], doc_ids
        top_k = np.lexsort((all_ids, -all_scores))[:, :k]
        self.scores[rows] = np.take_along_axis(all_scores, top_k, axis=1)
        self.doc_ids[rows] = np.take_along_axis(all_ids, top_k, axis=1)


class _PostingLists:
    """A segment's posting list for each vocabulary term, with upper bounds on their impacts."""

    def __init__(self, segment: Segment, vocabulary: np.ndarray) -> None:
        self.doc_ids = segment.doc_ids
        self.n_blocks = -(-len(segment.doc_ids) // BLOCK_DOCS)
        offsets = lengths_to_offsets(segment.n_postings)
        term_idxs = find_sorted(segment.terms, vocabulary)
        # Terms missing from the segment have index -1, which maps to an empty list.
        self.maxima = np.append(np.maximum.reduceat(segment.impacts, offsets[:-1]), 0)[
            term_idxs
        ]
        starts = offsets[term_idxs]
        lengths = np.append(segment.n_postings, 0)[term_idxs]

        self.n_rows = -(-lengths // _ROW_POSTINGS)
        self.first_rows = lengths_to_offsets(self.n_rows)
        postings = ranges(starts, lengths)
        padded_idxs = ranges(self.first_rows[:-1] * _ROW_POSTINGS, lengths)
        self.docs = np.zeros((self.first_rows[-1], _ROW_POSTINGS), segment.docs.dtype)
        self.impacts = np.zeros(self.docs.shape)
        self.docs.ravel()[padded_idxs] = segment.docs[postings]
        self.impacts.ravel()[padded_idxs] = segment.impacts[postings]
        self._totals = np.empty((_QUERIES_IN_STEP, self.n_blocks, BLOCK_DOCS))

        longest = np.argsort(-lengths)[:LONG_LISTS]
        self.long_lengths = lengths[longest]
        self.long_starts = self.first_rows[longest] * _ROW_POSTINGS
        self.long_place = np.full(len(vocabulary), len(longest))
        self.long_place[longest] = np.arange(len(longest))
        postings = ranges(starts[longest], self.long_lengths)
        flat_idxs = (
            parent_indices(self.long_lengths) * (self.n_blocks * BLOCK_DOCS)
            + segment.docs[postings]
        )
        approx_impacts = segment.impacts[postings].astype(np.float32)
        self.rough_impacts = np.zeros(
            (len(longest), self.n_blocks, BLOCK_DOCS), np.float32
        )
        self.rough_impacts.ravel()[flat_idxs] = approx_impacts
        self.place_in_list = np.zeros(self.rough_impacts.size, np.uint16)
        self.place_in_list[flat_idxs] = ranges(0, self.long_lengths)
        self.block_maxima = np.zeros((len(longest), self.n_blocks), np.float32)
        np.maximum.at(
            self.block_maxima.ravel(), flat_idxs // BLOCK_DOCS, approx_impacts
        )

    def divide(
        self, n_queries: int, cursors: _Cursors
    ) -> tuple[np.ndarray, _Cursors, _Cursors]:
        """Return a query group's long lists, long-list cursors and short-list cursors.

        In the long-list cursors, ``posting_list`` is an index into the returned long lists.
        """
        indices = self.long_place[cursors.posting_list]
        n_lists = len(self.long_lengths)
        n_pairs = np.bincount(indices, minlength=n_lists + 1) * np.append(
            self.long_lengths, 0
        )
        is_long = n_pairs > _LONG_LIST_FRACTION * n_queries * len(self.doc_ids)
        long_mask = is_long[indices]
        long_cursors = cursors._replace(
            posting_list=(np.cumsum(is_long) - 1)[indices]
        ).where(long_mask)
        return np.flatnonzero(is_long), long_cursors, cursors.where(~long_mask)

    def short_scores(
        self, n_queries: int, cursors: _Cursors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cursors' partial scores by (query, block, document) and their block maxima.

        The scores share a buffer that the next call overwrites.
        """
        totals = self._totals[:n_queries]
        maxima = np.empty((n_queries, self.n_blocks))
        n_rows = self.n_rows[cursors.posting_list]
        n_docs = self.n_blocks * BLOCK_DOCS
        rows = ranges(self.first_rows[cursors.posting_list], n_rows)
        cursor_offsets = np.searchsorted(cursors.query, np.arange(n_queries + 1))
        row_offsets = lengths_to_offsets(n_rows)[cursor_offsets]
        lengths = n_rows * _ROW_POSTINGS
        block_starts = np.arange(0, n_docs, BLOCK_DOCS)
        # Process one query at a time to keep its accumulators in the CPU cache.
        for query, sums in enumerate(totals.reshape(n_queries, n_docs)):
            cursor_slice = slice(cursor_offsets[query], cursor_offsets[query + 1])
            posting_rows = rows[row_offsets[query] : row_offsets[query + 1]]
            term_scores = self.impacts.take(posting_rows, axis=0).ravel()
            term_scores *= cursors.weight[cursor_slice].repeat(lengths[cursor_slice])
            sums.fill(0)
            np.add.at(
                sums,
                self.docs.take(posting_rows, axis=0).ravel().astype(np.intp),
                term_scores,
            )
            np.maximum.reduceat(sums, block_starts, out=maxima[query])
        return totals, maxima

    def long_scores(
        self,
        long_lists: np.ndarray,
        cursors: _Cursors,
        queries: np.ndarray,
        docs: np.ndarray,
    ) -> np.ndarray:
        """Return the long lists' exact score contribution for each (query, document) pair."""
        unique_queries, row = np.unique(queries, return_inverse=True)
        unique_docs, column = np.unique(docs, return_inverse=True)
        starts = np.searchsorted(cursors.query, unique_queries)
        counts = np.searchsorted(cursors.query, unique_queries, "right") - starts
        # One matrix product is cheaper when many queries share candidates, as with duplicates.
        if counts[row].sum() > len(long_lists) * len(unique_docs):
            indices = ranges(starts, counts)
            weights = np.zeros((len(unique_queries), len(long_lists)))
            weights[parent_indices(counts), cursors.posting_list[indices]] = (
                cursors.weight[indices]
            )
            return (weights @ self._exact_impacts(long_lists[:, None], unique_docs))[
                row, column
            ]

        starts = starts[row]
        counts = counts[row]
        scores = np.zeros(len(docs))
        for batch in slice_by_cost(counts, _POSTINGS_PER_BATCH):
            indices = ranges(starts[batch], counts[batch])
            pair = parent_indices(counts[batch])
            impacts = self._exact_impacts(
                long_lists[cursors.posting_list[indices]], docs[batch][pair]
            )
            np.add.at(scores[batch], pair, cursors.weight[indices] * impacts)
        return scores

    def _exact_impacts(self, long_lists: np.ndarray, docs: np.ndarray) -> np.ndarray:
        offsets = self.place_in_list[long_lists * (self.n_blocks * BLOCK_DOCS) + docs]
        postings = self.long_starts[long_lists] + offsets
        return self.impacts.ravel()[postings] * (self.docs.ravel()[postings] == docs)
