"""Approximate nearest neighbours by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as binary codes using a learned rotation (iterative quantisation; Gong and
Lazebnik, 2011). Codes are split into m substrings, each with its own hash table. Two codes within
Hamming distance r differ by at most r / m bits in some substring, so probing every table to that
distance finds all codes within the radius. Candidates are then reranked by exact vector distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    lit,
    pmod,
    size,
    sort_array,
    transform,
    xxhash64,
)

from sensorlake.llm.arrays import lengths_to_offsets, ranges
from sensorlake.llm.frames import Batches, sample_by_hash
from sensorlake.llm.sharded_search import (
    search_top_k,
    to_hit_lists,
    n_shards_for,
    explode_ranked_hits,
)
from sensorlake.operators.blocks import to_vector
from sensorlake.scratch import checkpoint

MAX_BITS = 64

_ROTATION_STEPS = 30
_TRIAL_QUERIES = 500
_MIN_SUBSTRING_BITS = 4


@dataclass(frozen=True)
class HashingIndex:
    """Search index holding the vectors, their binary encoder and the neighbour count ``k``."""

    vectors: DataFrame
    n_vectors: int
    coder: BinaryEncoder
    k: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        k: int = 10,
        *,
        recall: float = 0.98,
        sample_rows: int = 20_000,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> HashingIndex:
        """Fit the encoder on a random sample of at most ``sample_rows`` vectors.

        Picks the smallest Hamming radius that achieves ``recall`` for the ``k`` nearest neighbours
        within the sample. Searches run over the full dataset, where neighbours are even closer.

        Rows are dropped if their id is null, or if their vector is null, is all zeros, has a null
        or non-finite component, or doesn't have the most common dimension. Duplicate rows are kept.
        """
        vectors = _filter_valid_vectors(df, id_column, vector_column)
        dim_counts = vectors.groupBy(size("vector").alias("length")).count()
        dim, n_vectors = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
        vectors = vectors.where(size("vector") == dim)
        sample = sample_by_hash(vectors, col("id"), n_vectors, sample_rows).toArrow()
        # Deduplicate the sample: duplicates match at any radius and would bias the radius too low.
        sample = np.unique(_to_matrix(sample["vector"].combine_chunks(), dim), axis=0)
        return cls(
            vectors,
            n_vectors,
            BinaryEncoder.learn(sample).with_radius_for(sample, k, recall),
            k,
        )

    def search(
        self,
        queries: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k`` vectors.

        The score is the double-precision Euclidean distance, and ties go to the smaller id. Rows
        with the query's own id are excluded. If fewer than ``k`` rows are within the radius, it is
        expanded for that query until enough are found or no rows remain. Queries are validated
        like indexed rows and deduplicated by id, keeping the vector that sorts last.
        """
        dim = len(self.coder.mean)
        search_fn = partial(_search_shard, self.coder, self.k)
        valid_queries = _filter_valid_vectors(queries, id_column, vector_column).where(
            size("vector") == dim
        )
        unique_queries = checkpoint(
            valid_queries.groupBy("id").agg(F.max("vector")).toDF("query_id", "vector")
        )

        n_shards = n_shards_for(self.vectors, 8 * dim * self.n_vectors)
        sharded = self.vectors.withColumn("shard", pmod(xxhash64("id"), lit(n_shards)))
        hit_schema = "beyond bigint, score double, vec_id bigint"
        top_k = search_top_k(
            unique_queries,
            8 * dim * unique_queries.count(),
            sharded,
            n_shards,
            search_fn,
            hit_schema,
            self.k,
        )
        by_distance = sort_array(
            transform("hits", lambda hit: hit.dropFields("beyond"))
        )
        hits = explode_ranked_hits(top_k, by_distance)
        return hits.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class BinaryEncoder:
    """Encoder that sets bit i if the centred vector projects positively on ``directions[:, i]``."""

    mean: np.ndarray
    directions: np.ndarray
    radius: int = MAX_BITS

    @classmethod
    def learn(cls, sample: np.ndarray) -> BinaryEncoder:
        """Fit the principal components and rotate them to minimise quantisation error."""
        mean = sample.sum(axis=0) / max(len(sample), 1)
        centred = sample - mean
        components = np.linalg.eigh(centred.T @ centred)[1][:, -MAX_BITS:]
        projected = centred @ components
        n_bits = components.shape[1]
        rotation = np.linalg.qr(
            np.random.default_rng(0).standard_normal((n_bits, n_bits))
        )[0]
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vt
        return cls(mean, components @ rotation)

    def with_radius_for(
        self, sample: np.ndarray, k: int, recall: float
    ) -> BinaryEncoder:
        if len(sample) <= k:
            return self
        codes = self.encode(sample)
        centred = sample - self.mean
        hamming_dists = []
        squared_norms = np.square(centred).sum(axis=1)
        for i in np.random.default_rng(0).permutation(len(sample))[:_TRIAL_QUERIES]:
            relative_dists = squared_norms - 2 * (centred @ centred[i])
            relative_dists[i] = np.inf
            hamming_dists.append(
                np.bitwise_count(
                    codes[np.argpartition(relative_dists, k)[:k]] ^ codes[i]
                )
            )
        return replace(
            self, radius=int(np.quantile(hamming_dists, recall, method="higher"))
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = ((vectors - self.mean) @ self.directions > 0).astype(np.uint64)
        return (bits << np.arange(self.directions.shape[1], dtype=np.uint64)).sum(
            axis=1
        )


class SubstringTables:
    """Hash tables that index binary codes by substring value, one table per substring.

    Substrings are about log2(number of codes) bits long, so each bucket holds roughly one code.
    """

    def __init__(self, codes: np.ndarray, n_bits: int) -> None:
        self.codes = codes
        n_tables = math.ceil(n_bits / max(math.log2(len(codes)), _MIN_SUBSTRING_BITS))
        bounds = [i * n_bits // n_tables for i in range(n_tables + 1)]
        self.tables = [
            _Table(codes, start, end - start) for start, end in zip(bounds, bounds[1:])
        ]

    def within(self, code: np.uint64, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and Hamming distances of all codes within ``radius`` of ``code``."""
        # A code outside the probe radius of every table must differ in at least radius + 1 bits.
        probe_radius, remainder = divmod(radius, len(self.tables))
        is_candidate = np.zeros(len(self.codes), bool)
        for i, table in enumerate(self.tables):
            is_candidate[
                table.probe(code, probe_radius if i <= remainder else probe_radius - 1)
            ] = True
        candidates = np.flatnonzero(is_candidate)
        hamming_dists = np.bitwise_count(self.codes[candidates] ^ code).astype(np.int64)
        return (
            candidates[hamming_dists <= radius],
            hamming_dists[hamming_dists <= radius],
        )


class _Table:
    def __init__(self, codes: np.ndarray, first_bit: int, n_bits: int) -> None:
        self.first_bit = first_bit
        self.mask = (1 << n_bits) - 1
        buckets = (codes >> first_bit & self.mask).astype(np.int64)
        self.places = np.argsort(buckets, kind="stable")
        self.counts = np.bincount(buckets, minlength=1 << n_bits)
        self.starts = lengths_to_offsets(self.counts)
        self.flips = np.argsort(np.bitwise_count(np.arange(1 << n_bits)), kind="stable")
        self.n_flipped = np.bitwise_count(self.flips).astype(np.int64)

    def probe(self, code: np.uint64, radius: int) -> np.ndarray:
        flip_masks = self.flips[: np.searchsorted(self.n_flipped, radius, "right")]
        buckets = flip_masks ^ (int(code) >> self.first_bit & self.mask)
        return self.places[ranges(self.starts[buckets], self.counts[buckets])]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(col(id_column).cast("bigint"), vector_column).toDF(
        "id", "vector"
    )
    # Spark orders NaN above infinity, and array_min and array_max ignore nulls.
    min_value = array_min("vector")
    max_value = array_max("vector")
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    has_no_nulls = size(array_compact("vector")) == size("vector")
    is_zero = (min_value == 0) & (max_value == 0)
    return vectors.where(col("id").isNotNull() & is_finite & ~is_zero & has_no_nulls)


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    return (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dim)
    )


def _search_shard(
    coder: BinaryEncoder, k: int, queries: pa.RecordBatch, shard: Batches
) -> pa.ListArray:
    """Return each query's top ``k`` rows by bits over the radius, Euclidean distance, then id."""
    dim, n_bits = coder.directions.shape
    query_vectors = _to_matrix(queries["vector"], dim)
    encoded_queries = list(
        zip(to_vector(queries, "query_id"), query_vectors, coder.encode(query_vectors))
    )
    excess_bits = np.full((len(encoded_queries), k), MAX_BITS + 1)
    scores = np.zeros(excess_bits.shape)
    vec_ids = np.zeros_like(excess_bits)

    for batch in shard:
        ids = to_vector(batch, "id")
        vectors = _to_matrix(batch["vector"], dim)
        tables = SubstringTables(coder.encode(vectors), n_bits)
        for i, (query_id, query_vector, code) in enumerate(encoded_queries):
            for extra_radius in range(MAX_BITS + 1):
                rows, hamming_dists = tables.within(code, coder.radius + extra_radius)
                rows, hamming_dists = (
                    rows[ids[rows] != query_id],
                    hamming_dists[ids[rows] != query_id],
                )
                has_k_hits = (
                    len(rows) + np.count_nonzero(excess_bits[i] <= extra_radius) >= k
                )
                if has_k_hits or coder.radius + extra_radius >= n_bits:
                    break
            euclidean_dists = np.sqrt(
                np.square(vectors[rows] - query_vector).sum(axis=1)
            )
            new_hits = (
                ids[rows],
                euclidean_dists,
                np.maximum(hamming_dists - coder.radius, 0),
            )
            current_hits = (vec_ids[i], scores[i], excess_bits[i])
            merged = [np.append(old, new) for old, new in zip(current_hits, new_hits)]
            top_indices = np.lexsort(merged)[:k]
            vec_ids[i], scores[i], excess_bits[i] = (
                field[top_indices] for field in merged
            )
    is_hit = excess_bits <= MAX_BITS
    return to_hit_lists(is_hit, beyond=excess_bits, score=scores, vec_id=vec_ids)
