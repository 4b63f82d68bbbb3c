"""Exact top-k BM25 search over a sharded inverted index.

Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each query term,
including repeats, contributes the following to the score of a document with term frequency f::

    ln(1 + (N - n + 0.5) / (n + 0.5)) * f * (k1 + 1) / (f + k1 * (1 - b + b * length / mean length))

where n is the term's document frequency and N is the document count. These statistics are global,
so scores are comparable across shards and merging the per-shard top k gives the exact result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from sensorlake.llm.arrays import parent_indices, find_runs, count_by_key
from sensorlake.llm.block_max_wand import Segment, TopHits, order_by_cluster
from sensorlake.llm.frames import Batches, materialize, text_blocks
from sensorlake.llm.sharded_search import (
    search_top_k,
    to_hit_lists,
    n_shards_for,
    explode_ranked_hits,
)
from sensorlake.llm.words import NOT_ALPHANUMERIC, word_hashes

SEGMENT_BYTES = 16 << 20
SEGMENT_DOCS = 8192
# A task loads one segment of its shard at a time. Larger shards reach higher pruning thresholds.
SHARD_BYTES = 256 << 20

_SEGMENT_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<bigint>, n_postings array<smallint>,"
    " docs binary, frequencies binary"
)


@dataclass(frozen=True)
class Bm25Index:
    """Inverted index whose ``segments`` has one row of posting lists per few thousand documents."""

    segments: DataFrame
    n_docs: int
    n_words: int
    n_bytes: int

    @classmethod
    def build(
        cls, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> Bm25Index:
        """Index each document's full text without a shuffle and write the index to shared storage.

        Rows with a null id are dropped because a hit could not identify them. Null text is indexed
        as an empty document, and duplicate rows are indexed as separate documents.
        """
        segments = _texts(docs, id_column, text_column).mapInArrow(
            _build_segments, _SEGMENT_SCHEMA
        )
        stats = {
            "n_docs": size("doc_ids"),
            "n_words": aggregate(
                "lengths", lit(0).cast("bigint"), lambda acc, n: acc + n
            ),
            "n_bytes": 10 * size("terms") + 2 * octet_length("docs"),
        }
        # Offset each task's segment numbers by its partition id for round-robin shard assignment.
        segment_index = monotonically_increasing_id() % (1 << 33) + spark_partition_id()
        segments = materialize(segments.withColumns(stats | {"turn": segment_index}))
        totals = segments.agg(*(zeroifnull(F.sum(name)) for name in stats)).first()
        return cls(segments.drop(*stats), *totals)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        k1: float = 1.2,
        b: float = 0.75,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return ``query_id, rank, doc_id, score`` for the top ``k`` documents per query.

        The full query text is used. Scores are rounded to seven decimals, and ties go to the
        smaller id. Only documents that share a term with the query match, so a query may return
        fewer than ``k`` hits or none. Queries with a null id are dropped, and the rest are
        deduplicated by id, keeping the text that sorts last.
        """
        texts = _texts(queries, id_column, text_column)
        weighted_queries = materialize(
            self._weighted(texts.groupBy("id").agg(F.max("text").alias("text")))
        )
        (n_terms,) = weighted_queries.agg(zeroifnull(F.sum(size("weights")))).first()

        n_shards = n_shards_for(self.segments, self.n_bytes, SHARD_BYTES)
        sharded = self.segments.withColumn("shard", col("turn") % n_shards)
        search_fn = partial(
            _search_shard, k, k1, b, self.n_words / self.n_docs if self.n_words else 1
        )
        top_k = search_top_k(
            weighted_queries,
            16 * n_terms,
            sharded,
            n_shards,
            search_fn,
            "cost double, doc_id bigint",
            k,
        )
        hits = explode_ranked_hits(top_k, col("hits"))
        return hits.select("query_id", "rank", "doc_id", (-col("cost")).alias("score"))

    def _weighted(self, texts: DataFrame) -> DataFrame:
        """Return ``query_id, terms, weights`` with TF-IDF weights for terms found in the corpus."""
        query_terms = texts.mapInArrow(
            _extract_query_terms, "query_id bigint, term bigint, repeats bigint"
        )
        doc_frequencies = (
            self.segments.select(inline(arrays_zip("terms", "n_postings")))
            .groupBy(col("terms").alias("term"))
            .agg(F.sum("n_postings").alias("n"))
        )
        idf = log1p((self.n_docs - col("n") + 0.5) / (col("n") + 0.5))
        weighted_term = struct("term", (col("repeats") * idf).alias("weight"))
        return (
            query_terms.join(materialize(doc_frequencies), "term")
            .groupBy("query_id")
            .agg(sort_array(collect_list(weighted_term)).alias("entries"))
            .select("query_id", "entries.term", "entries.weight")
            .toDF("query_id", "terms", "weights")
        )


def _texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = df.select(col(id_column).cast("bigint"), col(text_column).cast("string"))
    return texts.toDF("id", "text").where(col("id").isNotNull())


def _build_postings(
    texts: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted postings as term, row index and frequency arrays, plus the text lengths."""
    hashed_blocks = (
        word_hashes(block["text"], NOT_ALPHANUMERIC) for block in text_blocks([texts])
    )
    words, lengths = map(np.concatenate, zip(*hashed_blocks))
    encoded = pa.array(words.view(np.int64)).dictionary_encode()
    terms, term_ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    postings, frequencies = count_by_key(
        term_ranks[encoded.indices.to_numpy()] << 16 | parent_indices(lengths)
    )
    return terms[postings >> 16], postings & 0xFFFF, frequencies, lengths


def _rebatch_for_segments(batches: Batches) -> Batches:
    """Yield one batch per segment, filling segments across input batch boundaries."""
    remainder = []
    for batch in batches:
        blocks = list(
            text_blocks(
                [pa.concat_batches([*remainder, batch])], SEGMENT_BYTES, SEGMENT_DOCS
            )
        )
        yield from blocks[:-1]
        remainder = blocks[-1:]
    yield from remainder


def _build_segments(batches: Batches) -> Batches:
    for block in _rebatch_for_segments(batches):
        terms, docs, frequencies, lengths = _build_postings(block)
        starts, n_postings = find_runs(terms)
        order = order_by_cluster(parent_indices(n_postings), docs, lengths)
        yield pa.record_batch(
            {
                "doc_ids": [block["id"].to_numpy()[order]],
                "lengths": [lengths[order]],
                "terms": [terms[starts]],
                "n_postings": [n_postings.astype(np.int16)],
                "docs": [order.argsort().astype("<u2")[docs].tobytes()],
                "frequencies": [_to_byte_planes(frequencies)],
            }
        )


def _to_byte_planes(frequencies: np.ndarray) -> bytes:
    """Encode values as byte planes, least significant first, omitting trailing all-zero planes."""
    n_planes = (int(frequencies.max(initial=0)).bit_length() + 7) // 8
    return b"".join(
        (frequencies >> 8 * plane).astype(np.uint8) for plane in range(n_planes)
    )


def _from_byte_planes(data: bytes, n_values: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(-1, max(n_values, 1))
    return sum(plane * 256.0**i for i, plane in enumerate(planes))


def _extract_query_terms(batches: Batches) -> Batches:
    for block in text_blocks(batches):
        terms, query_indices, frequencies, _ = _build_postings(block)
        query_ids = block["id"].take(query_indices)
        yield pa.record_batch(
            {"query_id": query_ids, "term": terms, "repeats": frequencies}
        )


def _search_shard(
    k: int,
    k1: float,
    b: float,
    mean_length: float,
    queries: pa.RecordBatch,
    shard: Batches,
) -> pa.ListArray:
    terms, weights = (
        queries[name].flatten().to_numpy() for name in ("terms", "weights")
    )
    top_hits = TopHits(terms, weights, queries["terms"].value_lengths().to_numpy(), k)
    for batch in shard:
        for row_index in range(len(batch)):
            top_hits.search(
                _load_weighted_segment(batch.slice(row_index, 1), k1, b, mean_length)
            )
    return to_hit_lists(
        top_hits.scores >= 0, cost=-top_hits.scores, doc_id=top_hits.doc_ids
    )


def _load_weighted_segment(
    row: pa.RecordBatch, k1: float, b: float, mean_length: float
) -> Segment:
    """Deserialize a segment and compute its postings' impact scores from the corpus statistics."""
    doc_ids, lengths, terms, n_postings = (
        row[name].flatten().to_numpy().astype(np.int64, copy=False)
        for name in ("doc_ids", "lengths", "terms", "n_postings")
    )
    docs = np.frombuffer(row["docs"][0].as_py(), "<u2")
    frequencies = _from_byte_planes(row["frequencies"][0].as_py(), len(docs))
    length_norms = k1 * (1 - b + b * lengths / mean_length)
    impacts = frequencies * (k1 + 1) / (frequencies + length_norms[docs])
    return Segment(doc_ids, terms, n_postings, docs, impacts)
