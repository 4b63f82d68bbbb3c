"""Test BM25 search against a brute-force reference that scores every document."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from sensorlake.llm import block_max_wand, bm25, jobs, sharded_search, sql
from sensorlake.llm.block_max_wand import Segment, TopHits
from sensorlake.llm.bm25 import Bm25Index
from tests.compare import assert_rows
from tests.disk_use import disk_use
from tests.llm.corpus import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    plain_words,
    prose,
    run_reference_sql,
)


def expected_hits(docs, queries, k, k1, b):
    term_freqs = [
        (doc.doc_id, Counter(plain_words(doc.text)))
        for doc in docs
        if doc.doc_id is not None
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.log1p((len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)
    for query in queries:
        query_tf, hits = Counter(plain_words(query.text)), []
        for doc_id, tf in term_freqs:
            length_norm = k1 * (1 - b + b * tf.total() / mean_length)
            term_scores = [
                query_tf[term]
                * idf[term]
                * tf[term]
                * (k1 + 1)
                / (tf[term] + length_norm)
                for term in query_tf.keys() & tf.keys()
            ]
            hits += [(-round(sum(term_scores), 7), doc_id)] if term_scores else []
        for rank, (neg_score, doc_id) in enumerate(sorted(hits)[:k], 1):
            yield query.doc_id, rank, doc_id, -neg_score


def test_search_is_exact_across_blocks_segments_shards_and_merges(spark, monkeypatch):
    monkeypatch.setattr(block_max_wand, "BLOCK_DOCS", 4)
    monkeypatch.setattr(block_max_wand, "LONG_LISTS", 16)
    monkeypatch.setattr(block_max_wand, "_QUERIES_IN_STEP", 5)
    monkeypatch.setattr(bm25, "SEGMENT_DOCS", 16)
    monkeypatch.setattr(sharded_search, "QUERY_BLOCK_BYTES", 100_000)
    monkeypatch.setattr(sharded_search, "_MERGED_AT_ONCE", 3)
    tied_docs = [Doc(500 - n, "kata kata mino") for n in range(40)]
    docs = (
        make_edge_case_docs()
        + tied_docs
        + [Doc(1000 + n, prose(n, 5 + n % 50)) for n in range(400)]
    )
    queries = make_edge_case_docs()[:-4] + [
        Doc(900, "mino KATA"),
        Doc(901, "nowhere"),
        Doc(902, "42 nowhere"),
    ]
    ignored_queries = [
        queries[3],
        Doc(900, "a text that sorts earlier"),
        Doc(None, "kata"),
    ]
    index = Bm25Index.build(create_docs_df(spark, docs))
    hits_df = index.search(
        create_docs_df(spark, queries + ignored_queries), 5, k1=0.9, b=0.4
    )
    assert_rows(hits_df, expected_hits(docs, queries, 5, 0.9, 0.4))


def test_skips_non_competitive_blocks_and_segments():
    def make_segment(impacts):
        doc_ids = np.arange(len(impacts))
        return Segment(
            doc_ids, np.array([7]), np.array([len(doc_ids)]), doc_ids, impacts
        )

    impacts = np.full(640, 0.1)
    impacts[[3, 4, 400]] = 1.0, 2.0, 3.0
    top_hits = TopHits(np.array([7]), np.array([1.0]), np.array([1]), 2)
    top_hits.search(make_segment(impacts))
    top_hits.search(make_segment(np.full(640, 1.9)))
    assert top_hits.doc_ids.tolist() == [[400, 4]]
    assert (top_hits.blocks_scored, top_hits.blocks_met) == (2, 20)


def test_rescores_only_top_candidates_in_double_precision():
    doc_ids = np.arange(640)
    impacts = np.linspace(0.1, 0.9, 640)
    impacts[[70, 200, 500]] = 1 + 2e-9, 1 + 1e-9, 1 + 3e-9
    top_hits = TopHits(np.array([7]), np.array([1000.0]), np.array([1]), 2)
    top_hits.search(Segment(doc_ids, np.array([7]), np.array([640]), doc_ids, impacts))
    assert top_hits.doc_ids.tolist() == [[500, 70]]
    assert top_hits.scores.tolist() == [[1000.000003, 1000.000002]]
    assert top_hits.docs_scored_exactly == 5


def test_segments_span_batches_and_cluster_documents_by_language():
    # Alternate between texts in two synthetic languages.
    texts = [("kata mino ", "sulo vepi rado ")[n % 2] * (1 + n % 7) for n in range(200)]
    batches = pa.table({"id": range(200), "text": texts}).to_batches(30)
    (segment,) = bm25._build_segments(iter(batches))
    assert np.count_nonzero(np.diff(segment["doc_ids"].flatten().to_numpy() % 2)) == 1


def test_more_query_blocks_do_not_increase_max_shuffle_size(spark, monkeypatch):
    docs = [Doc(n, prose(n, 80)) for n in range(2000)]
    index = Bm25Index.build(create_docs_df(spark, docs))
    queries_df = create_docs_df(spark, docs[:12])
    with disk_use(spark) as single_block_usage:
        expected = index.search(queries_df).collect()
    monkeypatch.setattr(sharded_search, "QUERY_BLOCK_BYTES", 3000)
    with disk_use(spark) as multi_block_usage:
        assert_rows(index.search(queries_df), map(tuple, expected))
    assert max(multi_block_usage.shuffled) <= 1.1 * max(single_block_usage.shuffled)


def test_empty_corpus_vocabulary_or_queries_return_no_hits(spark, no_docs):
    valid_df = create_docs_df(spark, [Doc(1, "kata")], 1)
    blank_df = create_docs_df(spark, [Doc(1, None), Doc(2, "!")], 1)
    for docs_df, queries_df in [
        (no_docs, valid_df),
        (blank_df, valid_df),
        (valid_df, no_docs),
    ]:
        assert_rows(Bm25Index.build(docs_df).search(queries_df), [])


def test_skips_segments_without_terms(spark, monkeypatch):
    monkeypatch.setattr(bm25, "SEGMENT_DOCS", 1)
    docs = [Doc(1, None), Doc(2, "kata")]
    hits_df = Bm25Index.build(create_docs_df(spark, docs, 1)).search(
        create_docs_df(spark, docs, 1)
    )
    assert_rows(hits_df, expected_hits(docs, docs, 10, 1.2, 0.75))


def test_job_matches_reference_sql(spark, plant_dir):
    columns, expected = run_reference_sql(sql.BM25_TOP_TEN, plant_dir)
    hits_df = jobs.bm25_top_documents(spark, plant_dir)
    assert hits_df.columns == columns
    assert_rows(hits_df, expected)
