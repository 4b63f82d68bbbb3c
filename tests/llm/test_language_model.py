"""Test the Bloom filter language model against exact n-gram counts."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import bloom, jobs, ngram_store
from sensorlake.llm.language_model import BloomLanguageModel
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    prose,
    spaced_words,
)

END_TOKEN = None


def ngrams(text, order):
    """Yield the n-grams ending at each token, shortest first."""
    tokens = [END_TOKEN, *spaced_words(text), END_TOKEN]
    for end in range(2, len(tokens) + 1):
        yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]


def expected_scores(train_docs, eval_docs, weights):
    order = len(weights) + 1
    counts = Counter(
        ngram
        for doc in train_docs
        for token_ngrams in ngrams(doc.text, order)
        for ngram in token_ngrams
    )
    unigram_counts = [n for ngram, n in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def get_quantized_count(ngram):
        level = counts[ngram].bit_length()
        return math.sqrt(2 ** (level - 1) * (2**level - 1))

    for doc in eval_docs:
        ngrams_by_token, base_score, score = list(ngrams(doc.text, order)), 0.0, 0.0
        for unigram, *higher_order_ngrams in ngrams_by_token:
            prob = (get_quantized_count(unigram) + 0.5) / smoothed_total
            for ngram, weight in zip(higher_order_ngrams, weights):
                prob = (get_quantized_count(ngram) + weight * prob) / (
                    get_quantized_count(ngram[:-1]) + weight
                )
            base_score += math.log10((counts[unigram] + 0.5) / smoothed_total)
            score += math.log10(prob)
        yield doc.doc_id, len(ngrams_by_token), sum(
            counts[token_ngrams[0]] > 0 for token_ngrams in ngrams_by_token
        ), base_score, score


def test_count_levels_are_never_underestimated_and_rarely_overestimated():
    keys = np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64)
    counts = np.append(np.random.default_rng(1).zipf(2, 20_000), np.zeros(20_000, int))
    cells = bloom.build_shard(keys[:20_000], counts[:20_000], 8)
    levels = bloom.read_levels(
        cells, keys, np.zeros(40_000, int), np.full(40_000, len(cells))
    )
    errors = levels - np.array([int(n).bit_length() for n in counts])
    assert (
        errors.min() == 0 and (errors > 0).mean() < 0.03 and (errors > 1).mean() < 0.002
    )


@pytest.mark.parametrize("limit", [1 << 30, 0])
def test_oversized_filter_matches_scores_from_quantized_counts(
    spark, odd_docs, limit, monkeypatch
):
    monkeypatch.setattr(ngram_store, "_PART_BYTES", 4 << 20)
    monkeypatch.setattr(ngram_store, "_KEYS_BEFORE_MERGING", 10)
    weights = (30.0, 5.0, 2.0)
    train_docs = [doc for doc in make_edge_case_docs() if doc.lang in ("aa", "bb")]
    model = BloomLanguageModel.train(
        create_docs_df(spark, train_docs), prior_weights=weights, bits_per_pair=200
    )
    scores = {
        row[:2]: row
        for row in collect_rows(model.score(odd_docs, broadcast_limit=limit))
    }
    expected = {
        row[:2]: row
        for row in expected_scores(train_docs, make_edge_case_docs(), weights)
    }
    assert scores.keys() == expected.keys()
    for key, (*_, n_known, base_score, score) in expected.items():
        assert scores[key][2:4] == (n_known, pytest.approx(base_score))
        assert scores[key][4] == pytest.approx(score, rel=1e-5)


def test_scores_are_independent_of_broadcasting_and_partitioning(odd_docs):
    broadcast_scores_df = BloomLanguageModel.train(odd_docs).score(odd_docs)
    shuffle_scores_df = BloomLanguageModel.train(odd_docs.coalesce(1)).score(
        odd_docs, broadcast_limit=0
    )
    assert_rows(shuffle_scores_df, collect_rows(broadcast_scores_df))


def test_seen_word_order_scores_higher_than_reversed(spark):
    seen_text = prose(1, 60)
    model = BloomLanguageModel.train(
        create_docs_df(spark, [Doc(n, prose(n, 60)) for n in range(40)])
    )
    reversed_text = " ".join(seen_text.split()[::-1])
    seen, unseen = sorted(
        model.score(
            create_docs_df(spark, [Doc(1, seen_text), Doc(2, reversed_text)])
        ).collect()
    )
    assert seen.base_score == pytest.approx(unseen.base_score)
    assert seen.score > unseen.score + 20


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark, no_docs):
    model = BloomLanguageModel.train(no_docs)
    assert_rows(
        model.score(create_docs_df(spark, [Doc(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )
    assert_rows(model.score(no_docs, broadcast_limit=-1), [])


def test_job_excludes_held_out_fold_from_training_and_beats_baseline(spark, plant_dir):
    grouped_scores = jobs.language_model_scores(spark, plant_dir).groupBy("held_out")
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "base_score", "score")
    )
    training, held_out = sorted(
        grouped_scores.agg(F.max("train_tokens").alias("n"), *sum_exprs).collect()
    )
    assert training.n == training.n_tokens == training.n_known
    assert held_out.n_known < held_out.n_tokens
    assert held_out.base_score < held_out.score < 0
