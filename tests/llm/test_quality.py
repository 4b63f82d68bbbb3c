"""Test the compression-based quality classifier on held-out documents."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit

from sensorlake.llm import jobs
from sensorlake.llm.quality import CompressionClassifier
from sensorlake.sources.tables import local_table, read_table
from tests.compare import collect_rows
from tests.llm.corpus import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


def junk(seed, n_words):
    """Generate synthetic corrupted text for testing."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(['$$$', '###'])}{rng.randrange(999)}" for _ in range(n_words)
    )


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        local_table(spark, rows, "doc_id bigint, quality int")
    )


@pytest.fixture(scope="module")
def classifier(spark):
    docs = [Doc(n, (prose if n % 4 else junk)(n, 120)) for n in range(1000, 1200)]
    edge_case_labels = [
        (None, 1),
        (1001, None),
        (1002, 7),
        (1003, 1),
        (100, 0),
        (101, 1),
        (5000, 0),
    ]
    labels = [(doc.doc_id, min(doc.doc_id % 4, 1)) for doc in docs] + edge_case_labels
    return CompressionClassifier.fit(
        create_docs_df(spark, docs + make_edge_case_docs()),
        create_labels_df(spark, labels),
        sample_rows=60,
    )


def test_scores_unseen_documents_on_full_text(spark, classifier):
    texts = [
        prose(1, 80),
        f"{junk(2, 200)} {prose(2, 40_000)}",
        junk(3, 80),
        f"{prose(4, 200)} {junk(4, 40_000)}",
    ]
    scored_df = classifier.score(
        create_docs_df(spark, [Doc(*row) for row in enumerate(texts)])
    )
    scores = [
        score for _, score in sorted(collect_rows(scored_df.select("doc_id", "score")))
    ]
    assert min(scores[:2]) > 0.8 and max(scores[2:]) < 0.2


def test_edge_case_documents_get_probabilities_based_only_on_text(odd_docs, classifier):
    scored_df = classifier.score(odd_docs)
    assert scored_df.columns == odd_docs.columns
    rows = collect_rows(scored_df.select(coalesce("text", lit("")), "score"))
    assert len(rows) == len(make_edge_case_docs()) and len(set(rows)) == len(dict(rows))
    assert all(0 <= score <= 1 for _, score in rows)


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(1, 1), (2, 1), (3, 0)], 0.6)])
def test_falls_back_to_class_prior_with_too_few_labels(spark, odd_docs, labels, share):
    scored_df = CompressionClassifier.fit(
        odd_docs, create_labels_df(spark, labels)
    ).score(odd_docs)
    assert collect_rows(scored_df.select("score").distinct()) == [
        (pytest.approx(share),)
    ]


def test_fits_on_a_few_short_texts():
    negatives, positives = (
        [make_text(n, 12).encode() for n in range(4)] for make_text in (junk, prose)
    )
    model = CompressionClassifier.of_texts(negatives, positives, 0.5)
    negative_class_margin, positive_class_margin = model.pairs[0].margins(
        [negatives[0], positives[0]]
    )
    assert (
        negative_class_margin < positive_class_margin
        and 0 <= model.probabilities([b"kata"])[0] <= 1
    )


def test_empty_input_returns_no_scores(spark, no_docs):
    scored_df = CompressionClassifier.fit(
        no_docs, create_labels_df(spark, [(1, 1)])
    ).score(no_docs)
    assert collect_rows(scored_df.select("score")) == []


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark, large_plant_dir):
    scored_df = jobs.quality_scores(spark, large_plant_dir)
    assert "Exchange" not in get_physical_plan(scored_df)
    held_out_df = scored_df.where("held_out").join(
        read_table(spark, large_plant_dir, "labels"), "doc_id"
    )
    label_stats_df = held_out_df.groupBy("quality").agg(
        avg("predicted"), F.sum("score"), count("*")
    )
    negative_stats, positive_stats = sorted(label_stats_df.collect())
    assert negative_stats[1] < 0.05 and positive_stats[1] > 0.99
    assert negative_stats[2] + positive_stats[2] == pytest.approx(
        positive_stats[3], rel=0.02
    )
