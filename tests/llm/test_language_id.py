"""Test language identification against string-based n-gram profiles and on held-out documents."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col

from sensorlake.llm import jobs, language_id
from sensorlake.llm.language_id import LanguageProfiles
from tests.compare import assert_rows
from tests.llm.corpus import Doc, create_docs_df, make_edge_case_docs, get_physical_plan


def ngram_counts(text):
    normalized = "".join(
        char if char.isalpha() else " " for char in (text or "").lower()
    )
    counts = Counter()
    for word, frequency in Counter(normalized.split()).items():
        for n in (1, 2, 3):
            for start in range(len(word) + 3 - n):
                counts[f" {word} "[start : start + n]] += frequency
    del counts[" "]
    return counts


def build_ngram_profile(counts, size):
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def expected_languages(docs, size, n_compared):
    counts_by_lang = defaultdict(Counter)
    for doc in docs:
        counts_by_lang[doc.lang] += ngram_counts(doc.text)
    lang_profiles = {
        lang: build_ngram_profile(counts, size)
        for lang, counts in counts_by_lang.items()
        if lang
    }
    for doc in docs:
        doc_profile = build_ngram_profile(ngram_counts(doc.text), n_compared)
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - doc_profile[ngram]) if ngram in ranks else size
                    for ngram in doc_profile
                ),
                lang,
            )
            for lang, ranks in lang_profiles.items()
        )
        yield doc.doc_id, *(
            (lang, 1 - distance / size / len(doc_profile))
            if doc_profile
            else ("und", 0.0)
        )


def test_distances_match_full_text_reference_profiles(odd_docs):
    predictions_df = LanguageProfiles.learn(odd_docs, size=80).identify(
        odd_docs, n_compared=50
    )
    assert predictions_df.columns == odd_docs.columns
    expected = expected_languages(make_edge_case_docs(), 80, 50)
    assert_rows(predictions_df.select("doc_id", "lang_pred", "score"), expected)


def test_ties_break_alphabetically_and_unseen_script_scores_zero(spark):
    profiles = LanguageProfiles.learn(
        create_docs_df(spark, [Doc(1, "abc", "y"), Doc(2, "abc", "x")])
    )
    predictions_df = profiles.identify(
        create_docs_df(spark, [Doc(1, "ABC"), Doc(2, "где")])
    )
    assert_rows(
        predictions_df.select("doc_id", "lang_pred", "score"),
        [(1, "x", 1.0), (2, "x", 0.0)],
    )


def test_empty_training_set_predicts_undetermined(spark, no_docs):
    profiles = LanguageProfiles.learn(no_docs)
    predictions_df = profiles.identify(create_docs_df(spark, [Doc(1, "kata")]))
    assert_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])
    assert profiles.identify(no_docs).count() == 0


def test_rejects_too_many_languages(odd_docs, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageProfiles.learn(odd_docs)


def test_job_is_accurate_on_held_out_documents_without_shuffle(
    spark, plant_dir, sample_docs
):
    predictions_df = jobs.language_predictions(spark, plant_dir)
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert (
        get_physical_plan(predictions_df.where("score > 0.5")).count("ArrowEvalPython")
        == 1
    )
    held_out_df = predictions_df.where("held_out").join(sample_docs, "doc_id")
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )
