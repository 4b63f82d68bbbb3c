"""Test the corpus pipeline stage by stage and end to end."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sensorlake.llm import settings
from sensorlake.scratch import spill
from sensorlake.sources.tables import local_table
from tests.compare import collect_rows
from tests.llm.corpus import SYLLABLES, Doc, create_docs_df, make_edge_case_docs, prose

LANGUAGES = list(SYLLABLES)
CLEAN_DOCS = [
    Doc(n, prose(n, 150, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(1000, 1150)
]
# Synthetic corrupted text for testing.
LOW_QUALITY_DOCS = [
    Doc(n, prose(n, 150).upper().replace(" ", "!!! ")) for n in range(2000, 2040)
]
UNKNOWN_LANGUAGE_DOC = Doc(3000, "Съешь же ещё этих мягких французских булок", None)


def write_tables(spark, data_dir, docs_df, labels):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = local_table(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input DataFrame followed by each stage's output, keyed by name."""
    docs_df = create_docs_df(
        spark,
        [*make_edge_case_docs(), *CLEAN_DOCS, *LOW_QUALITY_DOCS, UNKNOWN_LANGUAGE_DOC],
    )
    labels = [(doc.doc_id, 1) for doc in CLEAN_DOCS[:100]] + [
        (doc.doc_id, 0) for doc in LOW_QUALITY_DOCS[:25]
    ]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), docs_df, labels)
    stage_outputs = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = spill(stage(spark, docs_df, data_dir))
    return stage_outputs


def count_doc_ids(docs_df):
    return Counter(doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id")))


def test_all_stages_except_last_preserve_columns(outputs):
    for docs_df in list(outputs.values())[:-1]:
        assert docs_df.dtypes == outputs["input"].dtypes
        assert set(collect_rows(docs_df.select("score", "size", "doc"))) == {
            ("extra",) * 3
        }


def test_drops_documents_with_unknown_language(outputs):
    dropped = count_doc_ids(outputs["input"]) - count_doc_ids(outputs["language_id"])
    assert {None, 100, 101, 102, 103, UNKNOWN_LANGUAGE_DOC.doc_id} <= dropped.keys()
    assert not dropped.keys() & {
        doc.doc_id for doc in CLEAN_DOCS + make_edge_case_docs()[:36]
    }


def test_drops_low_quality_and_keeps_clean_documents(outputs):
    retained_ids = count_doc_ids(outputs["quality_classifier"]).keys()
    assert retained_ids >= {
        doc.doc_id for doc in CLEAN_DOCS + make_edge_case_docs()[:36]
    }
    assert not retained_ids & {doc.doc_id for doc in LOW_QUALITY_DOCS}


def test_drops_exact_duplicates_near_duplicates_and_repeated_rows(outputs):
    dropped = count_doc_ids(outputs["quality_classifier"]) - count_doc_ids(
        outputs["near_duplicates"]
    )
    assert dropped == {5: 1, 30: 1, 105: 1, 2**62: 1}


def test_upsamples_small_sources(outputs):
    before = count_doc_ids(outputs["near_duplicates"])
    after = count_doc_ids(outputs["source_mixing"])
    assert after.keys() <= before.keys()
    assert {
        after[doc.doc_id] for doc in make_edge_case_docs() if doc.source == "Books"
    } == {3}


def test_packed_tokens_match_source_mixing_output(outputs):
    tokenizer = Tokenizer.from_file(settings.tokenizer_file())
    actual = defaultdict(Counter)
    for doc_id, token_bytes in collect_rows(
        outputs["best_fit_packing"].select("doc_id", "ids")
    ):
        actual[doc_id].update(np.frombuffer(token_bytes, "<u4").tolist())
    expected = defaultdict(Counter)
    for doc_id, text in collect_rows(outputs["source_mixing"].select("doc_id", "text")):
        expected[doc_id].update(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        )
    assert actual == expected


def test_empty_input_returns_no_rows(spark, no_docs, outputs, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, no_docs, []))
    assert (
        packed_df.dtypes == outputs["best_fit_packing"].dtypes
        and packed_df.count() == 0
    )
