"""Fixtures for small test corpora and the sample tables."""

from __future__ import annotations

import pytest

from sensorlake.sources.tables import read_table
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpus.create_docs_df(spark, corpus.make_edge_case_docs())


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.create_docs_df(spark, [])


@pytest.fixture(scope="session")
def sample_docs(spark, plant_dir):
    return read_table(spark, plant_dir, "documents")
