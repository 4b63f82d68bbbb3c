"""Tests that word hashes are equal if and only if the words are equal."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, word_hashes
from tests.llm.corpus import plain_words, spaced_words

TEXTS = st.lists(
    st.none() | st.text("aaaaAb1_-É\x00\x1c\u00a0 \t\n", max_size=60), max_size=6
)


@pytest.mark.parametrize(
    "separators, split", [(WHITE_SPACE, spaced_words), (NOT_ALPHANUMERIC, plain_words)]
)
@given(texts=TEXTS)
@settings(database=None, deadline=None)
def test_hashes_are_equal_iff_words_are_equal(separators, split, texts):
    hashes, counts = word_hashes(
        pa.array(["skipped", *texts], pa.string())[1:], separators
    )
    words = [word for text in texts for word in split(text)]
    assert counts.tolist() == [len(split(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_long_word_hash_depends_on_chunk_order():
    hashes, _ = word_hashes(
        pa.array(["aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb"])
    )
    assert hashes[0] != hashes[1]
