"""Test tokenization against the plain tokenizer and sequence packing against a naive reference."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorlake.llm import jobs, settings
from sensorlake.llm.packing import best_two_fit, pack_pieces, assemble_sequences
from sensorlake.llm.tokenizing import Encoder, token_pieces
from sensorlake.sources.tables import local_table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aZ9 \n\t\v.'_éßà漢😀\u00a0\u0085\u2003\x1c\u0301",
    "  ",
    "'s",
    "'ll",
    "the",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(settings.tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Path(settings.tokenizer_file()).read_text(encoding="utf-8"), by_chunks=True
    )


def expected_pieces(tokenizer, docs, capacity):
    for doc in docs:
        token_ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2]
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc.doc_id, piece, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def pack_naively(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        packed = []
        for length in list(remaining):
            if sum(packed) + length <= capacity:
                packed.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(packed[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(packed) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, packed.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            packed += best_pair
        yield sorted(packed)


def get_packing_layouts(lengths, capacity):
    layout_counts = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(layout.elements())
        for layout, count in layout_counts
        for _ in range(count)
    ]


def assert_contiguous(placements, capacity):
    """Assert ``(sequence_id, offset, length)`` rows are contiguous and fit; return the sequence count."""
    spans_by_sequence = defaultdict(list)
    for sequence_id, *span in placements:
        spans_by_sequence[sequence_id].append(span)
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(spans_by_sequence)


@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=5
    )
)
@examples(database=None, deadline=None, max_examples=400)
def test_chunked_encoding_preserves_token_ids(tokenizer, encoder, texts):
    token_ids, token_counts = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in np.split(token_ids, np.cumsum(token_counts)[:-1])
    ] == expected


@pytest.mark.parametrize("name", [settings.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_special_tokens_and_other_tokenizer_types_fall_back_to_full_text_encoding(
    spark, name
):
    tokenizer_path = str(Path(settings.tokenizer_file()).with_name(name))
    docs = [Doc(1, "One <|endoftext|> two, three."), Doc(2, None)]
    pieces_df = token_pieces(
        create_docs_df(spark, docs, 1), tokenizer_path, end_id=2, most_tokens=3
    )
    assert_rows(
        pieces_df, expected_pieces(Tokenizer.from_file(tokenizer_path), docs, 3)
    )


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert get_packing_layouts([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


def test_histogram_packing_matches_naive_packing():
    for seed in range(300):
        rng = random.Random(seed)
        lengths = rng.choices(
            rng.sample(range(1, 31), rng.randint(1, 9)), k=rng.randint(0, 60)
        )
        assert get_packing_layouts(lengths, 30) == list(pack_naively(lengths, 30))


def test_packing_preserves_all_tokens_of_edge_case_documents(tokenizer, odd_docs):
    pieces_df = token_pieces(
        odd_docs, settings.tokenizer_file(), end_id=2, most_tokens=256
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 256)
    assert packed_df.columns == [*with_conflicting_columns(pieces_df).columns, "offset"]
    rows = collect_rows(
        packed_df.select("doc_id", "piece", "start", "sequence_id", "offset", "length")
    )
    assert_contiguous([row[3:] for row in rows], 256)
    sequences = dict(collect_rows(assemble_sequences(packed_df).drop("offsets")))
    actual = [
        (*key, n, sequences[sequence_id][4 * offset : 4 * (offset + n)])
        for *key, sequence_id, offset, n in rows
    ]
    assert Counter(actual) == Counter(
        expected_pieces(tokenizer, make_edge_case_docs(), 256)
    )


def test_pieces_with_same_key_and_length_get_distinct_slots(spark):
    rows = [(n % 2 and n, 0, 3) for n in range(600)] + [(n, 1, 4) for n in range(300)]
    packed_df = pack_pieces(
        local_table(spark, rows, "doc_id bigint, piece int, length bigint"), 10
    )
    assert (
        assert_contiguous(
            collect_rows(packed_df.select("sequence_id", "offset", "length")), 10
        )
        == 300
    )


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_piece_length(spark, length):
    pieces_df = local_table(
        spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces_df, 10)


def test_empty_input_returns_no_sequences(no_docs):
    pieces_df = token_pieces(
        no_docs, settings.tokenizer_file(), end_id=2, most_tokens=8
    )
    assert_rows(pack_pieces(pieces_df, 8), [])


def test_job_padding_overhead_is_under_one_percent(
    spark, plant_dir, sample_docs, tokenizer
):
    rows = collect_rows(jobs.packed_pieces(spark, plant_dir))
    docs = [Doc(*row) for row in collect_rows(sample_docs.select("doc_id", "text"))]
    expected = [
        (*key, zlib.crc32(token_bytes))
        for *key, token_bytes in expected_pieces(tokenizer, docs, 1024)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    n_sequences = assert_contiguous([(*row[5:], row[3]) for row in rows], 1024)
    assert n_sequences < 1.01 * sum(row[3] for row in rows) / 1024
