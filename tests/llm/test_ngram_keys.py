"""Test serialization round trips and collision rates of n-gram keys."""

import numpy as np
import pytest

from sensorlake.llm import bloom
from sensorlake.llm.arrays import count_by_key, unpack
from sensorlake.llm.ngram_keys import WORD_BIT, KeyLayout, is_word

LAYOUTS = [
    KeyLayout.for_filter(n, bits) for n in (0, 10**9, 10**14) for bits in (8, 200)
]


def random_hashes(n):
    return np.random.default_rng(0).integers(0, 2**64, n, np.uint64)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_keys_and_counts_round_trip(layout):
    hashes = np.append(
        random_hashes(5000), np.array([0, 1, 2**64 - 2, 2**64 - 1], np.uint64)
    )
    assert np.array_equal(is_word(layout.fitted(hashes)), is_word(hashes))
    keys, _ = count_by_key(layout.fitted(hashes))
    counts = np.resize([1, 254, 255, 256, 2**40], len(keys))
    rows = layout.to_counted_rows(keys, counts)
    assert rows["shard"].to_numpy()[[0, -1]].tolist() == [0, layout.n_shards - 1]
    decoded_batches = layout.from_counted_rows(rows[:7]), layout.from_counted_rows(
        rows[7:]
    )
    decoded_keys, decoded_counts = map(np.concatenate, zip(*decoded_batches))
    assert np.array_equal(decoded_keys, keys) and np.array_equal(decoded_counts, counts)


def test_empty_keys_produce_no_rows():
    rows = LAYOUTS[0].to_rows(random_hashes(0))
    assert len(rows) == len(LAYOUTS[0].from_rows(rows)[0]) == 0


@pytest.mark.parametrize("about_n_keys", [0, 10**14])
def test_full_shard_has_no_unigram_collisions_and_few_higher_order_collisions(
    about_n_keys,
):
    layout = KeyLayout.for_filter(about_n_keys, 8)
    hashes = random_hashes(1 << 20) >> layout.shard_bits
    assert len(count_by_key(layout.fitted(hashes[:10_000] | WORD_BIT))[0]) == 10_000
    keys, _ = count_by_key(layout.fitted(hashes & ~WORD_BIT))
    assert len(keys) > 0.9995 * len(hashes)
    rows = layout.to_rows(keys)
    assert [len(unpack(rows[name])[0]) for name in ("heads", "tails")] == [
        4 * len(keys),
        0,
    ]


@pytest.mark.parametrize("about_n_keys", [0, 10**9, 10**14])
def test_full_shard_of_truncated_keys_maintains_false_positive_rate(about_n_keys):
    layout = KeyLayout.for_filter(about_n_keys, 8)
    n = 1 << 20
    keys = layout.fitted(random_hashes(2 * n) >> layout.shard_bits & ~WORD_BIT)
    cells = bloom.build_shard(*count_by_key(keys[:n]), 8)
    levels = bloom.read_levels(
        cells, keys, np.zeros(2 * n, int), np.full(2 * n, len(cells))
    )
    assert levels[:n].min() == 1
    assert (levels[:n] > 1).mean() < 0.03 and (levels[n:] > 0).mean() < 0.03
