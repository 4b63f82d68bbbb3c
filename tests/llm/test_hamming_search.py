"""Test multi-index hashing against brute-force search over codes and vectors."""

import math
from dataclasses import replace

import numpy as np
import pytest

from sensorlake.llm import jobs, sharded_search
from sensorlake.llm.hamming_search import BinaryEncoder, HashingIndex, SubstringTables
from sensorlake.sources.tables import local_table, read_table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns


def create_vectors_df(spark, rows):
    df = local_table(spark, rows, "vec_id bigint, embedding array<float>")
    return with_conflicting_columns(df.repartition(3))


def exact_nearest_neighbors(rows, queries, k):
    for query_id, query_vector in queries:
        neighbors = sorted(
            (math.dist(query_vector, vector), i) for i, vector in rows if i != query_id
        )
        for rank, (distance, vec_id) in enumerate(neighbors[:k], 1):
            yield query_id, rank, vec_id, distance


def assert_recall(hits, rows, queries):
    vectors = dict(rows)
    assert len(hits) == 10 * len(queries)
    assert hits == sorted(hits, key=lambda hit: (hit[0], hit[3], hit[2]))
    for query_id, _, vec_id, score in hits:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    ground_truth = {hit[::2] for hit in exact_nearest_neighbors(rows, queries, 10)}
    assert len(ground_truth & {hit[::2] for hit in hits}) >= 0.9 * len(ground_truth)


@pytest.mark.parametrize("n_bits, n_codes", [(64, 3000), (64, 1), (21, 500), (3, 40)])
def test_probing_is_exact_for_every_hamming_radius(n_bits, n_codes):
    rng = np.random.default_rng(n_codes)
    bits = rng.random((n_codes, n_bits)) < rng.random((n_codes, 1))
    codes = (bits.astype(np.uint64) << np.arange(n_bits, dtype=np.uint64)).sum(axis=1)
    tables = SubstringTables(codes, n_bits)
    for radius in range(n_bits + 1):
        expected = np.flatnonzero(np.bitwise_count(codes ^ np.uint64(5)) <= radius)
        assert tables.within(np.uint64(5), radius)[0].tolist() == expected.tolist()


def test_learned_rotation_assigns_one_code_per_corner_of_rotated_square():
    rng = np.random.default_rng(0)
    angles = np.repeat(np.arange(4), 100) * np.pi / 2
    points = np.column_stack([np.cos(angles), np.sin(angles)]) + rng.normal(
        9, 0.15, (400, 2)
    )
    codes = BinaryEncoder.learn(points).encode(points)
    assert len(set(zip(angles, codes))) == len(set(codes)) == 4


def test_fit_on_sample_of_clustered_vectors_gives_high_recall_with_small_radius(
    spark, monkeypatch
):
    monkeypatch.setattr(sharded_search, "QUERY_BLOCK_BYTES", 20_000)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 96))[np.arange(3000) % 30] + rng.normal(
        0, 0.3, (3000, 96)
    )
    rows = list(enumerate(points.astype(np.float32).tolist()))
    index = HashingIndex.fit(create_vectors_df(spark, rows), sample_rows=1000)
    assert index.coder.radius < 16
    assert_recall(
        sorted(collect_rows(index.search(create_vectors_df(spark, rows[::77])))),
        rows,
        rows[::77],
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(n, [1.0, 1.0]) for n in range(30, 0, -1)] + [
        (40, [-9.0, 0.0]),
        (40, [-9.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 100), (None, [1.0, 1.0])]
    )
    assert_rows(
        HashingIndex.fit(df, 4).search(df),
        exact_nearest_neighbors(valid_rows, valid_rows[:-1], 4),
    )


def test_radius_expands_until_all_available_neighbors_are_found(spark):
    rows = list(
        enumerate(
            np.random.default_rng(0).integers(1, 9, (6, 16)).astype(float).tolist()
        )
    )
    index = HashingIndex.fit(create_vectors_df(spark, rows))
    zero_radius_index = replace(index, coder=replace(index.coder, radius=0))
    assert_rows(
        zero_radius_index.search(create_vectors_df(spark, rows)),
        exact_nearest_neighbors(rows, rows, 10),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_vector_input_returns_no_hits(spark, rows):
    assert_rows(
        HashingIndex.fit(create_vectors_df(spark, rows)).search(
            create_vectors_df(spark, rows)
        ),
        [],
    )


def test_job_reaches_90_percent_recall(spark, large_plant_dir):
    rows = collect_rows(
        read_table(spark, large_plant_dir, "embeddings").select("vec_id", "embedding")
    )
    hits = sorted(collect_rows(jobs.nearest_embeddings(spark, large_plant_dir)))
    assert_recall(hits, rows, [row for row in rows if row[0] % 100 == 0])
