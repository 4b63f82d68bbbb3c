"""Test the Jaccard similarity join against an exact all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import components, jobs, minhash
from sensorlake.llm.jaccard_join import JaccardJoin
from sensorlake.llm.pair_pruning import PairFilters
from sensorlake.sources.tables import local_table, read_table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    replace_random_words,
    create_docs_df,
    make_edge_case_docs,
    get_physical_plan,
    prose,
    spaced_words,
)


def shingles(text):
    words = spaced_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def find_similar_pairs(docs):
    """Return Jaccard similarities of at least 0.8, keyed by pairs of indices into ``docs``."""
    shingle_sets = [shingles(doc.text) for doc in docs]
    inverted_index = defaultdict(list)
    for doc_idx, doc_shingles in enumerate(shingle_sets):
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_idx)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    similarities = {
        (a, b): n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def expected_clusters(docs):
    links = find_similar_pairs(docs)
    clusters = [{doc_idx} for doc_idx in range(len(docs))]
    for a, b in links:
        merged = clusters[a] | clusters[b]
        for doc_idx in merged:
            clusters[doc_idx] = merged
    n_links = Counter(doc_idx for pair in links for doc_idx in pair)
    for doc_idx, doc in enumerate(docs):
        member_ids = {docs[member].doc_id for member in clusters[doc_idx]} - {None}
        yield doc.doc_id, min(member_ids, default=None), n_links[doc_idx]


def make_near_duplicates():
    """Build variants near the similarity threshold, a long chain, and pairs at and just below the threshold."""
    base_text = prose(7, 150)
    words = [f"w{n}" for n in range(500)]
    variants = [replace_random_words(base_text, n, n % 4) for n in range(60)]
    chain = [" ".join(words[start : start + 104]) for start in range(0, 300, 10)]
    boundary_cases = [
        " ".join(f"v{n}" for n in range(4 + size)) for size in (100, 80, 63)
    ]
    return [
        Doc(1000 + n * 37 % 101, text)
        for n, text in enumerate(variants + chain + boundary_cases)
    ]


def test_clusters_and_link_counts_are_exact_with_split_buckets(spark):
    docs = make_edge_case_docs() + make_near_duplicates()
    assert_rows(
        JaccardJoin(chunk_nodes=8).classes(create_docs_df(spark, docs)),
        expected_clusters(docs),
    )


def test_links_list_each_similar_pair_of_distinct_shingle_sets_once(spark):
    docs = sorted(make_near_duplicates())
    min_id_by_text = {doc.text: doc.doc_id for doc in reversed(docs)}
    unique_docs = [doc for doc in docs if doc.doc_id == min_id_by_text[doc.text]]
    links_df, members_df = JaccardJoin().links(create_docs_df(spark, docs))
    expected = find_similar_pairs(unique_docs).items()
    assert_rows(
        links_df,
        [
            (unique_docs[a].doc_id, unique_docs[b].doc_id, similarity)
            for (a, b), similarity in expected
        ],
    )
    assert_rows(members_df, [(doc.doc_id, min_id_by_text[doc.text]) for doc in docs])


def test_deduplicate_keeps_one_complete_row_per_cluster(odd_docs):
    deduped_df = JaccardJoin().deduplicate(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    duplicate_ids = {30, 2**62, 101, 102, 105}
    expected = {
        doc for doc in make_edge_case_docs()[:-1] if doc.doc_id not in duplicate_ids
    }
    assert_rows(deduped_df.select(*Doc._fields), expected)


def test_deduplicate_shuffles_retained_rows_once(spark, plant_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    deduped_df = JaccardJoin().deduplicate(read_table(session, plant_dir, "documents"))
    assert get_physical_plan(deduped_df).index("Join") < get_physical_plan(
        deduped_df
    ).index("Exchange")


def test_empty_input_returns_no_clusters(no_docs):
    assert_rows(JaccardJoin().classes(no_docs), [])


def test_job_finds_all_similar_pairs_in_sample(spark, plant_dir, sample_docs):
    docs = [Doc(*row) for row in collect_rows(sample_docs.select("doc_id", "text"))]
    assert_rows(jobs.near_duplicate_classes(spark, plant_dir), expected_clusters(docs))


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**13 * (1 - grid) ** 7
    tail_probability = density[grid >= 0.8].sum() / density.sum()
    assert minhash.threshold_probabilities(0.8, 20)[13] == pytest.approx(
        tail_probability
    )


def test_prunes_low_similarity_candidates_before_verification():
    base_text = prose(3, 300)
    texts = pa.array(
        [
            base_text,
            replace_random_words(base_text, 1, 3),
            replace_random_words(base_text, 2, 40),
            prose(4, 300),
        ]
    )
    hashes, sizes = minhash.shingle_sets(texts, 5)
    signatures = [row.tobytes() for row in minhash.signatures(hashes, sizes, 160)]
    tile_columns = dict.fromkeys(["band", "tile", "side"], [0] * 4)
    batch = pa.record_batch(
        tile_columns | {"node": range(4), "size": sizes, "signature": signatures}
    )
    (candidates,) = PairFilters.with_tolerance(1e-6, 0.8, 5, 32, 5).needed_rows(
        iter([batch])
    )
    assert candidates["node"].to_pylist() == [0, 1]


def test_connected_components_of_permuted_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(20).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (60, 50),
        (60, 51),
    ]
    components_df = components.connected_components(
        local_table(spark, edges, "node bigint, root bigint")
    )
    assert_rows(
        components_df, [(node, 0) for node in range(1, 20)] + [(51, 50), (60, 50)]
    )
