"""Tests for MinHash signatures against exact weighted Jaccard similarity, and clusters against all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelcast.functions.reshape import create_small_dataframe
from panelcast.llm import bag_minhash, jobs, near_duplicates
from panelcast.llm.bag_minhash import (
    Bags,
    mix64,
    build_shingle_bags,
    compute_signatures,
)
from panelcast.llm.components import connected_components
from panelcast.llm.near_duplicates import (
    MIN_LOAD,
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    generate_text,
    has_same_rows,
    read_table_rows,
    collect_tuples,
    with_clashing_columns,
)

SMALL_TILES = SimilaritySettings(tile_bytes=8 * MIN_LOAD)


def count_shingles(text):
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_clusters(rows):
    bags, clusters = {doc_id: count_shingles(text) for doc_id, text in rows}, {
        doc_id: {doc_id} for doc_id, _ in rows
    }
    totals = {doc_id: counts.total() for doc_id, counts in bags.items()}
    for left, right in combinations(bags, 2):
        overlap = sum(
            min(bags[left][shingle], bags[right][shingle])
            for shingle in bags[left].keys() & bags[right].keys()
        )
        if 5 * overlap >= 4 * (totals[left] + totals[right] - overlap):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return sorted((doc_id, min(members)) for doc_id, members in clusters.items())


def make_weighted_bag(weights):
    weights = np.array(weights)
    nonzero_indices = np.flatnonzero(weights)
    return Bags(
        np.array([0, len(nonzero_indices)]),
        mix64(nonzero_indices.astype(np.uint64) + 1),
        weights[nonzero_indices],
    )


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [10]),
        ([9], [10]),
        ([3, 30], [20, 7]),
        ([1000, 5, 0], [700, 0, 300]),
        ([100_000, 1], [70_001, 1]),
        ([1] * 900 + [0] * 100, [0] * 100 + [1] * 900),
        ([1, 0], [0, 1]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    n_registers = 20_000
    jaccard = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    match_rate = (
        compute_signatures(make_weighted_bag(one), n_registers)
        == compute_signatures(make_weighted_bag(other), n_registers)
    ).mean()
    assert abs(match_rate - jaccard) <= 4 * np.sqrt(
        jaccard * (1 - jaccard) / n_registers
    )


def test_signatures_are_independent_of_batching_and_point_count():
    texts = ["", "two words", "la " * 500, generate_text(3000), generate_text(40) * 5]
    bags = build_shingle_bags(pa.array(texts), 5)
    batch_signatures = compute_signatures(bags, 64)
    assert (
        batch_signatures
        == np.vstack(
            [
                compute_signatures(build_shingle_bags(pa.array([text]), 5), 64)
                for text in texts
            ]
        )
    ).all()
    for n_points in (1, 50_000):
        assert (
            batch_signatures == bag_minhash._fill_registers(bags, 64, n_points)
        ).all()
    assert [sorted(bags[i : i + 1].weights) for i in range(5)] == [
        sorted(count_shingles(text).values()) for text in texts
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a BIGINT, b BIGINT"), len(edges)
    )
    assert dict(collect_tuples(components_df)) == dict.fromkeys(
        range(1, 60), 0
    ) | dict.fromkeys([*range(101, 400), 500], 100)


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), SMALL_TILES], ids=["whole", "tiled"]
)
def test_clusters_match_brute_force(spark, similarity):
    texts = [
        replace_random_words(generate_text(150, 1), 1 + seed % 5, seed)
        for seed in range(80)
    ]
    texts += [
        replace_random_words(text, 1, 1000 + seed)
        for seed, text in enumerate(texts[4::5])
    ]
    texts += [
        f"{generate_text(70, 2)} {generate_text(20, 100 + seed)}" for seed in range(40)
    ]
    texts += [generate_text(150, 3)] * 50
    for seed in range(12):
        texts.append(replace_random_words(texts[-1], 2, seed))
    texts += ["x " * 104, "x " * 84, "y " * 104, "y " * 83]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    assert sorted(
        collect_tuples(cluster_near_duplicates(make_documents(spark, rows), similarity))
    ) == brute_force_clusters(rows)


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of texts in each tile verified during the test."""
    sizes = []
    original_verified_links = near_duplicates._verified_links

    def record_tile_sizes(tiled_df, similarity):
        sizes.extend(
            row["count"] for row in tiled_df.groupBy("pivot", "tile").count().collect()
        )
        return original_verified_links(tiled_df, similarity)

    monkeypatch.setattr(near_duplicates, "_verified_links", record_tile_sizes)
    return sizes


def test_large_cluster_and_templated_texts_scale_linearly(spark, tile_sizes):
    texts = [
        replace_random_words(generate_text(200, 1), 1, seed) for seed in range(300)
    ]
    texts += [
        f"{generate_text(70, 2)} {generate_text(25, 100 + seed)}" for seed in range(300)
    ]
    clusters = dict(
        collect_tuples(
            cluster_near_duplicates(make_documents(spark, texts), SMALL_TILES)
        )
    )
    assert clusters == {doc_id: doc_id * (doc_id >= 300) for doc_id in range(600)}
    assert max(tile_sizes) <= 30
    assert sum(tile_sizes) <= 10 * len(texts)


def test_large_groups_just_below_similarity_threshold_scale_linearly(spark, tile_sizes):
    star_cluster = [
        generate_text(200, 1),
        *(replace_random_words(generate_text(200, 1), 4, seed) for seed in range(150)),
    ]
    templated_texts = [
        f"{generate_text(170, 2)} {generate_text(30, 100 + seed)}"
        for seed in range(150)
    ]
    similar_clusters = [
        f"{generate_text(165, 3)} {generate_text(35, 4 + seed % 2)} page{seed}"
        for seed in range(150)
    ]
    dense_cluster = [
        f"{generate_text(170, 6)} {generate_text(30, 7)} page{seed}"
        for seed in range(75)
    ]
    near_misses = [
        f"{generate_text(170, 6)} {generate_text(30, 300 + seed)}" for seed in range(75)
    ]
    rows = list(
        enumerate(
            [
                *star_cluster,
                *templated_texts,
                *similar_clusters,
                *dense_cluster,
                *near_misses,
            ]
        )
    )
    assert sorted(
        collect_tuples(
            cluster_near_duplicates(make_documents(spark, rows), SMALL_TILES)
        )
    ) == brute_force_clusters(rows)
    assert sum(tile_sizes) <= 3 * len(rows)


def test_replication_of_oversized_texts_does_not_grow_with_length(spark, tile_sizes):
    texts = [
        generate_text(60_000, 5),
        replace_random_words(generate_text(60_000, 5), 100),
    ]
    assert sorted(
        collect_tuples(
            cluster_near_duplicates(make_documents(spark, texts), SMALL_TILES)
        )
    ) == [(0, 0), (1, 0)]
    assert tile_sizes == [2]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = with_clashing_columns(
        make_documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (9, "ONE"),
                (10, replace_random_words(generate_text(60_000, 5), 100)),
            ],
        )
    )
    expected_clusters = [
        (1, 1),
        (2, 1),
        (3, 1),
        (None, 1),
        (4, 4),
        (9, 4),
        (None, None),
        (5, 5),
        (5, 5),
        (6, 6),
        (6, 6),
    ]
    assert has_same_rows(
        collect_tuples(cluster_near_duplicates(docs)),
        [*expected_clusters, (-7, -7), (8, 8), (10, 10), (2**62, 10)],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, None, 5, 6, 6, -7, 8, 10]
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force_clusters(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert sorted(collect_tuples(jobs.duplicate_clusters(spark, small_dir))) == expected
