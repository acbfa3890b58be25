import math

import numpy as np

from tests.llm.corpora import (
    find_connected_components,
    create_df_with_extra_columns,
    collect_sorted_rows,
)
from tillbook.llm.embedding_dedup import SearchConfig, find_duplicate_groups
from tillbook.llm.quantiser import NO_LIST, InvertedMultiIndex, Quantiser, l2_normalise
from tillbook.llm.queries import deduplicate_embeddings
from tillbook.llm.tables import read_table

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force_groups(vectors, labels):
    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = find_connected_components(
        range(len(labels)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in components.items()
    ]


def sample_around_centroids(rng, centroids, cluster_size, spread):
    return np.repeat(centroids, cluster_size, axis=0) + spread * rng.normal(
        size=(len(centroids) * cluster_size, centroids.shape[1])
    )


def collect_duplicate_groups(spark, vectors, labels, **config_kwargs):
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    return collect_sorted_rows(
        find_duplicate_groups(
            create_df_with_extra_columns(spark, rows, SCHEMA),
            SearchConfig(**config_kwargs),
        )
    )


def test_embedding_groups_match_brute_force(spark, typical_dir):
    _, vectors, labels = map(
        np.array,
        zip(*collect_sorted_rows(read_table(spark, typical_dir, "embeddings"))),
    )
    assert collect_sorted_rows(
        deduplicate_embeddings(spark, typical_dir)
    ) == brute_force_groups(vectors, labels)


def test_index_trained_on_sample_has_high_recall_near_threshold(spark):
    rng = np.random.default_rng(5)
    vectors = sample_around_centroids(
        rng, rng.normal(size=(1000, 64)), 4, spread=0.27
    ).astype(np.float32)
    labels = np.repeat(rng.integers(2, size=1000), 4)
    actual_counts = np.array(
        [
            row[1]
            for row in collect_duplicate_groups(spark, vectors, labels, sample_rows=800)
        ]
    )
    expected_counts = np.array([row[1] for row in brute_force_groups(vectors, labels)])
    assert expected_counts.sum() > 4000 and (actual_counts <= expected_counts).all()
    assert actual_counts.sum() >= 0.97 * expected_counts.sum()


def test_dense_clusters_and_duplicates_are_counted_exactly_across_tiles(
    spark, like_a_cluster
):
    rng = np.random.default_rng(6)
    centroid = rng.normal(size=(1, 32))
    samples = [
        sample_around_centroids(rng, centroid, 500, 0.03),
        sample_around_centroids(rng, centroid, 150, 0.3),
        sample_around_centroids(rng, rng.normal(size=(200, 32)), 3, 0),
    ]
    vectors = rng.permutation(np.vstack(samples)).astype(np.float32)
    labels = rng.integers(2, size=len(vectors))
    assert collect_duplicate_groups(
        spark, vectors, labels, block_rows=64, recall=1.0
    ) == brute_force_groups(vectors, labels)


def test_dense_cluster_skips_probing_and_shortlist_prunes_without_false_negatives():
    rng = np.random.default_rng(7)
    dense_cluster = sample_around_centroids(rng, rng.normal(size=(1, 64)), 1000, 0.05)
    others = sample_around_centroids(rng, rng.normal(size=(1000, 64)), 2, 0.25)
    vectors = l2_normalise(np.vstack([dense_cluster, others])).astype(np.float32)
    index = Quantiser.fit(
        rng.permutation(vectors), n_lists=8, threshold=0.93, recall=0.99, seed=0
    )
    list_ids, probes = index.route(vectors)
    assert (
        set(list_ids[:1000]) == {index.n_ordinary} and (probes[:1000] == NO_LIST).all()
    )
    members = vectors[list_ids == 0]
    shortlist = index.shortlist(
        vectors, 0, *index.encode(members, list_ids[list_ids == 0])
    )
    assert shortlist[members @ vectors.T >= 0.93].all() and shortlist.mean() < 0.01


def test_multi_index_nearest_lists_match_brute_force():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(400, 10))
    index = InvertedMultiIndex.fit(vectors, 400, rng)
    distances = np.linalg.norm(
        vectors[:, None] - index.centroids(np.arange(400)), axis=2
    )
    assert np.allclose(
        np.take_along_axis(distances, index.nearest(vectors, 30), 1),
        np.sort(distances)[:, :30],
    )


def test_more_lists_than_training_vectors_reduces_comparisons_and_preserves_recall():
    rng = np.random.default_rng(9)
    vectors = l2_normalise(
        sample_around_centroids(rng, rng.normal(size=(3000, 63)), 2, spread=0.26)
    )
    is_duplicate = (vectors[::2] * vectors[1::2]).sum(axis=1) >= 0.93
    comparisons = []
    for n_lists in (100, 10_000):
        index = Quantiser.fit(
            vectors[:4000:2], n_lists, threshold=0.93, recall=0.99, seed=0
        )
        list_ids, probes = index.route(index.project(vectors))
        is_candidate = (probes[::2] == list_ids[1::2, None]).any(axis=1) | (
            probes[1::2] == list_ids[::2, None]
        ).any(axis=1)
        assert index.n_ordinary == n_lists and is_candidate[is_duplicate].mean() >= 0.97
        comparisons.append(
            np.bincount(list_ids, minlength=n_lists)[probes[probes != NO_LIST]].sum()
        )
    assert comparisons[1] < comparisons[0] / 5


def test_handles_one_dimensional_vectors(spark):
    assert collect_duplicate_groups(
        spark, np.array([[1.0], [-2.0], [3.0]]), np.zeros(3, int)
    ) == [
        (0, 1, 0, True),
        (1, 0, 1, True),
        (2, 1, 0, False),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [3e38, 1e30], 1),
        (2, [3e38, 1e30], 1),
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0], None),
    ]
    rows += [
        (5, [1.0, 0.0], None),
        (6, [1.0] * 999, 1),
        (7, [2.0] * 999, 1),
        (8, [-1.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    rows += [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 9)
    ]
    expected_duplicates = {1: (2, 1), 2: (2, 1), 6: (1, 6), 7: (1, 6)}
    actual = collect_sorted_rows(
        find_duplicate_groups(create_df_with_extra_columns(spark, rows, SCHEMA))
    )
    assert len(actual) == len(rows)
    assert all(
        row[1:3] == expected_duplicates.get(row[0], (0, row[0]))
        and row[3] == (row[0] == row[2])
        for row in actual
    )


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            find_duplicate_groups(create_df_with_extra_columns(spark, [], SCHEMA))
        )
        == []
    )
