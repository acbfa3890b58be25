import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tests.shops import create_df
from tillbook.checkpoints import materialize_columnar, measured
from tillbook.operators import cooccurrence, graphs
from tillbook.operators.cooccurrence import (
    find_frequent_pairs,
    find_frequent_itemsets,
    compute_item_centrality,
)
from tillbook.operators.graphs import connected_components
from tillbook.plans import anomalies, anomalies_sql
from tillbook.plans.baskets import product_centrality
from tillbook.plans.summary_sql import UNPRICED_LINES


def create_basket_items_df(spark, baskets):
    return create_df(
        spark,
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
        "basket bigint, item bigint",
    )


def generate_random_baskets(sizes, items=40):
    rng = random.Random(3)
    return [sorted(rng.sample(range(-5, items), size)) for size in sizes]


def assert_matches_exact_pagerank(result_df, baskets):
    """Assert that the scores match the exact solution of the PageRank linear system."""
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    nodes = {
        item: index
        for index, item in enumerate(
            sorted({item for pair in pair_counts for item in pair})
        )
    }
    weights = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in pair_counts.items():
        weights[nodes[a], nodes[b]] = weights[nodes[b], nodes[a]] = weight
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    items, degrees, scores = zip(*collect_sorted_rows(result_df))
    assert list(items) == list(nodes)
    assert list(degrees) == list((weights > 0).sum(axis=0))
    assert np.array(scores) == pytest.approx(exact_scores, rel=5e-4)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (-1, 800),
        (800, -1),
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 500) for node in range(501, 600)),
        (800, -1),
        (999, 500),
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


@pytest.mark.parametrize("large", [[], [45], [45, 30], [45, 30, 30, 21, 9]])
def test_frequent_pairs_are_exact_with_tiled_and_oversized_baskets(spark, large):
    baskets = generate_random_baskets([*large, *[1, 2, 3, 4] * 30])
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 3
    )
    assert (
        collect_sorted_rows(
            find_frequent_pairs(create_basket_items_df(spark, baskets), 3, tile=4)
        )
        == expected
    )


def test_oversized_basket_is_not_expanded_into_pairs(spark):
    oversized_df = spark.range(100_000).select(
        F.lit(-1).cast("bigint").alias("basket"), F.col("id").alias("item")
    )
    basket_items_df = create_basket_items_df(spark, [[1, 2], [1, 2], [2, 3]]).union(
        oversized_df
    )
    assert collect_sorted_rows(find_frequent_pairs(basket_items_df, 3)) == [
        (1, 2, 3, 3, 4)
    ]
    assert collect_sorted_rows(find_frequent_itemsets(basket_items_df, 3)) == [
        ([1], 3),
        ([1, 2], 3),
        ([2], 4),
    ]
    assert collect_sorted_rows(
        compute_item_centrality(basket_items_df).groupBy("neighbours").count()
    ) == [(99_999, 100_000)]


@pytest.fixture
def meetings(monkeypatch):
    """Record how many item pairs each tile expansion will generate, before it runs."""
    pair_counts = []
    generate_pairs = cooccurrence._meetings

    def count_and_generate_pairs(tiles_df):
        pair_counts.append(
            tiles_df.agg(F.sum(F.size("items") * F.size("partners"))).first()[0] or 0
        )
        assert pair_counts[-1] < 10**7
        return generate_pairs(tiles_df)

    monkeypatch.setattr(cooccurrence, "_meetings", count_and_generate_pairs)
    return pair_counts


def create_fixed_size_baskets(spark, basket_size, first_basket_id, items=500_000):
    return spark.range(items).selectExpr(
        f"{first_basket_id} + id DIV {basket_size} AS basket", "id AS item"
    )


def test_oversized_baskets_of_rare_items_scale_linearly(spark, meetings):
    basket_items_df = create_basket_items_df(
        spark, [[1, 2], [1, 2], [2, 60_000]]
    ).union(create_fixed_size_baskets(spark, 50_000, 10))
    assert collect_sorted_rows(find_frequent_pairs(basket_items_df, 3)) == [
        (1, 2, 3, 3, 4)
    ]
    assert collect_sorted_rows(
        compute_item_centrality(basket_items_df).groupBy("neighbours").count()
    ) == [(49_999, 499_998), (50_000, 2)]
    assert sum(meetings) < 100


def test_oversized_baskets_of_frequent_items_use_lookup_instead_of_pair_expansion(
    spark, meetings
):
    oversized_df, two_item_df, repeated_two_item_df = (
        create_fixed_size_baskets(spark, *args, items=100_000)
        for args in [(10_000, 0), (2, 10), (2, 10**6)]
    )
    pairs_df = find_frequent_pairs(
        oversized_df.union(two_item_df).union(repeated_two_item_df), 3
    )
    assert collect_sorted_rows(
        pairs_df.groupBy(F.col("b") - F.col("a"), "baskets").count()
    ) == [(1, 3, 50_000)]
    assert sum(meetings) == 4 * 100_000


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = [
        *generate_random_baskets([1, 2, 3, 5, 8] * 12, items=7),
        *[list(range(20, 27))] * 5,
    ]
    itemset_counts = Counter(
        itemset
        for items in baskets
        for size in range(1, 9)
        for itemset in combinations(items, size)
    )
    expected = sorted(
        (list(itemset), count)
        for itemset, count in itemset_counts.items()
        if count >= 5
    )
    assert (
        collect_sorted_rows(
            find_frequent_itemsets(create_basket_items_df(spark, baskets), 5)
        )
        == expected
    )


def test_centrality_with_tiling_overlapping_oversized_baskets_and_disconnected_components(
    spark,
):
    star_and_path = [
        *([100, leaf] for leaf in range(101, 110)),
        *map(list, pairwise(range(200, 206))),
        [300],
    ]
    baskets = [
        *generate_random_baskets([20, 12, 9, 8, 7, 7, 6, 5, *[2, 3] * 20], items=60),
        *star_and_path,
    ]
    assert_matches_exact_pagerank(
        compute_item_centrality(create_basket_items_df(spark, baskets), tile=4), baskets
    )


@pytest.mark.parametrize("shop", ["typical_dir", "awkward_dir"])
def test_product_centrality(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    baskets = connect_duckdb(data_dir).sql(
        f"SELECT list(DISTINCT product_id) FROM ({UNPRICED_LINES}) GROUP BY order_id"
    )
    assert_matches_exact_pagerank(
        product_centrality(spark, data_dir), [items for (items,) in baskets.fetchall()]
    )


def test_duplicate_order_detection_is_exact_when_all_fingerprints_collide(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(anomalies, "fingerprint", lambda *_: F.lit(0))
    assert_matches_sql(
        anomalies.double_submitted_orders(spark, awkward_dir),
        anomalies_sql.DOUBLE_SUBMITTED_ORDERS,
        awkward_dir,
    )


def test_pagerank_iterations_span_blocks_without_rescanning_input(
    spark, configure, monkeypatch
):
    baskets = generate_random_baskets([2, 3, 5] * 30)
    basket_items_df = materialize_columnar(
        create_basket_items_df(spark, baskets).coalesce(1)
    )
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    files_read = []

    def record_input_files(materialize_fn, iteration_df, **aggregates):
        files_read.extend(iteration_df.inputFiles())
        return measured(materialize_fn, iteration_df, **aggregates)

    monkeypatch.setattr(graphs, "measured", record_input_files)
    assert_matches_exact_pagerank(compute_item_centrality(basket_items_df), baskets)
    assert files_read and set(files_read).isdisjoint(basket_items_df.inputFiles())
