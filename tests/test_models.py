"""Evaluate each model on held-out orders against a simple baseline, and check for data leakage."""

import shutil
from datetime import date
from decimal import Decimal
from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests.comparison import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    sql_by_job,
)
from tests.shops import write_shop_tables
from tillbook.checkpoints import materialize
from tillbook.plans.summary_sql import CUSTOMER_LINES, PRICED_LINES, UNPRICED_LINES
from tillbook.registry import all_jobs

JOBS = all_jobs()

REFERENCE_SQL = {
    "repeat_purchase_model": f"""
        SELECT customer_id, count(DISTINCT order_id) FILTER (order_date < '2024-10-01') AS past_orders,
               bool_or(order_date BETWEEN '2024-10-01' AND '2024-12-29') AS bought_again
        FROM ({CUSTOMER_LINES}) GROUP BY customer_id HAVING past_orders > 0
    """,
    "customer_value_forecast": f"""
        SELECT customer_id,
               sum(if(order_date BETWEEN '2024-07-03' AND '2024-09-30', line_total, 0))::DECIMAL(31, 2)
                   AS previous_revenue,
               sum(if(order_date BETWEEN '2024-10-01' AND '2024-12-29', line_total, 0))::DECIMAL(31, 2)
                   AS actual_revenue
        FROM ({CUSTOMER_LINES}) GROUP BY customer_id HAVING min(order_date) < '2024-10-01'
    """,
    "cancellation_risk": """
        SELECT order_id, customer_id, status = 'cancelled' AS cancelled
        FROM shop_orders WHERE order_date >= '2024-10-01'
    """,
    "category_demand_forecast": f"""
        SELECT category, DATE '2024-12-04' + day::INTEGER AS forecast_date,
               sum(if(order_date = forecast_date, quantity, 0))::BIGINT AS actual_units
        FROM ({PRICED_LINES}), range(28) days(day) GROUP BY category, day HAVING min(order_date) < '2024-12-04'
    """,
    "customer_segments": f"""
        SELECT customer_id, sum(line_total)::DECIMAL(31, 2) AS total_revenue
        FROM ({PRICED_LINES}) GROUP BY customer_id HAVING total_revenue > 0
    """,
}
PREDICTION_COLUMNS = [
    "probability",
    "predicted_revenue",
    "predicted_units",
    "segment",
    "distance",
]
SHOP_FIXTURES = ["typical_dir", "awkward_dir", "mini_dir"]

parametrize_shops = pytest.mark.parametrize("shop", SHOP_FIXTURES)


@pytest.fixture(scope="module")
def result(spark):
    return cache(lambda name, data_dir: materialize(JOBS[name](spark, data_dir)))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("shop", [*SHOP_FIXTURES, "unsound_dir"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_observed_columns_match_sql_and_predictions_are_in_range(
    request, result, shop, name
):
    data_dir = request.getfixturevalue(shop)
    assert_matches_sql(
        result(name, data_dir).drop(*PREDICTION_COLUMNS), REFERENCE_SQL[name], data_dir
    )
    predictions = (
        result(name, data_dir).toPandas().filter(PREDICTION_COLUMNS).astype(float)
    )
    assert np.isfinite(predictions).all(axis=None) and (predictions >= 0).all(axis=None)
    assert (predictions.filter(["probability"]) <= 1).all(axis=None)


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(sql_by_job())))
def test_models_and_estimates_handle_empty_input(spark, empty_dir, name):
    expected = [(None, None, 0, 0)] if name == "approx_buyers" else []
    assert JOBS[name](spark, empty_dir).collect() == expected


@pytest.mark.parametrize(
    ("name", "label", "least_area", "bias"),
    [
        ("repeat_purchase_model", "bought_again", 0.8, 0.1),
        ("cancellation_risk", "cancelled", 0.62, 0.03),
    ],
)
def test_probabilities_meet_minimum_auc_and_are_calibrated(
    result, typical_dir, name, label, least_area, bias
):
    predictions = result(name, typical_dir).toPandas()
    assert area_under_roc(predictions[label], predictions.probability) >= least_area
    assert predictions.probability.mean() == pytest.approx(
        predictions[label].mean(), abs=bias
    )


def test_revenue_forecast_beats_previous_90_days_baseline(result, typical_dir):
    forecast = result("customer_value_forecast", typical_dir).toPandas().astype(float)
    mae = (
        forecast[["predicted_revenue", "previous_revenue"]]
        .sub(forecast.actual_revenue, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_revenue < mae.previous_revenue
    assert (
        0.6 <= forecast.predicted_revenue.sum() / forecast.actual_revenue.sum() <= 1.5
    )


def test_demand_forecast_beats_previous_week_baseline(result, typical_dir):
    conn = connect_duckdb(typical_dir)
    conn.register("forecast", result("category_demand_forecast", typical_dir).toArrow())
    [(error, naive_error)] = conn.sql(f"""WITH last_week AS (
                SELECT category, dayofweek(order_date) AS weekday, sum(quantity) AS units
                FROM ({PRICED_LINES}) WHERE order_date BETWEEN '2024-11-27' AND '2024-12-03' GROUP BY ALL)
            SELECT sum(abs(actual_units - predicted_units)), sum(abs(actual_units - coalesce(units, 0)))
            FROM (SELECT *, dayofweek(forecast_date) AS weekday FROM forecast)
            LEFT JOIN last_week USING (category, weekday)""").fetchall()
    assert error <= 0.9 * naive_error


def get_profiles_and_segments(result, data_dir):
    segments = result("customer_segments", data_dir).toPandas().set_index("customer_id")
    spending = connect_duckdb(data_dir).sql(
        f"SELECT customer_id, category, sum(line_total)::DOUBLE AS spent FROM ({PRICED_LINES}) GROUP BY ALL"
    )
    spend_matrix = (
        spending.df()
        .pivot(index="customer_id", columns="category", values="spent")
        .fillna(0)
        .loc[segments.index]
    )
    return spend_matrix.div(spend_matrix.sum(axis=1), axis=0), segments


@parametrize_shops
def test_distances_are_measured_to_segment_centroid(request, result, shop):
    profiles, segments = get_profiles_and_segments(
        result, request.getfixturevalue(shop)
    )
    offsets = profiles - profiles.groupby(segments.segment).transform("mean")
    assert segments.distance.to_numpy() == pytest.approx(
        np.linalg.norm(offsets, axis=1), abs=1e-12
    )


def test_segments_are_compact_and_deterministic(
    spark, result, typical_dir, like_a_cluster, configure
):
    profiles, segments = get_profiles_and_segments(result, typical_dir)
    centroids = profiles.groupby(segments.segment).mean()
    nearest_centroid = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(centroids.index) == list(range(8))
    assert (nearest_centroid == segments.segment).mean() >= 0.95
    assert (segments.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    configure({"spark.sql.shuffle.partitions": "3"})
    rerun_df = JOBS["customer_segments"](spark, typical_dir)
    assert dict(rerun_df.select("customer_id", "segment").collect()) == dict(
        segments.segment
    )


def test_segments_separate_customers_differing_only_in_rare_categories(spark, tmp_path):
    baskets = [range(600)] * 6 + [[600]] * 3 + [[601]] * 3
    data_dir = write_shop_tables(
        tmp_path,
        shop_products=[
            (key, "Peg", f"Category {key}", Decimal("1.00")) for key in range(602)
        ],
        shop_orders=[
            (key, key, date(2024, 1, 1), "shipped") for key in range(len(baskets))
        ],
        shop_order_items=[
            (1000 * key + item, key, item, 1)
            for key, items in enumerate(baskets)
            for item in items
        ],
    )
    customers_by_segment = (
        JOBS["customer_segments"](spark, data_dir)
        .toPandas()
        .groupby("segment")
        .customer_id.agg(sorted)
    )
    assert sorted(customers_by_segment) == [[0, 1, 2, 3, 4, 5], [6, 7, 8], [9, 10, 11]]


def get_products_by_customer(data_dir, condition) -> dict[int, set[int]]:
    query = f"SELECT customer_id, list(product_id) FROM ({UNPRICED_LINES}) WHERE {condition} GROUP BY ALL"
    return {
        customer: set(products)
        for customer, products in connect_duckdb(data_dir).sql(query).fetchall()
    }


@parametrize_shops
def test_recommendations_rank_up_to_ten_unpurchased_products(request, result, shop):
    data_dir = request.getfixturevalue(shop)
    past_purchases = get_products_by_customer(data_dir, "order_date < '2024-10-01'")
    catalogue = set().union(*past_purchases.values())
    recs = (
        result("product_recommendations", data_dir).toPandas().sort_values("offer_rank")
    )
    assert set(recs.customer_id) == {
        customer for customer in past_purchases if past_purchases[customer] != catalogue
    }
    for customer, customer_recs in recs.groupby("customer_id"):
        candidates = catalogue - past_purchases[customer]
        assert list(customer_recs.offer_rank) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert (
            customer_recs.product_id.is_unique
            and set(customer_recs.product_id) <= candidates
        )
        assert (
            customer_recs.score.is_monotonic_decreasing
            and np.isfinite(customer_recs.score).all()
        )


@pytest.mark.parametrize("companions", [20, 1000], ids=["usual", "all"])
def test_recommendations_match_brute_force_top_scores(spark, typical_dir, companions):
    lines = (
        connect_duckdb(typical_dir)
        .sql(f"SELECT * FROM ({UNPRICED_LINES}) WHERE order_date < '2024-10-01'")
        .df()
    )
    lines = lines.sort_values(["customer_id", "order_date", "order_id", "item_id"])
    sales = lines.product_id.value_counts().sort_index()
    transitions = pd.crosstab(
        lines.product_id, lines.groupby("customer_id").product_id.shift(-1)
    )
    transitions = transitions.reindex(
        index=sales.index, columns=sales.index, fill_value=0
    )
    cooccurrence = (transitions + transitions.T) * (1 - np.eye(len(sales)))
    top_neighbors = cooccurrence.where(
        cooccurrence.rank(axis=1, method="first", ascending=False) <= companions, 0
    )
    affinity = top_neighbors.div(sales + 10, axis=0).round(7)
    past_purchases = get_products_by_customer(typical_dir, "order_date < '2024-10-01'")
    recs = JOBS["product_recommendations"](
        spark, typical_dir, companions=companions
    ).toPandas()
    for customer, customer_recs in recs.groupby("customer_id"):
        scores = (
            affinity.loc[list(past_purchases[customer])].sum() + sales / len(lines)
        ).drop(past_purchases[customer])
        assert sorted(customer_recs.score, reverse=True) == pytest.approx(
            list(scores.nlargest(10)), abs=1e-5
        )


def test_single_cooccurrence_affects_ranking_even_in_a_large_order(spark, tmp_path):
    data_dir = write_shop_tables(
        tmp_path,
        shop_orders=[(key, key, date(2024, 1, 1), "shipped") for key in (1, 2)],
        shop_order_items=[
            *((key, 1, key, 1) for key in range(50_000)),
            (50_000, 2, 30_000, 1),
        ],
    )
    recs = collect_sorted_rows(
        JOBS["product_recommendations"](spark, data_dir).drop("score")
    )
    assert recs == [
        (2, rank, product)
        for rank, product in enumerate([29_999, 30_001, *range(8)], 1)
    ]


def test_recommendation_hit_rate_beats_best_sellers_baseline(result, typical_dir):
    past_purchases = get_products_by_customer(typical_dir, "order_date < '2024-10-01'")
    holdout_purchases = get_products_by_customer(
        typical_dir, "order_date >= '2024-10-01'"
    )
    buyer_counts = pd.Series(
        [product for products in past_purchases.values() for product in products]
    ).value_counts()
    ranked_products = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    best_sellers = {
        customer: [product for product in ranked_products if product not in purchased][
            :10
        ]
        for customer, purchased in past_purchases.items()
    }
    model_recs = (
        result("product_recommendations", typical_dir)
        .toPandas()
        .groupby("customer_id")
        .product_id.agg(list)
    )

    def count_hits(recs):
        return sum(
            not holdout_purchases.get(customer, set()).isdisjoint(products)
            for customer, products in recs.items()
        )

    assert count_hits(model_recs) > count_hits(best_sellers)


@pytest.mark.parametrize(
    ("name", "cutoff", "outcome"),
    [
        ("repeat_purchase_model", "2024-10-01", "bought_again"),
        ("customer_value_forecast", "2024-10-01", "actual_revenue"),
        ("cancellation_risk", "2024-10-01", "cancelled"),
        ("category_demand_forecast", "2024-12-04", "actual_units"),
        ("product_recommendations", "2024-10-01", "none"),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    result, typical_dir, tmp_path, name, cutoff, outcome
):
    for table in ("shop_customers", "shop_products", "shop_order_items"):
        shutil.copy(f"{typical_dir}/{table}.parquet", tmp_path)
    cancel_holdout_sql = f"SELECT * REPLACE (if(order_date < '{cutoff}', status, 'cancelled') AS status) FROM shop_orders"
    connect_duckdb(typical_dir).execute(
        f"COPY ({cancel_holdout_sql}) TO '{tmp_path}/shop_orders.parquet'"
    )

    def get_predictions(data_dir):
        df = result(name, data_dir).drop(outcome)
        return df.orderBy(df.columns[:2]).toPandas()

    pd.testing.assert_frame_equal(
        get_predictions(str(tmp_path)), get_predictions(typical_dir), rtol=1e-9, atol=0
    )
