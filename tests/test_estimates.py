"""Validate sketch estimates and samples against exact results."""

import math

import pytest

from tests.comparison import connect_duckdb, collect_sorted_rows
from tillbook import Warehouse
from tillbook.plans import estimates
from tillbook.plans.sampling import sample_with_keys_intact, write_sample
from tillbook.plans.summary_sql import CUSTOMER_LINES, PRICED_LINES, UNPRICED_LINES
from tillbook.schemas import TABLES
from tillbook.sources.parquet import read_shop_tables


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    """Return the dataset path. The large dataset has enough buyers and products to force sketches to approximate."""
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def test_approx_buyers_are_within_five_percent_at_every_rollup_level(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT category, order_month, count(*), count(DISTINCT customer_id)
            FROM ({PRICED_LINES}) GROUP BY CUBE (category, order_month)"""
    )
    expected = {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact.fetchall()
    }
    rows = collect_sorted_rows(estimates.approx_buyers(spark, data_dir))
    assert len(rows) == len(expected)
    assert {row[:3]: row[3] for row in rows} == expected


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    orders_sql = f"SELECT city, sum(line_total) AS amount FROM ({CUSTOMER_LINES}) GROUP BY city, order_id"
    amounts_by_city = dict(
        connect_duckdb(data_dir)
        .sql(
            f"SELECT city, list(amount ORDER BY amount) FROM ({orders_sql}) GROUP BY city"
        )
        .fetchall()
    )
    rows = collect_sorted_rows(estimates.approx_order_value_quantiles(spark, data_dir))
    assert {city: count for city, count, *_ in rows} == {
        city: len(amounts) for city, amounts in amounts_by_city.items()
    }
    for city, count, *quantiles in rows:
        for probability, estimate in zip(estimates.QUANTILES.values(), quantiles):
            min_rank = max(math.floor(count * (probability - 0.002)), 1)
            max_rank = min(math.ceil(count * (probability + 0.002)), count)
            assert (
                amounts_by_city[city][min_rank - 1]
                <= estimate
                <= amounts_by_city[city][max_rank - 1]
            )


def test_approx_best_sellers_include_frequent_and_exclude_rare_products(
    spark, data_dir
):
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT order_month, product_id, sum(count(*)) OVER (PARTITION BY order_month), count(*)
            FROM ({UNPRICED_LINES}) GROUP BY order_month, product_id"""
    )
    exact_counts = {row[:3]: row[3] for row in exact.fetchall()}
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(estimates.approx_best_sellers(spark, data_dir))
    }
    assert {key for key, count in exact_counts.items() if count > 0.01 * key[2]} <= set(
        approx_counts
    )
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.005 * key[2] >= abs(estimate - exact_counts[key])


def test_sample_includes_all_related_rows_for_sampled_customers(
    spark, data_dir, warehouse
):
    counts_df = sample_with_keys_intact(spark, data_dir, warehouse)
    conn = connect_duckdb(data_dir)
    conn.register("chosen", counts_df.select("customer_id").toArrow())
    expected_sql = {
        "customers": "FROM shop_customers SEMI JOIN chosen USING (customer_id)"
    }
    expected_sql["orders"] = "FROM shop_orders SEMI JOIN chosen USING (customer_id)"
    expected_sql["order_items"] = (
        f"FROM shop_order_items SEMI JOIN ({expected_sql['orders']}) USING (order_id)"
    )
    expected_sql["products"] = (
        f"FROM shop_products SEMI JOIN ({expected_sql['order_items']}) USING (product_id)"
    )
    for name, query in expected_sql.items():
        assert dict(warehouse.read(name).dtypes) == TABLES[name].types
        assert (
            collect_sorted_rows(warehouse.read(name))
            == conn.sql(f"{query} ORDER BY 1").fetchall()
        )
    source_counts_sql = """
        SELECT customer_id, count(DISTINCT order_id), count(item_id), count(DISTINCT p.product_id)
        FROM chosen LEFT JOIN shop_orders USING (customer_id) LEFT JOIN shop_order_items i USING (order_id)
        LEFT JOIN shop_products p ON p.product_id = i.product_id GROUP BY 1 ORDER BY 1
    """
    assert collect_sorted_rows(counts_df) == conn.sql(source_counts_sql).fetchall()
    total_customers = read_shop_tables(spark, data_dir)["customers"].count()
    assert abs(counts_df.count() - total_customers / 10) <= 1.5 * math.sqrt(
        total_customers
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    def sample_customers(partitions, seed):
        tables = {
            name: df.repartition(partitions)
            for name, df in read_shop_tables(spark, awkward_dir).items()
        }
        warehouse = Warehouse.fresh(spark)
        write_sample(tables, warehouse, share=0.5, seed=seed)
        return collect_sorted_rows(warehouse.read("customers"))

    assert (
        sample_customers(partitions=5, seed=1)
        == sample_customers(partitions=1, seed=1)
        != sample_customers(partitions=1, seed=2)
    )
