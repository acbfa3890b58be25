"""Check cross-job invariants on a dataset with ties, orphan records and edge-case values."""

import re

import pytest

from tests.comparison import connect_duckdb
from tillbook.operators.frames import run_concurrently
from tillbook.registry import all_jobs

JOBS = all_jobs()

# Some reports include customer IDs that are missing from the customers table; the summary excludes them.
KNOWN_CUSTOMERS_JOIN = "SEMI JOIN shop_customers USING (customer_id)"

# Each invariant is a pair of queries that must return the same rows. Job outputs are registered under the job name.
INVARIANTS = {
    "the first category is the top category": (
        f"SELECT customer_id, category FROM category_revenue {KNOWN_CUSTOMERS_JOIN} WHERE category_rank = 1",
        "SELECT customer_id, top_category FROM customer_analytics",
    ),
    "counted orders make up the order count, revenue and average": (
        f"""SELECT customer_id, count(*), sum(order_value), avg(order_value)::FLOAT
            FROM order_totals {KNOWN_CUSTOMERS_JOIN} WHERE counted GROUP BY ALL""",
        "SELECT customer_id, total_orders, total_revenue, avg_order_value::FLOAT FROM customer_analytics",
    ),
    "stored lines add up to the revenue": (
        "SELECT customer_id, sum(line_total) FROM order_lines_table GROUP BY ALL",
        "SELECT customer_id, total_revenue FROM customer_analytics",
    ),
    "a customer is either in the summary or explained": (
        "SELECT customer_id FROM customers_not_in_summary UNION ALL SELECT customer_id FROM customer_analytics",
        "SELECT customer_id FROM shop_customers",
    ),
    "a line is either excluded or kept": (
        f"SELECT item_id FROM excluded_lines {KNOWN_CUSTOMERS_JOIN} UNION ALL SELECT item_id FROM order_lines_table",
        f"""SELECT item_id FROM shop_order_items
            JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id) {KNOWN_CUSTOMERS_JOIN}""",
    ),
    "the usual limit gives the summary": (
        "SELECT customers, orders, revenue FROM quantity_limit_sensitivity WHERE quantity_limit = 100",
        "SELECT count(*), sum(total_orders), sum(total_revenue) FROM customer_analytics",
    ),
    "the reconciliation accounts for every line": (
        "SELECT sum(line_count) FROM revenue_reconciliation",
        "SELECT count(*) FROM shop_order_items",
    ),
    "the reconciliation ends at the summary": (
        "SELECT sum(amount), sum(orders) FROM revenue_reconciliation WHERE bucket = 'kept'",
        "SELECT sum(total_revenue), sum(total_orders) FROM customer_analytics",
    ),
    "the latest snapshot is the summary": (
        "SELECT * EXCLUDE (as_of) FROM summary_backfill QUALIFY as_of = max(as_of) OVER ()",
        "SELECT * FROM customer_analytics",
    ),
    "the streamed summary is the summary": (
        "SELECT * FROM stream_customer_analytics",
        "SELECT * FROM customer_analytics",
    ),
    "the grand total of the cube is the summary's": (
        "SELECT customers, orders, revenue FROM revenue_cube WHERE rollup_level = 7",
        "SELECT count(*), sum(total_orders), sum(total_revenue) FROM customer_analytics",
    ),
    "scores and past prices start from the summary's figures": (
        f"""SELECT customer_id, total_orders, total_revenue, present_revenue
            FROM customer_rfm JOIN revenue_at_order_prices USING (customer_id) {KNOWN_CUSTOMERS_JOIN}""",
        "SELECT customer_id, total_orders, total_revenue, total_revenue FROM customer_analytics",
    ),
    "products and days divide the same revenue": (
        "SELECT category, sum(revenue) FROM product_performance GROUP BY ALL HAVING sum(units) > 0",
        "SELECT category, sum(revenue) FROM trailing_daily_revenue GROUP BY ALL",
    ),
    "the bridge holds each month's revenue": (
        "SELECT order_month, sum(revenue) AS amount FROM monthly_revenue_bridge GROUP BY ALL HAVING amount > 0",
        "SELECT order_month, revenue FROM revenue_cube WHERE rollup_level = 6",
    ),
    "the bridge starts from the month before": (
        """SELECT (order_month - INTERVAL 1 MONTH)::DATE, sum(previous_revenue) AS amount
           FROM monthly_revenue_bridge GROUP BY ALL HAVING amount > 0""",
        """SELECT order_month, revenue FROM revenue_cube WHERE rollup_level = 6
           QUALIFY order_month < max(order_month) OVER ()""",
    ),
    "loading one table is part of loading all": (
        "SELECT outcome, count(*) FROM load_order_items GROUP BY ALL",
        "SELECT outcome, row_count FROM load_all_tables WHERE table_name = 'order_items'",
    ),
    "frequent sets of two are the frequent pairs": (
        "SELECT product_ids, orders FROM frequent_product_sets WHERE set_size = 2",
        "SELECT product_a || ',' || product_b, orders_both FROM product_pairs WHERE orders_both >= 5",
    ),
}


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    job_names = JOBS.keys() & re.findall(
        r"(?:FROM|JOIN) (\w+)", " ".join(map(" ".join, INVARIANTS.values()))
    )
    conn = connect_duckdb(awkward_dir)
    for name, arrow_table in run_concurrently(
        spark, lambda name: JOBS[name](spark, awkward_dir).toArrow(), job_names
    ).items():
        conn.register(name, arrow_table)
    return conn


@pytest.mark.parametrize("law", INVARIANTS)
def test_cross_job_invariant_holds(results, law):
    left, right = (sorted(results.sql(query).fetchall()) for query in INVARIANTS[law])
    assert left == right != []
