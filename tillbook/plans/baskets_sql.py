"""DuckDB reference queries for product pairs and frequent itemsets, used to verify results in tests."""

from tillbook.plans.summary_sql import UNPRICED_LINES

_MEMBERS = f"SELECT DISTINCT order_id, product_id FROM ({UNPRICED_LINES})"
_BASKETS = "(SELECT count(DISTINCT order_id) FROM members)"

PRODUCT_PAIRS = f"""
    WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM ({_MEMBERS}))
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
           a.orders AS orders_a, b.orders AS orders_b,
           count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
           count(*) * {_BASKETS} / (a.orders * b.orders) AS lift
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3
"""

FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE members AS ({_MEMBERS}),
    occurrences AS (
        SELECT order_id, product_id::VARCHAR AS product_ids, product_id AS highest, 1 AS set_size FROM members
        QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(5, {_BASKETS} / 1000)
        UNION ALL
        SELECT o.order_id, o.product_ids || ',' || m.product_id, m.product_id, set_size + 1
        FROM occurrences o JOIN members m ON m.order_id = o.order_id AND m.product_id > o.highest
        QUALIFY count(*) OVER (PARTITION BY o.product_ids, m.product_id) >= greatest(5, {_BASKETS} / 1000))
    SELECT product_ids, set_size, count(*) AS orders, count(*) / {_BASKETS} AS support
    FROM occurrences GROUP BY product_ids, set_size
"""
