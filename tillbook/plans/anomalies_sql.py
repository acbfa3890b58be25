"""DuckDB reference queries for anomaly detection, used to verify results in tests."""

import string

QUANTITY_OUTLIERS_BY_PRODUCT = """
    WITH sorted AS (SELECT product_id, list(quantity ORDER BY quantity) AS q FROM shop_order_items GROUP BY ALL),
    fences AS (
        SELECT product_id, q[(len(q) + 3) // 4] AS q1, q[(3 * len(q) + 3) // 4] AS q3,
               q3 + 3 * greatest(1, q3::BIGINT - q1) AS fence
        FROM sorted)
    SELECT item_id, product_id, quantity, q1, q3, fence, quantity > 100 AS over_limit
    FROM shop_order_items JOIN fences USING (product_id) WHERE quantity > fence
"""

DOUBLE_SUBMITTED_ORDERS = """
    SELECT order_id, min(order_id) OVER (PARTITION BY customer_id, order_date, contents) AS first_order_id,
           customer_id, order_date, len(contents) AS line_count
    FROM (SELECT order_id, customer_id, order_date, list_sort(list([product_id, quantity])) AS contents
          FROM shop_orders JOIN shop_order_items USING (order_id) WHERE status <> 'cancelled' GROUP BY ALL)
    QUALIFY order_id > first_order_id
"""


def _normalize_text(column: str) -> str:
    return f"nullif(translate(trim({column}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '')"


DUPLICATE_CUSTOMER_GROUPS = f"""
    WITH RECURSIVE accounts AS (
        SELECT customer_id AS id, {_normalize_text("email")} AS mail, {_normalize_text("customer_name")} AS person,
               {_normalize_text("city")} AS place
        FROM shop_customers),
    links AS (
        SELECT a.id AS a, b.id AS b FROM accounts a JOIN accounts b USING (mail)
        UNION SELECT a.id, b.id FROM accounts a JOIN accounts b USING (person, place)),
    reached AS (
        SELECT id AS customer_id, id AS other FROM accounts
        UNION SELECT customer_id, b FROM reached JOIN links ON a = other)
    SELECT r.customer_id, min(other) AS group_id, count(*) AS group_size, min(registration_date) AS first_registered
    FROM reached r JOIN shop_customers c ON c.customer_id = other GROUP BY r.customer_id
"""
