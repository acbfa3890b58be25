"""DuckDB reference queries for the summary audits, used to verify results in tests."""

from tillbook.plans.summary_sql import (
    CUSTOMER_ANALYTICS,
    PRICED_LINES,
    kept_lines,
    build_summary_sql,
)

ORDER_TOTALS = f"""
    SELECT o.*, coalesce(all_lines, 0) AS all_lines, coalesce(kept, 0) AS kept_lines,
           coalesce(units, 0)::BIGINT AS units, coalesce(amount, 0)::DECIMAL(31, 2) AS order_value,
           kept IS NOT NULL AS counted
    FROM shop_orders o
    LEFT JOIN (SELECT order_id, count(*) AS all_lines FROM shop_order_items GROUP BY ALL) USING (order_id)
    LEFT JOIN (SELECT order_id, count(*) AS kept, sum(quantity) AS units, sum(line_total) AS amount
               FROM ({PRICED_LINES}) GROUP BY ALL) USING (order_id)
"""

EXCLUDED_LINES = f"""
    SELECT item_id, order_id, customer_id, product_id, quantity,
           (quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(21, 2) AS line_total,
           CASE WHEN status <> 'cancelled' THEN 'suspicious_quantity'
                WHEN quantity <= 100 THEN 'cancelled' ELSE 'both' END AS reason,
           order_id IN (SELECT order_id FROM ({PRICED_LINES})) AS order_survives
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE status = 'cancelled' OR quantity > 100
"""

REVENUE_RECONCILIATION = """
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           CASE WHEN p.product_id IS NULL OR c.customer_id IS NULL THEN 'unmatched'
                WHEN status = 'cancelled' THEN 'cancelled'
                WHEN quantity > 100 THEN 'suspicious_quantity' ELSE 'kept' END AS bucket,
           count(*) AS line_count, count(DISTINCT i.order_id) AS orders, sum(quantity)::BIGINT AS units,
           coalesce(sum(quantity::DECIMAL(19, 0) * unit_price), 0)::DECIMAL(31, 2) AS amount
    FROM shop_order_items i
    LEFT JOIN shop_orders o ON o.order_id = i.order_id
    LEFT JOIN shop_products p ON p.product_id = i.product_id
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
    GROUP BY ALL
"""

CUSTOMERS_NOT_IN_SUMMARY = f"""
    WITH live AS (SELECT * FROM shop_orders WHERE status <> 'cancelled')
    SELECT customer_id, customer_name, city, registration_date, coalesce(placed, 0) AS orders_placed,
           CASE WHEN placed IS NULL THEN 'no_orders'
                WHEN customer_id NOT IN (SELECT customer_id FROM live) THEN 'all_cancelled'
                WHEN customer_id NOT IN (SELECT customer_id FROM live JOIN shop_order_items USING (order_id))
                    THEN 'no_lines'
                ELSE 'all_lines_dropped' END AS reason
    FROM shop_customers
    LEFT JOIN (SELECT customer_id, count(*) AS placed FROM shop_orders GROUP BY ALL) USING (customer_id)
    WHERE customer_id NOT IN (SELECT customer_id FROM ({PRICED_LINES}))
"""

QUANTITY_LIMIT_SENSITIVITY = " UNION ALL ".join(f"""
    SELECT {limit} AS quantity_limit, count(*) AS kept_lines, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS customers, coalesce(sum(line_total), 0)::DECIMAL(31, 2) AS revenue,
           (SELECT count(*) FROM ({build_summary_sql(kept_lines(limit=limit))}) tried
            JOIN ({CUSTOMER_ANALYTICS}) usual USING (customer_id)
            WHERE tried.top_category <> usual.top_category) AS top_category_changes
    FROM ({kept_lines(limit=limit)})
    """ for limit in (5, 10, 50, 100, 500, 1000))
