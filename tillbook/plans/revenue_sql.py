"""DuckDB reference queries for testing the revenue reports."""

from tillbook.plans.summary_sql import CUSTOMER_LINES, PRICED_LINES

ORDER_LINES_TABLE = f"""
    SELECT item_id, order_id, order_date, order_month, status, customer_id, customer_name, city,
           product_id, category, quantity, unit_price, line_total::DECIMAL(21, 2) AS line_total
    FROM ({CUSTOMER_LINES})
"""

REVENUE_CUBE = f"""
    SELECT grouping(city, category, order_month)::INTEGER AS rollup_level, city, category, order_month,
           sum(line_total)::DECIMAL(31, 2) AS revenue, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS customers,
           sum(line_total)::DOUBLE / count(DISTINCT order_id) AS avg_order_value
    FROM ({CUSTOMER_LINES}) GROUP BY CUBE (city, category, order_month) HAVING count(*) > 0
"""

PRODUCT_PERFORMANCE = f"""
    WITH sales AS (
        SELECT product_id, p.category, coalesce(sum(quantity), 0)::BIGINT AS units,
               coalesce(sum(line_total), 0)::DECIMAL(31, 2) AS revenue, count(DISTINCT customer_id) AS buyers
        FROM shop_products p LEFT JOIN ({PRICED_LINES}) USING (product_id) GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS category_rank,
               sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS so_far, sum(revenue) OVER () AS overall
        FROM sales)
    SELECT * EXCLUDE (so_far, overall), so_far::DOUBLE / nullif(overall, 0)::DOUBLE AS cumulative_share,
           CASE WHEN (so_far - revenue) * 100 < overall * 80 THEN 'A'
                WHEN (so_far - revenue) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked
"""

TRAILING_DAILY_REVENUE = f"""
    WITH kept AS ({PRICED_LINES}),
    days AS (SELECT category, order_date, sum(line_total) AS revenue FROM kept GROUP BY ALL)
    SELECT d.category, d.order_date, d.revenue::DECIMAL(31, 2) AS revenue,
           sum(line_total) FILTER (k.order_date > d.order_date - 28)::DECIMAL(31, 2) AS revenue_28d,
           count(DISTINCT customer_id) FILTER (k.order_date > d.order_date - 28) AS buyers_28d,
           revenue_28d::DOUBLE
               / nullif(sum(line_total) FILTER (k.order_date <= d.order_date - 28), 0)::DOUBLE AS growth_ratio
    FROM days d JOIN kept k ON k.category = d.category AND k.order_date BETWEEN d.order_date - 55 AND d.order_date
    GROUP BY d.category, d.order_date, d.revenue
"""

ORDER_STATUS_BY_MONTH = """
    SELECT city, date_trunc('month', order_date)::DATE AS order_month, count(*) AS orders,
           count(*) FILTER (status = 'completed') AS completed, count(*) FILTER (status = 'shipped') AS shipped,
           count(*) FILTER (status = 'processing') AS processing, count(*) FILTER (status = 'cancelled') AS cancelled,
           count(*) FILTER (status = 'cancelled') / count(*) AS cancellation_rate
    FROM shop_orders JOIN shop_customers USING (customer_id) GROUP BY ALL
"""

MONTHLY_REVENUE_BRIDGE = f"""
    WITH active AS (
        SELECT customer_id, order_month, sum(line_total) AS own,
               order_month = min(order_month) OVER (PARTITION BY customer_id) AS is_first
        FROM ({CUSTOMER_LINES}) GROUP BY customer_id, order_month),
    carried AS (SELECT customer_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, own AS earlier FROM active)
    SELECT order_month,
           CASE WHEN own IS NULL THEN 'lapsed' WHEN is_first THEN 'new' WHEN earlier IS NULL THEN 'returned'
                WHEN own > earlier THEN 'grew' WHEN own < earlier THEN 'shrank' ELSE 'steady' END AS movement,
           count(*) AS customers, coalesce(sum(earlier), 0)::DECIMAL(31, 2) AS previous_revenue,
           coalesce(sum(own), 0)::DECIMAL(31, 2) AS revenue
    FROM active FULL JOIN carried USING (customer_id, order_month)
    WHERE order_month <= (SELECT max(order_month) FROM active)
    GROUP BY ALL
"""
