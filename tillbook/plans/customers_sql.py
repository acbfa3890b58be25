"""DuckDB reference queries for testing the customer reports."""

from tillbook.plans.summary_sql import (
    CUSTOMER_ANALYTICS,
    CUSTOMER_LINES,
    PRICED_LINES,
    UNPRICED_LINES,
)

CATEGORY_REVENUE = f"""
    SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY customer_id), 0)::DOUBLE AS revenue_share,
           row_number() OVER (PARTITION BY customer_id ORDER BY revenue DESC, category)::INTEGER AS category_rank
    FROM (SELECT customer_id, category, sum(line_total)::DECIMAL(31, 2) AS revenue, count(DISTINCT order_id) AS orders
          FROM ({PRICED_LINES}) GROUP BY ALL)
"""

SUMMARY_BACKFILL = f"""
    WITH dated AS (
        SELECT * FROM ({CUSTOMER_LINES})
        JOIN (SELECT DISTINCT last_day(order_date) AS as_of FROM shop_orders) ON order_date <= as_of),
    favourite AS (
        SELECT as_of, customer_id, category AS top_category FROM dated GROUP BY as_of, customer_id, category
        QUALIFY row_number() OVER (PARTITION BY as_of, customer_id ORDER BY sum(line_total) DESC, category) = 1)
    SELECT as_of, customer_id, customer_name, city, count(DISTINCT order_id) AS total_orders,
           sum(line_total)::DECIMAL(31, 2) AS total_revenue,
           sum(line_total)::DOUBLE / count(DISTINCT order_id) AS avg_order_value, top_category
    FROM dated JOIN favourite USING (as_of, customer_id) GROUP BY ALL
"""

TOP_CUSTOMERS_PER_CITY = f"""
    SELECT city, row_number() OVER (PARTITION BY city ORDER BY total_revenue DESC, customer_id)::INTEGER AS city_rank,
           customer_id, customer_name, total_revenue,
           total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (PARTITION BY city), 0)::DOUBLE AS city_share
    FROM ({CUSTOMER_ANALYTICS}) QUALIFY city_rank <= 10
"""

CUSTOMER_RFM = f"""
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::INTEGER AS m_score
    FROM (SELECT customer_id, ((SELECT max(order_date) FROM shop_orders) - max(order_date))::INTEGER AS recency_days,
                 count(DISTINCT order_id) AS total_orders, sum(line_total)::DECIMAL(31, 2) AS total_revenue
          FROM ({PRICED_LINES}) GROUP BY customer_id)
"""

COHORT_RETENTION = f"""
    WITH sizes AS (
        SELECT date_trunc('month', registration_date)::DATE AS cohort_month, count(*) AS cohort_size
        FROM shop_customers GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers, sum(line_total)::DECIMAL(31, 2) AS revenue,
           count(DISTINCT customer_id) / cohort_size AS retention
    FROM ({CUSTOMER_LINES}) JOIN sizes ON cohort_month = date_trunc('month', registration_date)
    GROUP BY cohort_month, order_month, cohort_size
"""

REORDER_INTERVALS = f"""
    SELECT customer_id, count(*) AS purchase_days, min(order_date) AS first_day, max(order_date) AS last_day,
           avg(gap) AS mean_gap, median(gap::DOUBLE) AS median_gap, max(gap)::INTEGER AS max_gap
    FROM (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
          FROM (SELECT DISTINCT customer_id, order_date FROM ({UNPRICED_LINES})))
    GROUP BY customer_id HAVING count(*) > 1
"""

TOP_CATEGORY_SHIFTS = f"""
    WITH spending AS (
        SELECT customer_id, date_trunc('quarter', order_date)::DATE AS quarter_start, category, sum(line_total) AS spent
        FROM ({PRICED_LINES}) GROUP BY ALL),
    tops AS (
        SELECT customer_id, quarter_start, first(category ORDER BY spent DESC, category) AS category,
               sum(spent) AS spent
        FROM spending GROUP BY ALL)
    SELECT t.quarter_start, f.category AS from_category, t.category AS to_category, count(*) AS customers,
           sum(t.spent)::DECIMAL(31, 2) AS revenue
    FROM tops t
    LEFT JOIN tops f ON f.customer_id = t.customer_id AND f.quarter_start + INTERVAL 3 MONTH = t.quarter_start
    GROUP BY ALL
"""
