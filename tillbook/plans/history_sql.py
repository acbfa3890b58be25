"""Histories and differences in plain DuckDB SQL, for tests to compare against."""

from tillbook.plans.refresh_sql import REFRESH_CUSTOMER_ANALYTICS
from tillbook.plans.summary_sql import CUSTOMER_ANALYTICS, PRICED_LINES

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in (
        "customer_name",
        "city",
        "total_orders",
        "total_revenue",
        "top_category",
    )
)

SUMMARY_RUN_DIFF = f"""
    SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
           CASE WHEN o.customer_id IS NULL THEN 'added' WHEN n.customer_id IS NULL THEN 'removed'
                ELSE 'changed' END AS difference,
           if(o.customer_id = n.customer_id, concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns,
           o.total_revenue AS old_revenue, n.total_revenue AS new_revenue
    FROM ({CUSTOMER_ANALYTICS}) o FULL JOIN ({REFRESH_CUSTOMER_ANALYTICS}) n ON o.customer_id = n.customer_id
    WHERE concat_ws(',', {_CHANGED_COLUMN_EXPRS}) <> ''
"""

CUSTOMER_HISTORY = """
    WITH states AS (
        SELECT customer_id, NULL::TIMESTAMPTZ AS changed_at, TRUE AS present, customer_name, city FROM shop_customers
        UNION ALL
        SELECT customer_id, changed_at, op <> 'delete', customer_name, city FROM customer_changes
        QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1),
    turns AS (
        SELECT * FROM states
        WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
        QUALIFY present IS DISTINCT FROM lag(present) OVER w
            OR customer_name IS DISTINCT FROM lag(customer_name) OVER w OR city IS DISTINCT FROM lag(city) OVER w)
    SELECT customer_id, (count(*) FILTER (present) OVER w)::INTEGER AS version_no, customer_name, city,
           changed_at AS valid_from, lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current
    FROM turns WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) QUALIFY present
"""

REVENUE_AT_ORDER_PRICES = f"""
    WITH repriced AS (
        SELECT l.*, coalesce(c.unit_price, l.unit_price) AS past_price
        FROM ({PRICED_LINES}) l LEFT JOIN product_changes c
            ON c.product_id = l.product_id AND c.op <> 'delete'
            AND epoch_us(c.changed_at) <= epoch_us(l.order_date::TIMESTAMP)
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1)
    SELECT customer_id, sum(line_total)::DECIMAL(31, 2) AS present_revenue,
           sum(quantity::DECIMAL(19, 0) * past_price)::DECIMAL(31, 2) AS past_revenue,
           count(*) FILTER (past_price <> unit_price) AS repriced_lines
    FROM repriced GROUP BY customer_id
"""
