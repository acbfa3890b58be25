"""DuckDB reference queries for testing the valid order lines and the customer summary."""


def kept_lines(
    prefix: str = "shop", known_customer: bool = True, limit: int = 100
) -> str:
    """Return SQL selecting the valid, priced order lines from the tables whose names start with ``prefix``."""
    return f"""
        SELECT *, quantity::DECIMAL(19, 0) * unit_price AS line_total,
               date_trunc('month', order_date)::DATE AS order_month
        FROM {prefix}_order_items
        JOIN {prefix}_orders USING (order_id)
        JOIN {prefix}_products USING (product_id)
        {f"JOIN {prefix}_customers USING (customer_id)" if known_customer else ""}
        WHERE quantity <= {limit} AND status <> 'cancelled'
    """


def build_summary_sql(lines_sql: str) -> str:
    """Return SQL that builds the customer summary from the order lines selected by ``lines_sql``."""
    return f"""
        WITH summarized AS ({lines_sql}),
        spending AS (SELECT customer_id, category, sum(line_total) AS revenue FROM summarized GROUP BY ALL),
        favourite AS (
            SELECT customer_id, category AS top_category FROM spending
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY revenue DESC, category) = 1)
        SELECT customer_id, customer_name, city,
               count(DISTINCT order_id) AS total_orders,
               sum(line_total)::DECIMAL(31, 2) AS total_revenue,
               sum(line_total)::DOUBLE / count(DISTINCT order_id) AS avg_order_value,
               top_category
        FROM summarized JOIN favourite USING (customer_id)
        GROUP BY customer_id, customer_name, city, top_category
    """


CUSTOMER_LINES = kept_lines()
PRICED_LINES = kept_lines(known_customer=False)

UNPRICED_LINES = """
    SELECT *, date_trunc('month', order_date)::DATE AS order_month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE quantity <= 100 AND status <> 'cancelled'
"""

CUSTOMER_ANALYTICS = build_summary_sql(CUSTOMER_LINES)
