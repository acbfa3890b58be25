"""DuckDB reference queries for testing the individual summary steps."""

from tillbook.plans.summary_sql import CUSTOMER_ANALYTICS, PRICED_LINES

FILTER_CANCELLED = "SELECT * FROM shop_orders WHERE status <> 'cancelled'"

FILTER_SUSPICIOUS_QUANTITY = "SELECT * FROM shop_order_items WHERE quantity <= 100"

JOIN_ORDERS_ITEMS = "SELECT * FROM shop_order_items JOIN shop_orders USING (order_id)"

JOIN_PRODUCTS = "SELECT i.*, category, unit_price FROM shop_order_items i JOIN shop_products USING (product_id)"

JOIN_CUSTOMERS = "SELECT o.*, customer_name, city FROM shop_orders o JOIN shop_customers USING (customer_id)"

LINE_TOTAL = """
    SELECT item_id, quantity, unit_price, (quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(21, 2) AS line_total
    FROM shop_order_items JOIN shop_products USING (product_id)
"""

TOTAL_ORDERS = f"SELECT customer_id, count(DISTINCT order_id) AS total_orders FROM ({PRICED_LINES}) GROUP BY ALL"

TOTAL_REVENUE = f"""
    SELECT customer_id, sum(line_total)::DECIMAL(31, 2) AS total_revenue FROM ({PRICED_LINES}) GROUP BY ALL
"""

AVG_ORDER_VALUE = f"""
    SELECT customer_id, sum(line_total)::DOUBLE / count(DISTINCT order_id) AS avg_order_value
    FROM ({PRICED_LINES}) GROUP BY ALL
"""

TOP_CATEGORY = f"""
    SELECT customer_id, category AS top_category FROM ({PRICED_LINES}) GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(line_total) DESC, category) = 1
"""

PROJECT_SUMMARY = CUSTOMER_ANALYTICS
