"""Reference DuckDB SQL for the data quality checks on the unvalidated summary, used in tests."""

from tillbook.plans.checks_sql import parse_integer, parse_price

_VIOLATIONS = {
    "no_null_customer_id": "count(*) - count(customer_id)",
    "no_null_customer_name": "count(*) - count(customer_name)",
    "positive_total_revenue": "count(*) - count(*) FILTER (total_revenue > 0)",
    "unique_customer_id": "count(customer_id) - count(DISTINCT customer_id)",
    "positive_total_orders": "count(*) - count(*) FILTER (total_orders > 0)",
}


def validation_report_sql(summary_sql: str, *check_names: str) -> str:
    """Build a query that runs the named checks (all five by default) on the result of ``summary_sql``."""
    checks_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, {_VIOLATIONS[name]} AS violations FROM checked"
        for name in check_names or _VIOLATIONS
    )
    return f"WITH checked AS ({summary_sql}) SELECT *, violations = 0 AS passed FROM ({checks_sql})"


UNVALIDATED_SUMMARY = f"""
    SELECT customer_id, customer_name, coalesce(total_orders, 0) AS total_orders, total_revenue
    FROM staged_customers LEFT JOIN (
        SELECT customer_id, count(DISTINCT order_id) AS total_orders,
               sum({parse_integer("quantity")}::DECIMAL(19, 0) * {parse_price("unit_price")}) AS total_revenue
        FROM staged_order_items JOIN staged_orders USING (order_id) JOIN staged_products USING (product_id)
        WHERE status <> 'cancelled' AND {parse_integer("quantity")} <= 100
        GROUP BY customer_id) USING (customer_id)
"""

VALIDATION_REPORT = validation_report_sql(UNVALIDATED_SUMMARY)
NO_NULL_CUSTOMER_ID = validation_report_sql(UNVALIDATED_SUMMARY, "no_null_customer_id")
NO_NULL_CUSTOMER_NAME = validation_report_sql(
    UNVALIDATED_SUMMARY, "no_null_customer_name"
)
POSITIVE_TOTAL_REVENUE = validation_report_sql(
    UNVALIDATED_SUMMARY, "positive_total_revenue"
)
UNIQUE_CUSTOMER_ID = validation_report_sql(UNVALIDATED_SUMMARY, "unique_customer_id")
POSITIVE_TOTAL_ORDERS = validation_report_sql(
    UNVALIDATED_SUMMARY, "positive_total_orders"
)
