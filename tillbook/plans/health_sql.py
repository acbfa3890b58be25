"""The health reports in plain DuckDB SQL, for tests to compare against."""

from tillbook.schemas import TABLES


def _count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def _count_orphans(key: str, parent: str) -> str:
    return _count_where(
        f"{key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"
    )


_VIOLATIONS = [
    *(
        (table.shop_name, column, "not_null", _count_where(f"{column} IS NULL"))
        for table in TABLES.values()
        for column in table.columns
        if column != "city"
    ),
    *(
        (
            table.shop_name,
            table.key,
            "unique",
            f"count({table.key}) - count(DISTINCT {table.key})",
        )
        for table in TABLES.values()
    ),
    ("shop_customers", "email", "unique", "count(email) - count(DISTINCT email)"),
    (
        "shop_customers",
        "customer_name",
        "max_length",
        _count_where("length(customer_name) > 100"),
    ),
    ("shop_customers", "email", "max_length", _count_where("length(email) > 150")),
    ("shop_customers", "city", "max_length", _count_where("length(city) > 50")),
    (
        "shop_products",
        "product_name",
        "max_length",
        _count_where("length(product_name) > 150"),
    ),
    ("shop_products", "category", "max_length", _count_where("length(category) > 50")),
    ("shop_products", "unit_price", "positive", _count_where("unit_price <= 0")),
    ("shop_orders", "status", "max_length", _count_where("length(status) > 20")),
    (
        "shop_orders",
        "status",
        "allowed_values",
        _count_where(
            "status NOT IN ('completed', 'shipped', 'processing', 'cancelled')"
        ),
    ),
    (
        "shop_orders",
        "customer_id",
        "foreign_key",
        _count_orphans("customer_id", "shop_customers"),
    ),
    ("shop_order_items", "quantity", "positive", _count_where("quantity <= 0")),
    (
        "shop_order_items",
        "order_id",
        "foreign_key",
        _count_orphans("order_id", "shop_orders"),
    ),
    (
        "shop_order_items",
        "product_id",
        "foreign_key",
        _count_orphans("product_id", "shop_products"),
    ),
]

CHECK_SHOP_CONSTRAINTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name, {count} AS violations
    FROM {table}
    """ for table, column, rule, count in _VIOLATIONS)

CHANGE_LOG_DELAYS = " UNION ALL ".join(f"""
    SELECT '{table.log_name}' AS log_name, (received_at AT TIME ZONE 'UTC')::DATE AS received_on,
           count(DISTINCT change_id) AS changes, count(*) - count(DISTINCT change_id) AS repeated_deliveries,
           count(DISTINCT change_id) FILTER (hours > 24) AS over_a_day_late,
           count(DISTINCT change_id) FILTER (hours < 0) AS dated_after_receipt, max(hours) AS longest_delay_hours
    FROM (SELECT *, (epoch_us(received_at) - epoch_us(changed_at)) / 3600e6 AS hours FROM {table.log_name})
    GROUP BY received_on
    """ for table in TABLES.values())
