"""DuckDB reference queries for the constraint checks and type conversions, used to verify results in tests."""


def parse_price(column: str) -> str:
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"if(regexp_full_match({column}, ' *{number_pattern} *'), try_cast(trim({column}, ' ') AS DECIMAL(10, 2)), NULL)"


def parse_integer(column: str) -> str:
    return f"if(regexp_full_match({column}, ' *[+-]?[0-9]+ *'), try_cast(trim({column}, ' ') AS INTEGER), NULL)"


def day(column: str) -> str:
    is_valid_format = f"regexp_full_match({column}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') AND trim({column}) NOT LIKE '0000%'"
    return f"if({is_valid_format}, try_cast(trim({column}, ' ') AS DATE), NULL)"


_REQUIRED = {
    "staged_customers": ["customer_name", "email", "registration_date"],
    "staged_products": ["product_name", "category", "unit_price"],
    "staged_orders": ["customer_id", "order_date", "status"],
    "staged_order_items": ["order_id", "product_id", "quantity"],
}
_KEYS = {
    "staged_customers": "customer_id",
    "staged_products": "product_id",
    "staged_orders": "order_id",
    "staged_order_items": "item_id",
}
_LIMITS = [
    ("staged_customers", "customer_name", 100),
    ("staged_customers", "email", 150),
    ("staged_customers", "city", 50),
    ("staged_products", "product_name", 150),
    ("staged_products", "category", 50),
    ("staged_orders", "status", 20),
]
_FOREIGN_KEYS = [
    ("staged_orders", "customer_id", "staged_customers"),
    ("staged_order_items", "order_id", "staged_orders"),
    ("staged_order_items", "product_id", "staged_products"),
]

CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, row_id, '{column}' AS column_name FROM {table} WHERE {column} IS NULL"
    for table, columns in _REQUIRED.items()
    for column in columns
)

CHECK_PRIMARY_KEY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count, min(row_id) AS first_row_id,
           count(DISTINCT row(*COLUMNS(* EXCLUDE (row_id, batch_id)))) AS versions
    FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1
    """ for table, key in _KEYS.items())

CHECK_MAX_LENGTH = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, row_id, '{column}' AS column_name,
           length({column})::INTEGER AS actual_length, {max_length} AS max_length
    FROM {table} WHERE length({column}) > {max_length}
    """ for table, column, max_length in _LIMITS)

CHECK_UNIQUE = """
    SELECT email, count(*) AS row_count, count(DISTINCT customer_id) AS customer_ids,
           min(row_id) AS first_row_id, max(row_id) AS last_row_id
    FROM staged_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY = " UNION ALL ".join(f"""
    SELECT '{child}' AS table_name, row_id, '{column}' AS column_name, {column} AS missing_id
    FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL
    """ for child, column, parent in _FOREIGN_KEYS)

CHECK_POSITIVE_PRICE = f"""
    SELECT 'positive_price' AS rule_name, row_id, unit_price AS raw_text
    FROM staged_products WHERE {parse_price("unit_price")} <= 0
"""

CHECK_POSITIVE_QUANTITY = f"""
    SELECT 'positive_quantity' AS rule_name, row_id, quantity AS raw_text
    FROM staged_order_items WHERE {parse_integer("quantity")} <= 0
"""

CHECK_STATUS_DOMAIN = """
    SELECT 'status_domain' AS rule_name, row_id, status AS raw_text
    FROM staged_orders WHERE status NOT IN ('completed', 'shipped', 'processing', 'cancelled')
"""

CHECK_VALUE_RULES = f"{CHECK_POSITIVE_PRICE} UNION ALL {CHECK_POSITIVE_QUANTITY} UNION ALL {CHECK_STATUS_DOMAIN}"

CONFORM_NUMERIC = f"""
    SELECT *, raw_text IS NOT NULL AND unit_price IS NULL AND quantity IS NULL AS rejected FROM (
        SELECT 'unit_price' AS column_name, row_id, p.unit_price AS raw_text,
               {parse_price("p.unit_price")} AS unit_price, NULL::INTEGER AS quantity
        FROM staged_products p
        UNION ALL
        SELECT 'quantity', row_id, quantity, NULL, {parse_integer("quantity")} FROM staged_order_items)
"""

CONFORM_DATE = f"""
    SELECT *, {day("raw_text")} AS date_value, raw_text IS NOT NULL AND date_value IS NULL AS rejected FROM (
        SELECT 'registration_date' AS column_name, row_id, registration_date AS raw_text FROM staged_customers
        UNION ALL
        SELECT 'order_date', row_id, order_date FROM staged_orders)
"""
