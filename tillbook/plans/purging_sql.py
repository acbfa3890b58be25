"""What a purge leaves, in plain DuckDB SQL, for tests to compare against. Its summary is built afresh."""

from tillbook.plans.summary_sql import CUSTOMER_ANALYTICS, kept_lines, build_summary_sql
from tillbook.schemas import TABLES

_STORES = {
    **{name: (name, table.key) for name, table in TABLES.items()},
    "summary_table": ("summary", "customer_id"),
    "summary_csv": ("summary", "customer_id"),
}

PURGE_DORMANT_CUSTOMERS = f"""
    WITH dormant AS (
        SELECT customer_id FROM shop_customers WHERE registration_date < '2024-01-01'
        EXCEPT SELECT customer_id FROM shop_orders WHERE order_date >= '2024-01-01'),
    left_customers AS (FROM shop_customers ANTI JOIN dormant USING (customer_id)),
    left_products AS (FROM shop_products),
    left_orders AS (FROM shop_orders ANTI JOIN dormant USING (customer_id)),
    left_order_items AS (
        FROM shop_order_items ANTI JOIN (FROM shop_orders SEMI JOIN dormant USING (customer_id)) USING (order_id)),
    shop_summary AS ({CUSTOMER_ANALYTICS}),
    left_summary AS ({build_summary_sql(kept_lines("left"))})
""" + " UNION ALL ".join(
    f"""
    SELECT '{store}' AS store_name, (SELECT count(*) FROM shop_{name}) - count(*) AS rows_removed,
           count(*) AS rows_left, sum({key})::DECIMAL(38, 0) AS id_sum
    FROM left_{name}
    """ for store, (name, key) in _STORES.items()
)
