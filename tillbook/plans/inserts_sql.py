"""Serial ids, appends and all-or-nothing batches in plain DuckDB SQL, for tests to compare against."""

from tillbook.plans.checks_sql import parse_integer, parse_price

CREATE_TYPED_TABLE = "SELECT * FROM shop_products"

ASSIGN_SERIAL_IDS = """
    SELECT row_id, batch_id,
           row_number() OVER (ORDER BY batch_id, row_id)
               + (SELECT coalesce(max(item_id), 0) FROM shop_order_items) AS new_item_id
    FROM staged_order_items
"""

BULK_APPEND = f"""
    SELECT *, NULL::BIGINT AS row_id FROM shop_products
    UNION ALL
    SELECT row_number() OVER (ORDER BY batch_id, row_id) + (SELECT coalesce(max(product_id), 0) FROM shop_products),
           product_name, category, {parse_price("unit_price")}, row_id
    FROM staged_products
    WHERE length(product_name) <= 150 AND length(category) <= 50 AND {parse_price("unit_price")} > 0
"""

LOAD_BATCHES_ATOMICALLY = f"""
    WITH judged AS (
        SELECT batch_id, row_id,
               NOT EXISTS (FROM staged_orders o WHERE o.order_id = i.order_id)
               OR NOT EXISTS (FROM staged_products p WHERE p.product_id = i.product_id)
               OR coalesce({parse_integer("quantity")}, 0) <= 0
               OR (item_id IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY item_id)) AS bad
        FROM staged_order_items i)
    SELECT batch_id, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows,
           min(row_id) FILTER (bad) AS first_bad_row_id, NOT bool_or(bad) AS "committed",
           if(bool_or(bad), 0, count(*)) AS rows_written
    FROM judged GROUP BY batch_id
"""
