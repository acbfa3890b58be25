"""DuckDB batch queries that compute the expected final output of each streaming job, for use in tests."""

from tillbook.plans.checks_sql import parse_integer
from tillbook.plans.refresh_sql import changed
from tillbook.plans.summary_sql import CUSTOMER_ANALYTICS
from tillbook.schemas import CUSTOMERS

_MICROSECONDS_PER_HOUR = 3_600_000_000

STREAM_CUSTOMER_ANALYTICS = CUSTOMER_ANALYTICS

STREAM_SCREEN_ORDER_ITEMS = f"""
    WITH inspected AS (
        SELECT row_id, item_id, order_id, product_id, {parse_integer("i.quantity")} AS quantity,
               CASE WHEN order_id IS NULL OR product_id IS NULL OR i.quantity IS NULL THEN 'missing'
                    WHEN coalesce({parse_integer("i.quantity")}, 0) <= 0 THEN 'bad_quantity'
                    WHEN NOT EXISTS (FROM staged_orders o WHERE o.order_id = i.order_id) THEN 'unknown_order'
                    WHEN NOT EXISTS (FROM staged_products p WHERE p.product_id = i.product_id) THEN 'unknown_product'
                    END AS reason
        FROM staged_order_items i)
    SELECT * EXCLUDE (reason),
           CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN quantity > 100 THEN 'suspicious' ELSE 'clean' END AS route,
           reason
    FROM inspected
"""

STREAM_UPSERT_CUSTOMERS = (
    f"SELECT * EXCLUDE (last_change_id) FROM ({changed(CUSTOMERS)})"
)

STREAM_HOURLY_STATUS_COUNTS = f"""
    SELECT date_trunc('hour', changed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, status,
           count(*) AS changes, count(*) FILTER (op = 'insert') AS inserts
    FROM (SELECT DISTINCT * FROM order_changes)
    WHERE op <> 'delete' AND epoch_us(received_at) - epoch_us(changed_at) <= {24 * _MICROSECONDS_PER_HOUR}
    GROUP BY ALL
"""

STREAM_JOIN_NEW_ORDERS = f"""
    SELECT DISTINCT l.change_id AS line_change_id, o.change_id AS order_change_id, item_id, order_id, customer_id,
           o.changed_at AS ordered_at, category, (quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(21, 2) AS line_total
    FROM order_item_changes l JOIN order_changes o USING (order_id) JOIN shop_products USING (product_id)
    WHERE l.op = 'insert' AND o.op = 'insert' AND status <> 'cancelled' AND quantity <= 100
        AND abs(epoch_us(l.changed_at) - epoch_us(o.changed_at)) <= {24 * _MICROSECONDS_PER_HOUR}
"""

STREAM_STALLED_ORDERS = """
    SELECT change_id, order_id, customer_id, changed_at + INTERVAL 48 HOUR AS deadline,
           lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS next_change_at
    FROM (SELECT DISTINCT * FROM order_changes)
    QUALIFY status = 'processing' AND op <> 'delete' AND coalesce(next_change_at, max(changed_at) OVER ()) > deadline
"""
