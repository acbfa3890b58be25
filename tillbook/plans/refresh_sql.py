"""DuckDB reference queries for testing incremental refreshes against a full rebuild with the change logs applied."""

from tillbook.plans.summary_sql import kept_lines, build_summary_sql
from tillbook.schemas import ORDERS, ORDER_ITEMS, TABLES, Table


def changed(table: Table) -> str:
    """Return SQL that applies the table's change log, with each key's latest change as ``last_change_id``."""
    return f"""
        SELECT *, NULL::BIGINT AS last_change_id FROM {table.shop_name} ANTI JOIN {table.log_name} USING ({table.key})
        UNION ALL
        SELECT {", ".join(table.columns)}, change_id FROM {table.log_name}
        QUALIFY row_number() OVER (PARTITION BY {table.key} ORDER BY changed_at DESC, change_id DESC) = 1
            AND op <> 'delete'
    """


def _build_updated_table_ctes(*tables: Table) -> str:
    return ", ".join(
        f"new_{table.name} AS (SELECT * EXCLUDE (last_change_id) FROM ({changed(table)}))"
        for table in tables
    )


def _monthly_revenue_sql(prefix: str) -> str:
    return f"""
        SELECT order_month, category, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
               sum(line_total)::DECIMAL(31, 2) AS revenue
        FROM ({kept_lines(prefix, known_customer=False)}) GROUP BY ALL
    """


MERGE_ORDER_CHANGES = changed(ORDERS)

REFRESH_CUSTOMER_ANALYTICS = f"WITH {_build_updated_table_ctes(*TABLES.values())} SELECT * FROM ({build_summary_sql(kept_lines('new'))})"

RESTATE_CHANGED_MONTHS = f"""
    WITH {_build_updated_table_ctes(ORDERS, ORDER_ITEMS)}, new_products AS (SELECT * FROM shop_products),
    earlier AS ({_monthly_revenue_sql("shop")}), later AS ({_monthly_revenue_sql("new")}),
    differing AS ((FROM earlier EXCEPT FROM later) UNION (FROM later EXCEPT FROM earlier))
    SELECT *, order_month IN (SELECT order_month FROM differing) AS restated FROM later
"""
