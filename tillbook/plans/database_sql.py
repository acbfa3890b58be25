"""DuckDB reference queries for testing the database jobs."""

from tillbook.plans.extraction_sql import control_totals_sql
from tillbook.plans.refresh_sql import changed
from tillbook.plans.summary_sql import CUSTOMER_ANALYTICS
from tillbook.schemas import TABLES

ETL_DATABASE_TO_DATABASE = CUSTOMER_ANALYTICS

SCAN_JDBC = "SELECT * FROM shop_customers"

_COMMITS = " UNION ALL ".join(
    f"SELECT changed_at FROM {table.log_name}" for table in TABLES.values()
)
_TOTALS = " UNION ALL ".join(
    control_totals_sql(table, f"({changed(table)})") for table in TABLES.values()
)

EXTRACT_LIVE_DATABASE = (
    f"SELECT *, (SELECT max(changed_at) FROM ({_COMMITS})) AS as_of FROM ({_TOTALS})"
)
