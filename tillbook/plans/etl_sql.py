"""DuckDB reference queries for testing the published outputs."""

from tillbook.plans.summary_sql import CUSTOMER_ANALYTICS


def sink_totals_sql(sink: str, summary_query: str) -> str:
    return f"""
        SELECT '{sink}' AS sink, count(*) AS customers, coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
               coalesce(sum(total_revenue), 0)::DECIMAL(31, 2) AS total_revenue
        FROM ({summary_query})
    """


SINK_TABLE = CUSTOMER_ANALYTICS

SINK_CSV = f"""
    SELECT * REPLACE (nullif(customer_name, '') AS customer_name, nullif(city, '') AS city,
                      nullif(top_category, '') AS top_category)
    FROM ({CUSTOMER_ANALYTICS})
"""

ETL_END_TO_END = f"SELECT 'table' AS sink, * FROM ({SINK_TABLE}) UNION ALL SELECT 'csv', * FROM ({SINK_CSV})"

SUMMARY_CSV_FILE = (
    f"SELECT row_number() OVER (ORDER BY customer_id) AS record_no, * FROM ({SINK_CSV})"
)

LOAD_OUTPUTS = f"{sink_totals_sql('table', SINK_TABLE)} UNION ALL {sink_totals_sql('csv', SINK_CSV)}"
