"""DuckDB reference queries for testing the publishing failure drills."""

from tillbook.plans.etl_sql import sink_totals_sql
from tillbook.plans.summary_sql import (
    CUSTOMER_ANALYTICS,
    CUSTOMER_LINES,
    build_summary_sql,
)
from tillbook.plans.validation_sql import UNVALIDATED_SUMMARY, validation_report_sql


def _publish_attempt_sql(run_no: int, run_name: str, summary_query: str) -> str:
    return f"""
        SELECT {run_no} AS run_no, '{run_name}' AS run_name, NOT bool_and(passed) AS raised,
               coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (NOT passed), '') AS failed_checks,
               (SELECT count(*) FROM ({summary_query})) AS offered_rows
        FROM ({validation_report_sql(summary_query)})
    """


VALIDATION_GATE = f"""
    SELECT run_name, raised, failed_checks,
           coalesce(arg_max(offered_rows, run_no) FILTER (NOT raised) OVER (ORDER BY run_no), 0) AS table_rows,
           table_rows AS csv_rows
    FROM ({_publish_attempt_sql(1, "shop", CUSTOMER_ANALYTICS)} UNION ALL {_publish_attempt_sql(2, "staged", UNVALIDATED_SUMMARY)})
"""

_EARLIER_SUMMARY = build_summary_sql(
    f"{CUSTOMER_LINES} AND order_date < DATE '2024-07-01'"
)
_PUBLISHED = [
    (1, "table", _EARLIER_SUMMARY),
    (1, "csv", _EARLIER_SUMMARY),
    (2, "table", CUSTOMER_ANALYTICS),
    (2, "csv", _EARLIER_SUMMARY),
    (3, "table", CUSTOMER_ANALYTICS),
    (3, "csv", CUSTOMER_ANALYTICS),
]

ETL_RESTART = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, * FROM ({sink_totals_sql(sink, summary_query)})"
    for run_no, sink, summary_query in _PUBLISHED
)
