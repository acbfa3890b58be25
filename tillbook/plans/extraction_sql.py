"""DuckDB reference queries for testing control totals and column profiles."""

from tillbook.schemas import TABLES, Table


def control_totals_sql(table: Table, source: str) -> str:
    null_count_expr = " + ".join(f"count(*) - count({name})" for name in table.columns)
    text_length_expr = " + ".join(
        f"coalesce(sum(length({name})), 0)"
        for name, dtype in table.types.items()
        if dtype == "string"
    )
    return f"""
        SELECT '{table.name}' AS table_name, count(*) AS row_count, min({table.key}) AS min_id,
               max({table.key}) AS max_id, sum({table.key})::DECIMAL(38, 0) AS id_sum,
               {null_count_expr} AS null_values, ({text_length_expr or 0})::BIGINT AS text_length
        FROM {source}
    """


def _column_profile_sql(table: str, column: str) -> str:
    mode_query = f"""(SELECT {column} AS v, count(*) AS n FROM {table} WHERE {column} IS NOT NULL
               GROUP BY v ORDER BY n DESC, v LIMIT 1)"""
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value,
               (SELECT v::VARCHAR FROM {mode_query}) AS top_value, coalesce((SELECT n FROM {mode_query}), 0) AS top_count
        FROM {table}
    """


EXTRACT_TABLES = " UNION ALL ".join(
    control_totals_sql(table, table.shop_name) for table in TABLES.values()
)

COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table.shop_name, column)
    for table in TABLES.values()
    for column in table.columns
)
