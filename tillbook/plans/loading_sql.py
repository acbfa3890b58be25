"""The outcome of every staged row in plain DuckDB SQL, for tests to compare against."""

from collections.abc import Callable

from tillbook.plans.checks_sql import day, parse_integer, parse_price
from tillbook.plans.summary_sql import kept_lines, build_summary_sql

KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "item_id",
}

_VALIDATION_SQL = {
    "customers": f"""
        customer_name, email, city, {day("s.registration_date")} AS registration_date,
        CASE WHEN customer_name IS NULL OR email IS NULL OR s.registration_date IS NULL THEN 'missing'
             WHEN {day("s.registration_date")} IS NULL THEN 'bad_date'
             WHEN length(customer_name) > 100 OR length(email) > 150 OR length(city) > 50 THEN 'too_long'
             ELSE 'loaded' END AS outcome
    """,
    "products": f"""
        product_name, category, {parse_price("s.unit_price")} AS unit_price,
        CASE WHEN product_name IS NULL OR category IS NULL OR s.unit_price IS NULL THEN 'missing'
             WHEN coalesce({parse_price("s.unit_price")}, 0) <= 0 THEN 'bad_price'
             WHEN length(product_name) > 150 OR length(category) > 50 THEN 'too_long'
             ELSE 'loaded' END AS outcome
    """,
    "orders": f"""
        customer_id, {day("s.order_date")} AS order_date, status,
        CASE WHEN customer_id IS NULL OR s.order_date IS NULL OR status IS NULL THEN 'missing'
             WHEN {day("s.order_date")} IS NULL THEN 'bad_date'
             WHEN status NOT IN ('completed', 'shipped', 'processing', 'cancelled') THEN 'bad_status'
             WHEN customer_id NOT IN (SELECT customer_id FROM $run_customers) THEN 'unknown_customer'
             ELSE 'loaded' END AS outcome
    """,
    "order_items": f"""
        order_id, product_id, {parse_integer("s.quantity")} AS quantity,
        CASE WHEN order_id IS NULL OR product_id IS NULL OR s.quantity IS NULL THEN 'missing'
             WHEN coalesce({parse_integer("s.quantity")}, 0) <= 0 THEN 'bad_quantity'
             WHEN order_id NOT IN (SELECT order_id FROM $run_orders) THEN 'unknown_order'
             WHEN product_id NOT IN (SELECT product_id FROM $run_products) THEN 'unknown_product'
             ELSE 'loaded' END AS outcome
    """,
}


def fill_missing_ids_sql(rows: str, key: str, taken: str = "NULL") -> str:
    """``rows`` with their null keys numbered after their own highest key and the value ``taken``."""
    position = f"count(*) FILTER ({key} IS NULL) OVER (ORDER BY row_id)"
    highest = f"coalesce(greatest(max({key}) OVER (), {taken}), 0)"
    return f"SELECT * REPLACE (coalesce({key}, {highest} + {position}) AS {key}) FROM ({rows})"


def _reject_duplicates_sql(rows: str, column: str, outcome: str) -> str:
    place = f"row_number() OVER (PARTITION BY outcome, {column} ORDER BY row_id NULLS FIRST)"
    repeat = f"outcome = 'loaded' AND row_id IS NOT NULL AND {place} > 1"
    return f"SELECT * REPLACE (if({repeat}, '{outcome}', outcome) AS outcome) FROM ({rows})"


def build_load_ctes(
    run: str, offered: Callable[[str], str], stored: str | None = None
) -> str:
    """Named queries for one load: ``<run>_judged_<table>`` with the outcomes, and ``<run>_<table>`` as it is then.

    ``offered`` gives the rows for a table's name. They are added to the tables whose names start with ``stored``.
    """
    steps = []
    for name, key in KEYS.items():
        rows = f"SELECT row_id, {key}, {_VALIDATION_SQL[name].replace('$run', run)} FROM ({offered(name)}) s"
        if stored:
            rows += f" UNION ALL SELECT NULL, *, 'loaded' FROM {stored}_{name}"
        rows = _reject_duplicates_sql(rows, key, "duplicate_id")
        if name == "customers":
            rows = _reject_duplicates_sql(rows, "email", "duplicate_email")
        steps += [
            f"{run}_all_{name} AS ({rows})",
            f"{run}_judged_{name} AS (FROM {run}_all_{name} WHERE row_id IS NOT NULL)",
            f"{run}_{name} AS (SELECT * EXCLUDE (row_id, outcome) FROM {run}_all_{name} WHERE outcome = 'loaded')",
        ]
    return ", ".join(steps)


FIRST_LOAD = build_load_ctes(
    "loaded", lambda name: fill_missing_ids_sql(f"FROM staged_{name}", KEYS[name])
)

LOAD_CUSTOMERS = f"WITH {FIRST_LOAD} FROM loaded_judged_customers"
LOAD_PRODUCTS = f"WITH {FIRST_LOAD} FROM loaded_judged_products"
LOAD_ORDERS = f"WITH {FIRST_LOAD} FROM loaded_judged_orders"
LOAD_ORDER_ITEMS = f"WITH {FIRST_LOAD} FROM loaded_judged_order_items"

LOAD_ALL_TABLES = f"WITH {FIRST_LOAD} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, outcome, count(*) AS row_count, min({key}) AS min_id, max({key}) AS max_id
    FROM loaded_judged_{name} GROUP BY outcome
    """ for name, key in KEYS.items())

LOAD_THEN_SUMMARIZE = (
    f"WITH {FIRST_LOAD} SELECT * FROM ({build_summary_sql(kept_lines('loaded'))})"
)
