import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.shops import MINI_SHOP, create_df, write_shop_tables
from tillbook.functions.conversions import parse_date, parse_integer, parse_price
from tillbook.operators.constraints import find_key_violations, find_orphans
from tillbook.plans import (
    deliveries,
    health,
    health_sql,
    inserts,
    inserts_sql,
    loading,
    loading_sql,
)
from tillbook.schemas import TABLES


def apply_parser(spark, parser, texts) -> list:
    return [
        row[0]
        for row in create_df(spark, zip(texts), "text string")
        .select(parser(F.col("text")))
        .collect()
    ]


# The malformed values in these test cases are synthetic.
PRICE_CASES = {
    "1.005": Decimal("1.01"),
    "-0.005": Decimal("-0.01"),
    " .5 ": Decimal("0.50"),
    "5.": Decimal("5.00"),
    "99999999.994": Decimal("99999999.99"),
    "0" * 60 + "7": Decimal("7.00"),
    "0.004" + "9" * 60: Decimal("0.00"),
    "1" + "0" * 60 + "e-59": Decimal("10.00"),
    "0." + "0" * 60 + "1e62": Decimal("10.00"),
    "0e999": Decimal("0.00"),
    "1e-999999999": Decimal("0.00"),
    "1e-" + "9" * 400: Decimal("0.00"),
    **dict.fromkeys(
        [
            "99999999.995",
            "1e8",
            "1e2147483647",
            "1e" + "9" * 400,
            ".",
            "e1",
            "1 0",
            "NaN",
            "5\n",
            "",
            None,
        ]
    ),
}
INTEGER_CASES = {
    "007": 7,
    " +2 ": 2,
    "-0": 0,
    "0" * 40 + "1": 1,
    "-2147483648": -(2**31),
    **dict.fromkeys(["2147483648", "2.0", "1e1", "+", "٣", "\t3", "3\n", "", None]),
}
DATE_CASES = {
    " 2024-02-29 ": date(2024, 2, 29),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
    **dict.fromkeys(
        [
            "1900-02-29",
            "0000-01-01",
            "2024",
            "2024-3-7",
            "2024-03-07 10:15",
            "+2024-03-07",
            "",
            None,
        ]
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parser", "cases"),
    [
        (parse_price, PRICE_CASES),
        (parse_integer, INTEGER_CASES),
        (parse_date, DATE_CASES),
    ],
)
def test_conversions(spark, configure, ansi, parser, cases):
    configure({"spark.sql.ansi.enabled": ansi})
    assert dict(zip(cases, apply_parser(spark, parser, cases))) == cases


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0159.e+- ", max_size=7), min_size=100, max_size=100))
def test_parse_price_matches_exact_decimal_arithmetic(spark, texts):
    def parse_with_decimal(text):
        is_numeric = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text)
        if is_numeric and abs(Decimal(text)) < Decimal("99999999.995"):
            return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return None

    assert apply_parser(spark, parse_price, texts) == list(
        map(parse_with_decimal, texts)
    )


def test_id_and_email_deduplication_ignores_rows_rejected_by_earlier_rules(
    spark, warehouse, tmp_path
):
    staged_rows = [
        (1, 1, 7, "Ada", "a@example.com", None, "2024-02-30"),
        (2, 1, 7, "Ada", "a@example.com", None, "2024-02-29"),
        (3, 1, 7, "Bo", "b@example.com", None, "2024-02-29"),
        (4, 1, None, "Bo", "b@example.com", None, "2024-02-29"),
        (5, 1, None, "Cy", "a@example.com", None, " 2024-02-29"),
    ]
    loading.load_customers(
        spark, write_shop_tables(tmp_path, staged_customers=staged_rows), warehouse
    )
    assert collect_sorted_rows(
        warehouse.read("customers").select("customer_id", "customer_name")
    ) == [(7, "Ada"), (8, "Bo")]
    rejects_df = warehouse.read("customers_rejects")
    assert collect_sorted_rows(
        rejects_df.select("row_id", "customer_id", "registration_date", "outcome")
    ) == [
        (1, 7, "2024-02-30", "bad_date"),
        (3, 7, "2024-02-29", "duplicate_id"),
        (5, 9, " 2024-02-29", "duplicate_email"),
    ]


def test_loading_twice_preserves_schemas_and_key_constraints(
    spark, awkward_dir, warehouse
):
    loading.load_all_tables(spark, awkward_dir, warehouse)
    assert_matches_sql(
        loading.load_all_tables(spark, awkward_dir, warehouse),
        loading_sql.LOAD_ALL_TABLES,
        awkward_dir,
    )
    for name, table in TABLES.items():
        df = warehouse.read(name)
        assert dict(df.dtypes) == table.types and not df.isEmpty()
        assert find_key_violations(df, table.key, [], row_id=table.key).isEmpty()
        assert all(
            find_orphans(df, warehouse.read(key.parent.name), key.name).isEmpty()
            for key in table.foreign_keys
        )


@pytest.mark.parametrize("appends", [1, 4])
def test_bulk_append_result_is_independent_of_append_count(spark, awkward_dir, appends):
    assert_matches_sql(
        inserts.bulk_append(spark, awkward_dir, appends=appends),
        inserts_sql.BULK_APPEND,
        awkward_dir,
    )


def test_incremental_append_matches_single_run_and_is_idempotent(
    spark, warehouse, tmp_path
):
    rope_row = (1, 1, None, "Rope", "Camping", "3")
    tent_row = (2, 2, 1, "Tent", "Camping", "80")

    def append(name, rows, target_warehouse):
        data_dir = write_shop_tables(tmp_path / name, **MINI_SHOP, staged_products=rows)
        return collect_sorted_rows(
            inserts.bulk_append(spark, data_dir, target_warehouse).select(
                "product_id", "product_name"
            )
        )[3:]

    assert append("first", [rope_row], warehouse) == [(4, "Wrench"), (5, "Rope")]
    expected = [(4, "Wrench"), (5, "Rope"), (6, "Tent")]
    assert (
        append("second", [tent_row], warehouse)
        == append("again", [tent_row], warehouse)
        == expected
    )
    assert append("at_once", [rope_row, tent_row], None) == expected


def test_incremental_load_rejects_existing_keys_continues_id_sequence_and_retries_orphans(
    spark, warehouse, tmp_path
):
    day = "2025-01-01"
    data_dir = write_shop_tables(
        tmp_path,
        **MINI_SHOP,
        staged_customers=[
            (1, 1, 1, "Flo", "flo@example.com", None, day),
            (2, 1, 20, "Gus", "ada@example.com", None, day),
            (3, 1, None, "Hal", "hal@example.com", None, day),
            (4, 2, None, "Hal", "hal@example.com", None, day),
        ],
        staged_orders=[(1, 2, 50, 21, day, "shipped")],
        staged_order_items=[(1, 1, None, 50, 1, "2"), (2, 1, None, 51, 1, " 3")],
    )
    report_df = deliveries.load_into_filled_tables(spark, data_dir, warehouse).filter(
        "run_no > 0"
    )
    assert collect_sorted_rows(
        report_df.select("table_name", "row_id", "id", "run_no", "outcome")
    ) == [
        ("customers", 1, 1, 1, "duplicate_id"),
        ("customers", 2, 20, 1, "duplicate_email"),
        ("customers", 3, 21, 1, "loaded"),
        ("customers", 4, 22, 2, "duplicate_email"),
        ("order_items", 1, 13, 2, "loaded"),
        ("order_items", 2, 14, 2, "unknown_order"),
        ("orders", 1, 50, 2, "loaded"),
    ]
    assert collect_sorted_rows(warehouse.read("order_items")) == [
        *MINI_SHOP["shop_order_items"],
        (13, 50, 1, 2),
    ]
    assert collect_sorted_rows(warehouse.read("order_items_rejects")) == [
        (2, 1, 14, 51, 1, " 3", "unknown_order")
    ]


def test_correcting_a_customer_reloads_its_orphaned_order_and_line(
    spark, warehouse, tmp_path
):
    data_dir = write_shop_tables(
        tmp_path,
        staged_customers=[
            (1, 1, 7, "Ada", "a@example.com", None, "2024-02-30"),
            (2, 1, 8, None, "b@example.com", None, "2024-01-01"),
            (3, 1, 9, "Cy", "c@example.com", None, "2024-01-01"),
        ],
        staged_products=[(1, 1, 1, "Peg", "Camping", "0.10")],
        staged_orders=[(1, 1, 1, 7, "2024-03-01", "shipped")],
        staged_order_items=[(1, 1, 1, 1, 1, "4")],
        customer_corrections=[
            (1, 1, 70, "Ada", "a@example.com", None, "2024-02-31"),
            (2, 1, None, "Ada", "a@example.com", None, "2024-02-29"),
            (3, 2, 8, "Bo", "c@example.com", None, "2024-01-01"),
            (4, 3, 9, "Not Cy", "c@example.com", None, "2024-01-01"),
        ],
    )
    report_df = deliveries.reload_corrected_rejects(spark, data_dir, warehouse)
    assert collect_sorted_rows(
        report_df.select(
            "table_name", "id", "first_outcome", "corrected", "outcome", "customer_name"
        )
    ) == [
        ("customers", 7, "bad_date", True, "loaded", "Ada"),
        ("customers", 8, "missing", True, "duplicate_email", None),
        ("customers", 9, "loaded", False, "loaded", "Cy"),
        ("order_items", 1, "unknown_order", False, "loaded", None),
        ("orders", 1, "unknown_customer", False, "loaded", None),
        ("products", 1, "loaded", False, "loaded", None),
    ]
    assert collect_sorted_rows(
        warehouse.read("customers_rejects").select("row_id", "customer_name")
    ) == [(2, "Bo")]
    assert (
        warehouse.read("orders_rejects").isEmpty()
        and warehouse.read("order_items_rejects").isEmpty()
    )


def test_rejected_batch_writes_no_rows_but_reserves_its_ids(spark, warehouse, tmp_path):
    items = [
        (1, 1, 5, 1, 1, "1"),
        (2, 1, None, 1, 1, "2"),
        (3, 2, 3, 1, 1, "1"),
        (4, 2, 8, 1, 1, "0"),
        (5, 3, 3, 1, 1, "1"),
    ]
    parent_tables = {
        "staged_orders": [(1, 1, 1, None, None, None)],
        "staged_products": [(1, 1, 1, None, None, None)],
    }
    data_dir = write_shop_tables(tmp_path, staged_order_items=items, **parent_tables)
    report_df = inserts.load_batches_atomically(spark, data_dir, warehouse)
    assert collect_sorted_rows(report_df) == [
        (1, 2, 0, None, True, 2),
        (2, 2, 1, 4, False, 0),
        (3, 1, 1, 5, False, 0),
    ]
    assert collect_sorted_rows(warehouse.read("order_items")) == [
        (5, 1, 1, 1, 1),
        (9, 1, 1, 2, 1),
    ]
    with pytest.raises(ValueError, match="must start empty"):
        inserts.load_batches_atomically(spark, data_dir, warehouse)


def test_counts_violations_of_every_constraint_type_on_typed_tables(spark, tmp_path):
    day = date(2024, 1, 1)
    data_dir = write_shop_tables(
        tmp_path,
        shop_customers=[
            (1, None, "a@example.com", "x" * 51, day),
            (1, "Bo", "a@example.com", None, day),
        ],
        shop_products=[
            (None, "Peg", "Camping", Decimal("0.00")),
            (1, "Peg", "Camping", Decimal("0.01")),
        ],
        shop_orders=[(1, 9, day, "Shipped"), (2, None, day, "shipped")],
        shop_order_items=[(1, 1, 9, -1), (2, 1, 9, 1)],
    )
    report_df = health.check_shop_constraints(spark, data_dir)
    assert_matches_sql(report_df, health_sql.CHECK_SHOP_CONSTRAINTS, data_dir)
    assert dict(report_df.groupBy("rule_name").sum("violations").collect()) == {
        "not_null": 3,
        "unique": 2,
        "max_length": 1,
        "positive": 2,
        "allowed_values": 1,
        "foreign_key": 3,
    }
