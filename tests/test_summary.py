from datetime import date
from decimal import Decimal

import pytest

from tests.comparison import collect_sorted_rows
from tests.shops import MINI_SUMMARY, create_df
from tillbook import Rules, ValidationError, transform, validate
from tillbook.plans.validation import CHECKS
from tillbook.schemas import SUMMARY_COLUMNS, SUMMARY_SCHEMA, TABLES

DAY = date(2024, 2, 1)


def append_rows(spark, tables, **rows_by_table):
    return {
        **tables,
        **{
            name: tables[name].union(create_df(spark, rows, TABLES[name].schema))
            for name, rows in rows_by_table.items()
        },
    }


def test_summary_matches_hand_calculated_values(mini):
    assert collect_sorted_rows(transform(mini)) == MINI_SUMMARY


def test_excludes_cancelled_orders(spark, mini):
    tables = append_rows(
        spark, mini, orders=[(50, 1, DAY, "cancelled")], order_items=[(50, 50, 2, 9)]
    )
    assert collect_sorted_rows(transform(tables)) == MINI_SUMMARY


def test_excludes_quantities_above_limit(spark, mini):
    tables = append_rows(
        spark, mini, order_items=[(50, 1, 2, 101), (51, 8, 2, 2**31 - 1)]
    )
    assert collect_sorted_rows(transform(tables)) == MINI_SUMMARY


def test_excludes_orphaned_rows_and_nulls(spark, mini):
    orders = [
        (50, 99, DAY, "completed"),
        (51, 1, DAY, None),
        (52, None, DAY, "completed"),
    ]
    items = [
        (50, 50, 1, 1),
        (51, 51, 1, 1),
        (52, 52, 1, 1),
        (53, 99, 1, 1),
        (54, 8, 99, 1),
        (55, 8, 1, None),
    ]
    assert (
        collect_sorted_rows(
            transform(append_rows(spark, mini, orders=orders, order_items=items))
        )
        == MINI_SUMMARY
    )


def test_excluded_status_and_quantity_limit_are_configurable(mini):
    summary_df = transform(mini, Rules(excluded_status="completed", quantity_limit=101))
    revenue_by_customer = {
        row.customer_id: row.total_revenue for row in summary_df.collect()
    }
    assert revenue_by_customer == {
        1: Decimal("120.30"),
        2: Decimal("2535.00"),
        3: Decimal("20.00"),
    }


def test_transform_does_not_require_unused_columns(mini):
    unused_columns = [
        "email",
        "registration_date",
        "product_name",
        "order_date",
        "item_id",
    ]
    assert (
        collect_sorted_rows(
            transform({name: df.drop(*unused_columns) for name, df in mini.items()})
        )
        == MINI_SUMMARY
    )


def test_lines_are_scanned_once_with_predicate_pushdown_and_column_pruning(
    mini, capsys
):
    transform(mini).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 4
    assert "LessThanOrEqual(quantity,100)" in plan
    assert "Not(EqualTo(status,cancelled))" in plan
    assert not any(
        unused_column in plan
        for unused_column in ("email", "product_name", "item_id", "order_date")
    )


def create_modified_summary(spark, **overrides):
    first_row = {**dict(zip(SUMMARY_COLUMNS, MINI_SUMMARY[0])), **overrides}
    return create_df(
        spark, [tuple(first_row.values()), *MINI_SUMMARY[1:]], SUMMARY_SCHEMA
    )


@pytest.mark.parametrize("rows", [MINI_SUMMARY, []])
def test_valid_and_empty_summaries_pass_all_checks(spark, rows):
    assert validate(create_df(spark, rows, SUMMARY_SCHEMA)) == dict.fromkeys(
        CHECKS, True
    )


@pytest.mark.parametrize(
    ("column", "value", "check"),
    [
        ("customer_id", None, "no_null_customer_id"),
        ("customer_id", 2, "unique_customer_id"),
        ("customer_name", None, "no_null_customer_name"),
        ("total_revenue", Decimal("0"), "positive_total_revenue"),
        ("total_revenue", Decimal("-0.01"), "positive_total_revenue"),
        ("total_revenue", None, "positive_total_revenue"),
        ("total_orders", 0, "positive_total_orders"),
        ("total_orders", None, "positive_total_orders"),
    ],
)
def test_invalid_value_fails_only_the_corresponding_check(spark, column, value, check):
    with pytest.raises(ValueError, match=check) as exc_info:
        validate(create_modified_summary(spark, **{column: value}))
    assert exc_info.value.violations == {check: 1}


def test_validation_error_lists_all_failed_checks(spark):
    with pytest.raises(
        ValidationError,
        match="no_null_customer_id.*no_null_customer_name.*positive_total_orders",
    ):
        validate(
            create_modified_summary(
                spark, customer_id=None, customer_name=None, total_orders=0
            )
        )
