"""Tests against hand-calculated results. All names and invalid values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparison import collect_sorted_rows
from tests.shops import MINI_SHOP, timestamp_at_hour, write_shop_tables
from tillbook.registry import all_jobs

JOBS = all_jobs()
JANUARY = date(2024, 1, 1)

INVALID_ROWS = {
    "staged_customers": [
        (1, 1, 7, "Ada", "a@example.com", None, "2024-01-01"),
        (2, 1, 7, "Ada", "a@example.com", None, "2024-01-01"),  # duplicate record
        (
            3,
            1,
            7,
            "Ada",
            "a@example.com",
            "",
            "2024-01-01",
        ),  # an empty string is distinct from null
        (4, 1, None, None, "A@example.com", "x" * 51, None),
        (5, 1, 8, "\U0001f6d2" * 100, None, None, "NULL"),
    ],
    "staged_products": [
        (1, 1, 1, "Peg", "Camping", "0.004"),
        (2, 1, 2, "Peg", None, "0.005"),
        (3, 1, 3, "x" * 151, "Camping", "junk"),
    ],
    "staged_orders": [
        (1, 1, 1, 7, "2024-01-01", "Shipped"),
        (2, 1, 2, None, "2024-01-01", "shipped"),
    ],
    "staged_order_items": [
        (1, 1, 1, 1, 1, " -2 "),
        (2, 1, 2, 1, 1, "101"),
        (3, 1, 3, 1, 1, None),
    ],
}
EXPECTED_VIOLATIONS = {
    "check_not_null": [
        ("staged_customers", 4, "customer_name"),
        ("staged_customers", 4, "registration_date"),
        ("staged_customers", 5, "email"),
        ("staged_order_items", 3, "quantity"),
        ("staged_orders", 2, "customer_id"),
        ("staged_products", 2, "category"),
    ],
    "check_primary_key": [
        ("staged_customers", 7, 3, 1, 2),
        ("staged_customers", None, 1, 4, 1),
    ],
    "check_unique": [("a@example.com", 3, 1, 1, 3)],
    "check_max_length": [
        ("staged_customers", 4, "city", 51, 50),
        ("staged_products", 3, "product_name", 151, 150),
    ],
    "check_value_rules": [
        ("positive_price", 1, "0.004"),
        ("positive_quantity", 1, " -2 "),
        ("status_domain", 1, "Shipped"),
    ],
}

# All mini shop orders fall in one month, so each cell appears twice: for that month and in the all-months rollup.
EXPECTED_CUBE_CELLS = [
    (0, "Northtown", "Camping", 0.3, 1, 1),
    (0, "Northtown", "Maps", 75, 2, 2),
    (0, "Northtown", "Tools", 80, 3, 2),
    (0, None, "Camping", 10, 1, 1),
    (2, "Northtown", None, 155.3, 4, 2),
    (2, None, None, 10, 1, 1),
    (4, None, "Camping", 10.3, 2, 2),
    (4, None, "Maps", 75, 2, 2),
    (4, None, "Tools", 80, 3, 2),
    (6, None, None, 165.3, 5, 3),
]
EXPECTED_MINI_REPORTS = {
    "category_revenue": [
        (1, "Camping", 0.3, 1, 0.3 / 55.3, 3),
        (1, "Maps", 25, 1, 25 / 55.3, 2),
        (1, "Tools", 30, 2, 30 / 55.3, 1),
        (2, "Camping", 10, 1, 1, 1),
        (6, "Maps", 50, 1, 0.5, 1),
        (6, "Tools", 50, 1, 0.5, 2),
    ],
    "order_totals": [
        (*order, *metrics)
        for order, metrics in zip(
            MINI_SHOP["shop_orders"],
            [
                (2, 2, 2, 35, True),
                (1, 1, 1, 20, True),
                (1, 0, 0, 0, False),
                (2, 1, 100, 10, True),
                (1, 0, 0, 0, False),
                (1, 0, 0, 0, False),
                (2, 2, 7, 100, True),
                (0, 0, 0, 0, False),
                (1, 0, 0, 0, False),
                (1, 1, 3, 0.3, True),
            ],
        )
    ],
    "excluded_lines": [
        (4, 3, 1, 2, 4, 100, "cancelled", False),
        (6, 4, 2, 2, 101, 2525, "suspicious_quantity", True),
        (7, 5, 3, 1, 2, 20, "cancelled", False),
        (8, 6, 5, 1, 500, 5000, "suspicious_quantity", False),
        (11, 9, 2, 4, 101, 2020, "suspicious_quantity", False),
    ],
    "revenue_cube": [
        (
            level,
            city,
            category,
            None if level % 2 else JANUARY,
            revenue,
            orders,
            customers,
            revenue / orders,
        )
        for level in range(8)
        for monthly_level, city, category, revenue, orders, customers in EXPECTED_CUBE_CELLS
        if monthly_level == level - level % 2
    ],
    "customer_rfm": [
        (1, 0, 3, 55.3, 4, 4, 2),
        (2, 6, 1, 10, 1, 1, 1),
        (6, 3, 1, 100, 2, 1, 4),
    ],
    "product_performance": [
        (1, "Tools", 6, 60, 2, 1, 135 / 165.3, "A"),
        (2, "Maps", 3, 75, 2, 1, 75 / 165.3, "A"),
        (3, "Camping", 103, 10.3, 2, 1, 1, "B"),
        (4, "Tools", 1, 20, 1, 2, 155 / 165.3, "B"),
    ],
}

# Hammers priced at 10.00, sold on days 1, 28, 29 and 89 of a year in which their price changes.
HAMMER_SALES = {
    **MINI_SHOP,
    "shop_orders": [
        (1, 1, date(2025, 1, 1), "shipped"),
        (2, 3, date(2025, 1, 28), "shipped"),
        (3, 3, date(2025, 1, 29), "shipped"),
        (4, 1, date(2025, 3, 30), "shipped"),
    ],
    "shop_order_items": [(1, 1, 1, 1), (2, 2, 1, 2), (3, 3, 1, 4), (4, 4, 1, 1)],
    "product_changes": [
        (
            change_id,
            op,
            timestamp_at_hour(hour),
            timestamp_at_hour(hour),
            1,
            "Hammer",
            "Tools",
            Decimal(price),
        )
        for change_id, op, hour, price in [
            (1, "update", 27 * 24, 8),
            (2, "update", 28 * 24 + 1, 9),
            (3, "delete", 999, 1),
        ]
        * 2
    ],
}
EXPECTED_HAMMER_REPORTS = {
    "trailing_daily_revenue": [
        ("Tools", date(2025, 1, 1), 10, 10, 1, None),
        ("Tools", date(2025, 1, 28), 20, 30, 2, None),
        ("Tools", date(2025, 1, 29), 40, 60, 1, 6),
        ("Tools", date(2025, 3, 30), 10, 10, 1, None),
    ],
    "summary_backfill": [
        (date(2025, 1, 31), 1, "Ada Test", "Northtown", 1, 10, 10, "Tools"),
        (date(2025, 1, 31), 3, "Cy Test", "Southtown", 2, 60, 30, "Tools"),
        (date(2025, 3, 31), 1, "Ada Test", "Northtown", 2, 20, 10, "Tools"),
        (date(2025, 3, 31), 3, "Cy Test", "Southtown", 2, 60, 30, "Tools"),
    ],
    "revenue_at_order_prices": [(1, 20, 19, 1), (3, 60, 48, 2)],
    "monthly_revenue_bridge": [
        (date(2025, 1, 1), "new", 2, 0, 70),
        (date(2025, 2, 1), "lapsed", 2, 70, 0),
        (date(2025, 3, 1), "returned", 1, 0, 10),
    ],
}


def round_numeric_values(rows):
    return [
        [
            round(float(value), 9) if isinstance(value, Decimal | float) else value
            for value in row
        ]
        for row in rows
    ]


@pytest.mark.parametrize(
    ("name", "shop", "expected"),
    [
        pytest.param(name, shop, rows, id=name)
        for shop, results in [
            (INVALID_ROWS, EXPECTED_VIOLATIONS),
            (MINI_SHOP, EXPECTED_MINI_REPORTS),
            (HAMMER_SALES, EXPECTED_HAMMER_REPORTS),
        ]
        for name, rows in results.items()
    ],
)
def test_job_matches_hand_calculated_result(spark, tmp_path, name, shop, expected):
    rows = collect_sorted_rows(JOBS[name](spark, write_shop_tables(tmp_path, **shop)))
    assert round_numeric_values(rows) == round_numeric_values(expected)
