"""Tests for merges, restatements and failure recovery on warehouse tables."""

from datetime import date
from decimal import Decimal
from io import BytesIO
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, read_file_contents, collect_sorted_rows
from tests.shops import (
    MINI_SHOP,
    MINI_SUMMARY,
    timestamp_at_hour,
    create_df,
    write_shop_tables,
)
from tillbook import Warehouse
from tillbook.plans import refresh, refresh_sql
from tillbook.schemas import ORDERS
from tillbook.sources.keyed import KeyedTable, Replica
from tillbook.sources.parquet import read_change_logs, read_shop_tables

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


def get_rewritten_partitions(before: dict, after: dict) -> set[str]:
    return {path.split("/")[-2] for path, _ in before.items() ^ after.items()}


@pytest.fixture
def numbers(spark, warehouse):
    table = KeyedTable(warehouse, "numbers", "id", min_edits_to_compact=0)
    table.initialize(spark.range(1000).withColumn("value", F.lit(0)))
    return table


def increment(stored):
    return stored.withColumn("value", F.col("value") + 1)


def count_parquet_rows(files: dict[str, bytes]) -> int:
    return sum(
        pq.read_metadata(BytesIO(data)).num_rows
        for path, data in files.items()
        if path.endswith(".parquet")
    )


def test_sparse_update_writes_at_most_two_rows_per_key(spark, warehouse, numbers):
    before = read_file_contents(warehouse.folder)
    keys_df = create_df(spark, [(12,), (12,), (500,), (999,)], "id bigint")
    numbers.update(keys_df, lambda stored: increment(stored).filter("id < 999"))
    assert collect_sorted_rows(numbers.read()) == [
        (key, int(key in (12, 500))) for key in range(999)
    ]
    after = read_file_contents(warehouse.folder)
    assert (
        before.items() <= after.items()
        and count_parquet_rows(after) - count_parquet_rows(before) <= 2 * 3
    )


def test_update_that_fails_before_commit_leaves_table_unchanged(
    spark, numbers, monkeypatch
):
    numbers.update(spark.range(11, 12), increment)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "publish_view", Mock(side_effect=ConnectionError))
        numbers.update(spark.range(12, 13), increment)
    assert collect_sorted_rows(numbers.read().filter("value > 0")) == [(11, 1)]
    numbers.update(spark.range(13, 14), increment)
    assert collect_sorted_rows(numbers.read()) == [
        (key, int(key in (11, 13))) for key in range(1000)
    ]


def test_edits_are_compacted_when_they_exceed_half_of_base_table(
    spark, warehouse, numbers
):
    for _ in range(2):
        numbers.update(spark.range(300), increment)
    assert collect_sorted_rows(numbers.read()) == [
        (key, 2 * (key < 300)) for key in range(1000)
    ]
    assert count_parquet_rows(read_file_contents(warehouse.folder)) == 1000


def test_finish_pending_recovers_partition_dropped_by_failed_overwrite(
    spark, warehouse, monkeypatch
):
    def drop_partition_and_fail(*_, **__):
        spark.sql(f"ALTER TABLE {warehouse.database}.numbers DROP PARTITION (part = 1)")
        raise ConnectionError

    warehouse.replace(
        "numbers",
        create_df(spark, [(1, 1), (2, 2)], "id bigint, part int"),
        partition_by="part",
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_insert", drop_partition_and_fail)
        warehouse.replace_partitions(
            "numbers", create_df(spark, [(3, 1)], "id bigint, part int"), "part", [1]
        )
    warehouse.finish_pending("numbers")
    assert collect_sorted_rows(warehouse.read("numbers")) == [(2, 2), (3, 1)]


def test_update_handles_min_and_max_bigint_keys(spark, warehouse):
    ids_df = create_df(spark, [(-(2**63), 0), (2**63 - 1, 0)], "id bigint, value int")
    table = KeyedTable(warehouse, "extremes", "id")
    table.initialize(ids_df)
    table.update(ids_df, increment)
    assert collect_sorted_rows(table.read()) == [(-(2**63), 1), (2**63 - 1, 1)]


def test_replacing_partitioned_table_leaves_no_stale_partitions(spark, warehouse):
    for rows in ([(1, JANUARY), (2, FEBRUARY)], [(3, FEBRUARY), (4, MARCH)], []):
        warehouse.replace(
            "monthly",
            create_df(spark, rows, "id bigint, month date"),
            partition_by="month",
        )
        assert collect_sorted_rows(warehouse.read("monthly")) == rows


def test_append_matches_columns_by_name(spark, warehouse):
    warehouse.create("pairs", "a bigint, b bigint")
    warehouse.append("pairs", create_df(spark, [(2, 1)], "b bigint, a bigint"))
    assert collect_sorted_rows(warehouse.read("pairs")) == [(1, 2)]


def test_merge_is_idempotent_and_order_independent(spark, awkward_dir, warehouse):
    orders = Replica(warehouse, "orders", "order_id")
    orders.start_from(read_shop_tables(spark, awkward_dir)["orders"])
    for low, high in [(200, 300), (0, 99), (100, 199), (0, 99)]:
        orders.merge(
            read_change_logs(spark, awkward_dir)["orders"].filter(
                F.col("change_id").between(low, high)
            )
        )
    merged_df = orders.current_rows().select(
        *ORDERS.columns, F.col("change_id").alias("last_change_id")
    )
    assert_matches_sql(merged_df, refresh_sql.MERGE_ORDER_CHANGES, awkward_dir)


def make_change_log(op, *row):
    return [(1, op, timestamp_at_hour(0), timestamp_at_hour(0), *row)]


@pytest.mark.parametrize(
    ("logs", "affected"),
    [
        (
            {
                "product_changes": make_change_log(
                    "update", 3, "Renamed", "Camping", Decimal("0.10")
                )
            },
            [],
        ),
        (
            {
                "product_changes": make_change_log(
                    "update", 3, "Peg", "Camping", Decimal("0.20")
                )
            },
            [1, 2],
        ),
        (
            {"order_changes": make_change_log("update", 7, 4, JANUARY, "completed")},
            [4, 6],
        ),
        ({"order_item_changes": make_change_log("update", 9, 4, 1, 5)}, [2, 6]),
    ],
)
def test_only_affected_customers_are_recomputed(spark, tmp_path, logs, affected):
    data_dir = write_shop_tables(tmp_path, **MINI_SHOP, **logs)
    affected_df = refresh.find_affected_customers(
        read_shop_tables(spark, data_dir), read_change_logs(spark, data_dir)
    )
    assert collect_sorted_rows(affected_df) == [(key,) for key in affected]


def test_summary_is_restated_when_later_change_reverts_price(
    spark, warehouse, tmp_path
):
    raised_log = make_change_log("update", 3, "Peg", "Camping", Decimal("9.00"))
    restored_log = [
        *raised_log,
        (
            2,
            "update",
            timestamp_at_hour(1),
            timestamp_at_hour(1),
            3,
            "Peg",
            "Camping",
            Decimal("0.10"),
        ),
    ]
    for name, log in (("raised", raised_log), ("restored", restored_log)):
        data_dir = write_shop_tables(tmp_path / name, **MINI_SHOP, product_changes=log)
        summary_df = refresh.refresh_customer_analytics(spark, data_dir, warehouse)
    assert collect_sorted_rows(summary_df) == MINI_SUMMARY


def test_restatement_rewrites_only_changed_months_and_drops_empty_partitions(
    spark, warehouse, tmp_path
):
    data_dir = write_shop_tables(
        tmp_path,
        shop_products=MINI_SHOP["shop_products"],
        shop_orders=[
            (1, 1, JANUARY, "shipped"),
            (2, 1, FEBRUARY, "shipped"),
            (3, 1, MARCH, "shipped"),
        ],
        shop_order_items=[(1, 1, 1, 1), (2, 2, 1, 2), (3, 3, 1, 3)],
        order_changes=[
            (
                1,
                "update",
                timestamp_at_hour(0),
                timestamp_at_hour(0),
                1,
                1,
                JANUARY,
                "completed",
            ),
            (
                2,
                "update",
                timestamp_at_hour(0),
                timestamp_at_hour(0),
                2,
                1,
                APRIL,
                "shipped",
            ),
        ],
    )
    tables = read_shop_tables(spark, data_dir)
    logs = read_change_logs(spark, data_dir)
    refresh.store_monthly_revenue(warehouse, tables)
    before = read_file_contents(warehouse.folder)
    assert refresh.restate_months(warehouse, tables, logs) == [FEBRUARY, APRIL]
    assert get_rewritten_partitions(before, read_file_contents(warehouse.folder)) == {
        f"order_month={FEBRUARY}",
        f"order_month={APRIL}",
    }
    assert refresh.restate_months(warehouse, tables, logs) == []
    monthly_df = warehouse.read(refresh.MONTHLY_TABLE).select(
        "order_month", "units", "restated"
    )
    assert collect_sorted_rows(monthly_df) == [
        (JANUARY, 1, False),
        (MARCH, 3, False),
        (APRIL, 2, True),
    ]
