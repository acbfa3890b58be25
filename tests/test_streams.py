"""Test how streaming jobs handle late data, duplicate deliveries and crash recovery."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, collect_sorted_rows, sql_by_job
from tests.shops import (
    MINI_SHOP,
    MINI_SUMMARY,
    timestamp_at_hour,
    create_df,
    write_shop_tables,
)
from tillbook.registry import all_jobs
from tillbook.schemas import ORDERS, ORDER_ITEMS
from tillbook.streaming import (
    new_orders,
    replay,
    screening,
    stalled_orders,
    status_counts,
)
from tillbook.streaming.batches import BATCH_ID_COLUMN, BatchPartitionedTable
from tillbook.streaming.live_summary import stream_customer_analytics

DAY = date(2025, 1, 1)


@pytest.mark.parametrize(
    "name", [name for name in all_jobs() if name.startswith("stream_")]
)
def test_batch_retry_after_crash_is_idempotent_and_leaves_no_scratch_files(
    spark, awkward_dir, warehouse, monkeypatch, name
):
    original_catch_up = replay.catch_up
    deleted_commits = []
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    warehouse_dir = Path(warehouse.folder.removeprefix("file:"))
    existing_paths = set(shared_dir.glob("*/*"))

    def crash_before_committing(writers, checkpoints):
        """Simulate a crash between write and commit by deleting each checkpoint's latest commit, then resume."""
        original_catch_up(writers, checkpoints)
        for commits_dir in Path(checkpoints.removeprefix("file:")).glob("*/commits"):
            latest_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            latest_commit.unlink()
            latest_commit.with_name(f".{latest_commit.name}.crc").unlink(
                missing_ok=True
            )
            deleted_commits.append(latest_commit)
        original_catch_up(writers, checkpoints)

    monkeypatch.setattr(replay, "catch_up", crash_before_committing)
    assert_matches_sql(
        all_jobs()[name](spark, awkward_dir, warehouse, deliveries=2),
        sql_by_job()[name],
        awkward_dir,
    )
    assert len(deleted_commits) >= 2
    assert {path.parent for path in set(shared_dir.glob("*/*")) - existing_paths} == {
        warehouse_dir
    }


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a function that appends rows to a Parquet directory and reads it as a streaming DataFrame."""

    def append_and_read_stream(name, schema, rows):
        create_df(spark, rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name), mode="append"
        )
        return spark.readStream.schema(schema).parquet(str(tmp_path / name))

    return append_and_read_stream


def make_order_change(change_id, order_id, status, changed, received=None, op="update"):
    return (
        change_id,
        op,
        timestamp_at_hour(changed),
        timestamp_at_hour(changed if received is None else received),
        order_id,
        1,
        DAY,
        status,
    )


def test_alert_is_raised_after_timeout_and_retracted_by_late_change(inbox, warehouse):
    def ingest_and_get_alerts(*changes):
        writers = stalled_orders.build_alert_writers(
            inbox("orders", ORDERS.log_schema, changes), warehouse
        )
        replay.catch_up(writers, warehouse.path("checkpoints"))
        return collect_sorted_rows(
            warehouse.read(stalled_orders.ALERTS_TABLE).select(
                "order_id", "next_change_at"
            )
        )

    assert (
        ingest_and_get_alerts(
            make_order_change(1, 10, "processing", 0),
            make_order_change(2, 11, "shipped", 48),
        )
        == []
    )
    assert ingest_and_get_alerts(make_order_change(3, 11, "completed", 49)) == [
        (10, None)
    ]
    assert ingest_and_get_alerts(make_order_change(4, 10, "completed", 60)) == [
        (10, timestamp_at_hour(60))
    ]
    assert (
        ingest_and_get_alerts(make_order_change(5, 10, "shipped", 48, received=200))
        == []
    )


def test_order_arriving_weeks_after_its_line_is_joined_exactly_once(
    inbox, warehouse, mini
):
    def ingest_and_get_matches(orders, lines):
        streams = inbox("orders", ORDERS.log_schema, orders), inbox(
            "lines", ORDER_ITEMS.log_schema, lines
        )
        replay.catch_up(
            new_orders.new_order_writers(*streams, mini["products"], warehouse),
            warehouse.path("checkpoints"),
        )
        return collect_sorted_rows(
            warehouse.read(new_orders.NEW_ORDER_LINES_TABLE).select(
                "line_change_id", "order_change_id", "line_total"
            )
        )

    line_in_window = (
        1,
        "insert",
        timestamp_at_hour(24),
        timestamp_at_hour(24),
        1,
        10,
        1,
        2,
    )
    line_outside_window = (
        2,
        "insert",
        timestamp_at_hour(24.01),
        timestamp_at_hour(25),
        2,
        10,
        1,
        2,
    )
    late_order = make_order_change(2, 10, "processing", 0, received=900, op="insert")
    assert (
        ingest_and_get_matches(
            [make_order_change(1, 11, "processing", 800, op="insert")],
            [line_in_window, line_outside_window],
        )
        == []
    )
    assert ingest_and_get_matches([late_order], []) == [(1, 2, Decimal("20.00"))]
    assert ingest_and_get_matches([late_order], [line_in_window]) == [
        (1, 2, Decimal("20.00"))
    ]


def test_late_changes_are_quarantined_and_clock_skew_does_not_make_others_late(
    spark, inbox, warehouse
):
    on_time_change = make_order_change(1, 10, "shipped", 0, received=24)
    late_change = make_order_change(2, 11, "shipped", 0, received=24.01)
    batches = [
        [
            on_time_change,
            late_change,
            make_order_change(3, 12, "shipped", 9000, received=25),
        ],
        [on_time_change, late_change, make_order_change(4, 13, "shipped", 100)],
        [
            on_time_change,
            late_change,
            make_order_change(5, 14, "shipped", 100.5, received=124, op="insert"),
        ],
    ]
    for changes in batches:
        writers = status_counts.build_status_count_writers(
            inbox("orders", ORDERS.log_schema, changes), warehouse
        )
        replay.catch_up(writers, warehouse.path("checkpoints"))
    counts = collect_sorted_rows(
        status_counts.get_current_counts(warehouse).drop("status")
    )
    assert counts == [
        (timestamp_at_hour(0), 1, 0),
        (timestamp_at_hour(100), 2, 1),
        (timestamp_at_hour(9000), 1, 0),
    ]
    assert collect_sorted_rows(
        warehouse.read(status_counts.LATE_CHANGES_TABLE).drop(BATCH_ID_COLUMN)
    ) == [late_change]


def test_epoch_timestamps_and_backfilled_changes_are_counted(
    spark, warehouse, tmp_path
):
    epoch_hour = -timestamp_at_hour(0).timestamp() / 3600
    change_log = [
        make_order_change(key, key, "shipped", hour)
        for key, hour in enumerate([epoch_hour - 1, epoch_hour, 500])
    ]
    backfilled_log = [
        *change_log,
        make_order_change(3, 3, "shipped", 2),
        make_order_change(4, 4, "shipped", 500),
    ]
    for name, changes in (("first", change_log), ("backfilled", backfilled_log)):
        data_dir = write_shop_tables(tmp_path / name, order_changes=changes)
        counts_df = status_counts.stream_hourly_status_counts(
            spark, data_dir, warehouse, deliveries=1
        )
    expected = [
        (timestamp_at_hour(epoch_hour - 1), 1),
        (timestamp_at_hour(epoch_hour), 1),
        (timestamp_at_hour(2), 1),
        (timestamp_at_hour(500), 2),
    ]
    assert collect_sorted_rows(counts_df.select("hour_start", "changes")) == expected


def test_output_is_partitioned_by_route_and_rejects_keep_raw_values(
    spark, inbox, warehouse, mini
):
    items_df = inbox(
        "items",
        ORDER_ITEMS.staged_schema,
        [(1, 1, 1, 1, 1, "100"), (2, 1, 2, 1, 1, "101"), (3, 1, 3, 1, 1, " two")],
    )
    output_dir = warehouse.path("screened")
    replay.catch_up(
        screening.build_screening_writers(items_df, mini, output_dir),
        warehouse.path("checkpoints"),
    )
    rows_by_route = {
        route: collect_sorted_rows(
            spark.read.parquet(f"{output_dir}/route={route}").select(
                "row_id", "raw_quantity"
            )
        )
        for route in ("clean", "suspicious", "rejected")
    }
    assert rows_by_route == {
        "clean": [(1, None)],
        "suspicious": [(2, None)],
        "rejected": [(3, " two")],
    }


def test_subsequent_replay_ingests_only_new_rows(spark, warehouse, mini_dir, tmp_path):
    initial_tables = {
        **MINI_SHOP,
        "shop_order_items": MINI_SHOP["shop_order_items"][::2],
    }
    for data_dir in (write_shop_tables(tmp_path, **initial_tables), mini_dir, mini_dir):
        summary_df = stream_customer_analytics(spark, data_dir, warehouse, deliveries=1)
    assert collect_sorted_rows(summary_df) == MINI_SUMMARY


def test_stream_with_lost_checkpoint_cannot_overwrite_earlier_batches(spark, warehouse):
    table = BatchPartitionedTable(warehouse, "events")
    table.write(spark.range(2), batch=5)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        table.write(spark.range(3), batch=0)
    assert collect_sorted_rows(table.read()) == [(0, 5), (1, 5)]
