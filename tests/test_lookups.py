"""Test that lookup joins keep order lines on the streamed side, so no task has to buffer them."""

import re
from datetime import date

import pytest

from tests.comparison import collect_sorted_rows
from tests.shops import MINI_SHOP, write_shop_tables
from tillbook.files import get_total_bytes
from tillbook.operators import joins
from tillbook.operators.partitioning import task_memory
from tillbook.plans.lines import with_order
from tillbook.registry import all_jobs
from tillbook.sources.parquet import read_shop_tables


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write the mini shop with far more order lines than orders, some with a null or unmatched order ID."""
    items = [
        (item_id, item_id % 13 or None, 1 + item_id % 3, 1 + item_id % 5)
        for item_id in range(2000)
    ]
    return write_shop_tables(
        tmp_path_factory.mktemp("busy"), **{**MINI_SHOP, "shop_order_items": items}
    )


@pytest.fixture
def busy(spark, like_a_cluster, busy_dir):
    return read_shop_tables(spark, busy_dir)


@pytest.fixture
def joins_of(capsys):
    """Return a function that lists the join strategies in a DataFrame's physical plan, last join first."""

    def get_join_strategies(df) -> list[str]:
        df.explain()
        return re.findall(r"(\w+)Join ", capsys.readouterr().out)

    return get_join_strategies


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_matches_plain_join_on_null_unmatched_and_duplicate_keys(busy, joins_of, how):
    items_df = busy["order_items"]
    orders_df = busy["orders"].union(busy["orders"].replace(2, None, "order_id"))
    joined_df = with_order(items_df, orders_df, how)
    assert joins_of(joined_df) == ["ShuffledHash"]
    assert (
        collect_sorted_rows(joined_df)
        == collect_sorted_rows(items_df.join(orders_df, "order_id", how))
        != []
    )


def test_small_lookup_is_still_broadcast(busy, configure, joins_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert joins_of(with_order(busy["order_items"], busy["orders"])) == [
        "BroadcastHash"
    ]


def test_uses_sort_merge_join_when_lookup_is_larger_or_size_is_unknown(busy, joins_of):
    items_df = busy["order_items"]
    orders_df = busy["orders"]
    assert joins_of(with_order(orders_df, items_df)) == ["SortMerge"]
    assert joins_of(with_order(items_df, orders_df.localCheckpoint())) == ["SortMerge"]
    assert joins_of(with_order(items_df.localCheckpoint(), orders_df)) == ["SortMerge"]


def test_uses_sort_merge_join_when_lookup_may_exceed_task_memory(
    busy, joins_of, monkeypatch
):
    monkeypatch.setattr(joins, "task_memory", lambda _: 1000)
    assert joins_of(with_order(busy["order_items"], busy["orders"])) == ["SortMerge"]


def test_task_memory_divides_executor_memory_by_cores(spark, monkeypatch):
    settings = {
        "spark.executor.memory": "8g",
        "spark.executor.cores": "4",
        "spark.memory.fraction": "0.5",
    }
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, name, default: settings[name]
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert task_memory(spark) == 2**30


def test_purge_uses_shuffled_hash_join_for_order_lines(
    spark, like_a_cluster, busy_dir, warehouse, joins_of, monkeypatch
):
    original_replace = type(warehouse).replace
    last_join_by_table = {}

    def record_join_and_replace(self, name, df):
        last_join_by_table[name] = joins_of(df)[:1]
        original_replace(self, name, df)

    monkeypatch.setattr(type(warehouse), "replace", record_join_and_replace)
    all_jobs()["purge_dormant_customers"](
        spark, busy_dir, warehouse, cutoff=date(2100, 1, 1)
    )
    assert last_join_by_table["order_items"] == ["ShuffledHash"]


def test_uses_shuffled_hash_join_when_lookup_just_exceeds_broadcast_threshold(
    spark, busy, configure, joins_of
):
    items_df = busy["order_items"]
    orders_df = busy["orders"]
    threshold = get_total_bytes(spark, orders_df.inputFiles()) - 1
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": str(threshold),
            "spark.sql.files.maxPartitionBytes": "4k",
        }
    )
    assert joins_of(with_order(items_df, orders_df)) == ["ShuffledHash"]
    assert joins_of(with_order(items_df, orders_df.select("order_id"))) == [
        "BroadcastHash"
    ]


@pytest.fixture
def crowded(spark, like_a_cluster, configure, monkeypatch, tmp_path):
    """Return a skewed order lines DataFrame that is too large for the configured shuffle partitions.

    Half of the rows share one order ID, and some have a null or unmatched order ID.
    """
    order_id_expr = "if(id % 2 = 0, 1, nullif(id % 7 * 2, 0)) AS order_id"
    spark.range(0, 12000, numPartitions=12).selectExpr(
        "xxhash64(id) AS item_id", order_id_expr
    ).write.parquet(f"{tmp_path}/a")
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    monkeypatch.setattr(joins, "task_memory", lambda _: 100_000)
    return spark.read.parquet(f"{tmp_path}/a")


def test_large_skewed_join_adds_partitions_and_splits_hot_key(crowded, mini):
    joined_df = with_order(crowded, mini["orders"])
    max_partition_rows = max(
        row["count"]
        for row in joined_df.selectExpr("spark_partition_id() t")
        .groupBy("t")
        .count()
        .collect()
    )
    assert joined_df.rdd.getNumPartitions() > 8 and max_partition_rows < 6000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_replicating_lookup_does_not_add_or_drop_rows(crowded, mini, joins_of, how):
    orders_df = mini["orders"].union(mini["orders"].replace(2, None, "order_id"))
    joined_df = with_order(crowded, orders_df, how)
    assert (
        joins_of(joined_df) == ["ShuffledHash"] and joined_df.rdd.getNumPartitions() > 8
    )
    assert (
        collect_sorted_rows(joined_df)
        == collect_sorted_rows(crowded.join(orders_df, "order_id", how))
        != []
    )
