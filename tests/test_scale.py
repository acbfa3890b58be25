"""Test query plan properties that matter at cluster scale but don't show in results on small datasets."""

import re
from collections import Counter
from unittest.mock import Mock

import pytest

from tests.comparison import connect_duckdb, collect_sorted_rows
from tests.shops import SCHEMAS
from tillbook.checkpoints import (
    materialize,
    materialize_columnar,
    scratch_tables,
    get_checkpoint_dir,
)
from tillbook.files import SharedPath
from tillbook.models import recommendations
from tillbook.operators.joins import split_by_bloom_filter
from tillbook.plans import loading
from tillbook.plans.customers import build_month_end_summaries
from tillbook.plans.refresh import find_affected_customers
from tillbook.registry import all_jobs
from tillbook.sources.parquet import read_change_logs, read_shop_tables

# In each of these columns, a single hot key accounts for a third of the table's rows.
SKEWED_COLUMNS = {
    "shop_orders": ["customer_id"],
    "shop_order_items": ["order_id", "product_id"],
    "staged_order_items": ["order_id", "product_id"],
}


@pytest.fixture(scope="module")
def hot_dir(typical_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("hot")
    conn = connect_duckdb(typical_dir)
    for name in SCHEMAS:
        query = f"SELECT * FROM {name}"
        for column in SKEWED_COLUMNS.get(name, []):
            skew_expr = f"if(hash(t, '{column}') % 3 = 0, 7, {column})"
            query = f"SELECT * REPLACE ({skew_expr} AS {column}) FROM ({query}) t"
        conn.execute(
            f"COPY ({query}) TO '{output_dir}/{name}.parquet' (ROW_GROUP_SIZE 2048)"
        )
    return str(output_dir)


@pytest.fixture
def shrunken_cluster(configure):
    """Mimic Spark's defaults, with the file split and skew thresholds scaled down to the test data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.mark.parametrize(
    ("name", "hot_keys"),
    [
        ("customer_analytics", {"product_id", "order_id"}),
        ("revenue_cube", {"product_id", "order_id"}),
        ("revenue_reconciliation", {"product_id", "customer_id"}),
        ("revenue_at_order_prices", {"product_id", "order_id"}),
        ("order_status_by_month", {"customer_id"}),
        ("approx_order_value_quantiles", {"product_id", "customer_id"}),
        ("quantity_outliers_by_product", {"product_id"}),
        ("check_foreign_key", {"product_id", "order_id"}),
    ],
)
def test_joins_on_hot_keys_use_skew_join_optimization(
    spark, shrunken_cluster, hot_dir, capsys, name, hot_keys
):
    result_df = all_jobs()[name](spark, hot_dir)
    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out
    assert hot_keys <= set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)


def test_intermediate_results_are_written_to_configured_checkpoint_dir(
    spark, warehouse
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialize(spark.range(3))
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        checkpoint_dir in path
        for path in [
            warehouse.folder,
            *materialize_columnar(spark.range(3)).inputFiles(),
        ]
    )


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)


def test_scratch_tables_are_deleted_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(spark) as write_scratch:
        [path] = write_scratch(spark.range(3).coalesce(1)).inputFiles()
        raise ZeroDivisionError
    assert not SharedPath(spark, path).exists()


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_recommendation_scoring_avoids_shuffle_and_is_independent_of_partitioning(
    spark, awkward_dir, capsys, monkeypatch
):
    recs_df = recommendations.product_recommendations(spark, awkward_dir)
    scoring_plan, generate_node, _ = get_query_plan(recs_df, capsys).partition(
        "Generate inline"
    )
    assert generate_node and "Exchange" not in scoring_plan
    monkeypatch.setattr(recommendations, "_EVIDENCE_IN_ONE_TASK", 60)
    assert (
        collect_sorted_rows(recommendations.product_recommendations(spark, awkward_dir))
        == collect_sorted_rows(recs_df)
        != []
    )


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    df = spark.range(4000).selectExpr("nullif(id DIV 2, 5) AS key")
    keys_df = spark.range(0, 2000, 100).selectExpr("CAST(id AS int) AS key")
    candidate_keys, unmatched_keys = (
        [row.key for row in split_df.collect()]
        for split_df in split_by_bloom_filter(df, keys_df, "key")
    )
    assert Counter(candidate_keys + unmatched_keys) == Counter(
        row.key for row in df.collect()
    )
    assert (
        set(unmatched_keys).isdisjoint(range(0, 2000, 100)) and len(candidate_keys) < 50
    )


def test_bloom_filter_selects_changed_lines_before_shuffle(
    spark, like_a_cluster, awkward_dir, capsys
):
    plan = get_query_plan(
        find_affected_customers(
            read_shop_tables(spark, awkward_dir), read_change_logs(spark, awkward_dir)
        ),
        capsys,
    )
    assert re.search(r"BroadcastHashJoin \[pmod\(xxhash64\(item_id", plan)


REPORTS_WITH_LINE_FANOUT = [
    "summary_run_diff",
    "quantity_limit_sensitivity",
    "avg_order_value",
    "customer_analytics",
    "project_summary",
    "total_orders",
    "revenue_cube",
]


@pytest.mark.parametrize("name", REPORTS_WITH_LINE_FANOUT)
def test_line_fanout_is_not_aggregated_in_join_stage(
    spark, like_a_cluster, mini_dir, capsys, name
):
    plan = get_query_plan(all_jobs()[name](spark, mini_dir), capsys)
    *_, fanout_match = re.finditer(r"Generate explode|Expand", plan)
    assert re.findall("Exchange|Join", plan[fanout_match.end() :])[0] == "Exchange"
    # Spark can only split a skewed customer's lines across tasks with a partial aggregate followed by a shuffle.
    assert re.findall("Exchange|Aggregate", plan[: fanout_match.start()])[-2:] == [
        "Exchange",
        "Aggregate",
    ]


def test_month_end_summary_partition_count_scales_with_input_size(
    spark, configure, awkward_dir, capsys
):
    def get_partition_count(max_partition_bytes: str) -> int:
        configure({"spark.sql.files.maxPartitionBytes": max_partition_bytes})
        plan = get_query_plan(
            build_month_end_summaries(read_shop_tables(spark, awkward_dir)), capsys
        )
        return int(
            re.search(r"hashpartitioning\(customer_id#\w+, (\d+)\), REPARTITION", plan)[
                1
            ]
        )

    assert get_partition_count("2k") > get_partition_count("16k") > 1


def test_deduplication_prefilters_existing_rows_to_candidate_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(loading, "later_holders", Mock(wraps=loading.later_holders))
    incoming_df = spark.sql(
        "SELECT * FROM VALUES (1L, 7L), (2L, 9000L), (3L, 9000L) AS offered(row_id, id)"
    )
    duplicates_df = loading.find_duplicate_rows(
        incoming_df, {"id": "id"}, spark.range(5000), materialize_columnar
    )
    assert collect_sorted_rows(duplicates_df) == [
        (1, "duplicate_id"),
        (3, "duplicate_id"),
    ]
    assert loading.later_holders.call_args.args[0].count() < 10
