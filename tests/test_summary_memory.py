"""Query plan checks for the summary's per-task memory use, which results on small inputs can't reveal."""

import re

import pytest

from tests.comparison import collect_sorted_rows
from tests.shops import MINI_SUMMARY
from tillbook.plans import summary
from tillbook.plans.validation import build_unvalidated_summary
from tillbook.registry import all_jobs
from tillbook.sources.parquet import read_staged_tables

MEASURES_WITHOUT_CATEGORIES = [
    "avg_order_value",
    "total_orders",
]


@pytest.fixture
def first_plan(spark, like_a_cluster, mini_dir, monkeypatch, capsys):
    """Return a function that captures the plan of a job's first write, or of its result if it writes nothing."""

    def explain_and_stop(df):
        df.explain()
        raise InterruptedError

    def capture_plan(job) -> str:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(type(spark.range(0)), "write", property(explain_and_stop))
            explain_and_stop(job(spark, mini_dir))
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", MEASURES_WITHOUT_CATEGORIES)
def test_measure_without_categories_prunes_category_column(first_plan, name):
    columns_read = " ".join(
        re.findall(r"FileScan parquet \[(.*?)\]", first_plan(all_jobs()[name]))
    )
    assert columns_read.count("product_id") == 2 and "category" not in columns_read


def test_partitions_and_salt_buckets_scale_with_input_without_changing_results(
    spark, configure, awkward_dir, capsys
):
    expected = collect_sorted_rows(summary.customer_analytics(spark, awkward_dir))

    def get_partition_and_bucket_counts(max_partition_bytes: str) -> tuple[int, int]:
        configure({"spark.sql.files.maxPartitionBytes": max_partition_bytes})
        summary.customer_analytics(spark, awkward_dir).explain("formatted")
        plan = capsys.readouterr().out
        partition_match = re.search(r"lane#\d+, (\d+)\), REPARTITION", plan)
        bucket_match = re.search(r"pmod\(xxhash64\([^)]*\), (\d+)", plan)
        return int(partition_match[1]), int(bucket_match[1])

    assert all(
        baseline < scaled
        for baseline, scaled in zip(
            get_partition_and_bucket_counts("64k"),
            get_partition_and_bucket_counts("2k"),
        )
    )
    assert (
        collect_sorted_rows(summary.customer_analytics(spark, awkward_dir))
        == expected
        != []
    )


def test_staged_lines_are_shuffled_between_price_join_and_aggregation(first_plan):
    plan = first_plan(
        lambda spark, data_dir: build_unvalidated_summary(
            read_staged_tables(spark, data_dir)
        )
    )
    assert (
        re.findall("Exchange|Aggregate", plan[: plan.index("Join [product_id")])[-1]
        == "Exchange"
    )


def test_summary_is_unchanged_with_many_input_partitions(
    spark, configure, mini_dir, unsound_dir
):
    expected = collect_sorted_rows(summary.customer_analytics(spark, unsound_dir))
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    assert (
        collect_sorted_rows(summary.customer_analytics(spark, mini_dir)) == MINI_SUMMARY
    )
    assert (
        collect_sorted_rows(summary.customer_analytics(spark, unsound_dir))
        == expected
        != []
    )
