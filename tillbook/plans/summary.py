"""The customer summary: order count, revenue, average order value and top category."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import safe_divide, top_by
from tillbook.operators.partitioning import (
    rebalance_by_keys,
    get_shuffle_partitions,
    spread,
    estimate_task_count,
    partition_id_for,
)
from tillbook.plans.lines import DEFAULT_RULES, Rules, kept_lines, with_customer
from tillbook.registry import job
from tillbook.schemas import AMOUNT_TYPE, SUMMARY_TYPES, Tables
from tillbook.sources.parquet import read_shop_tables

# Task count multiplier, relative to the file scan, for summing and sorting partial aggregates.
_PART_GROWTH = 8
# Task count multiplier for order lines when the same task both computes and merges partial aggregates.
_LINE_GROWTH = 32
# Each customer's orders get one salt bucket per this many tasks.
_TASKS_PER_SALT = 32


def compute_partial_aggregates(lines: DataFrame, *keys: str) -> DataFrame:
    """Reduce order lines to additive partial aggregates for each combination of ``keys``.

    Returns one row per category, with its ``revenue``, and one per ``order_id``, with a null category
    and ``orders`` set to 1. Both are computed in one pass and partitioned by category or order, so even
    a heavily skewed customer's orders are split across tasks. The aggregation runs in a separate stage
    from the upstream joins, so each task holds few groups and no join state.
    """
    return _aggregate_by_category_and_order(rebalance_by_keys(lines, *keys), *keys)


def _aggregate_by_category_and_order(lines: DataFrame, *keys: str) -> DataFrame:
    is_order = F.col("is_order")
    grouping_cols = [
        F.when(~is_order, F.col("category")).alias("category"),
        F.when(is_order, F.col("order_id")).alias("order_id"),
    ]
    return (
        lines.withColumn("is_order", F.explode(F.lit([False, True])))
        .groupBy(*keys, *grouping_cols)
        .agg(F.expr("sum(line_total) FILTER (WHERE NOT is_order)").alias("revenue"))
        .withColumn("orders", F.col("order_id").isNotNull().cast("bigint"))
    )


def customer_measures() -> list[Column]:
    """Return the summary's aggregate expressions. Expects partial aggregates with at most one row per category."""
    return [
        F.sum("orders").alias("total_orders"),
        F.sum("revenue").cast(AMOUNT_TYPE).alias("total_revenue"),
        safe_divide(F.sum("revenue"), F.sum("orders")).alias("avg_order_value"),
        top_by("category", "revenue").alias("top_category"),
    ]


def compute_customer_totals(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines`` to one row of measures per customer id.

    Finding the top category requires a sort, so orders are counted beforehand without buffering. A skewed customer's
    order rows are identical and compress so well that Spark would not detect the skew and split the partition.

    ``compute_partial_aggregates`` uses the session's shuffle partition count. If that is too low, the lines are
    repartitioned first, with a partition count based on input size. All lines of an order then go to one task,
    which holds only their sums.
    """
    keys = ("customer_id", "lane")
    if estimate_task_count(lines, _PART_GROWTH) <= get_shuffle_partitions(
        lines.sparkSession
    ):
        partials = _merge_partial_aggregates(
            _repartition_with_salt(
                compute_partial_aggregates(lines, "customer_id"), _PART_GROWTH
            ),
            *keys
        )
    else:
        salted_partials = _merge_partial_aggregates(
            _aggregate_by_category_and_order(
                _repartition_with_salt(lines, _LINE_GROWTH), *keys
            ),
            *keys
        )
        partials = _merge_partial_aggregates(
            spread(salted_partials, "customer_id", growth=_PART_GROWTH), "customer_id"
        )
    return partials.groupBy("customer_id").agg(*customer_measures())


def _repartition_with_salt(df: DataFrame, growth: int) -> DataFrame:
    """Repartition by customer and a salt column (``lane``) derived from the order id, to mitigate skew."""
    num_salts = math.ceil(estimate_task_count(df, growth) / _TASKS_PER_SALT)
    return spread(
        df.withColumn("lane", partition_id_for(num_salts, "order_id")),
        "customer_id",
        "lane",
        growth=growth,
    )


def _merge_partial_aggregates(partials: DataFrame, *keys: str) -> DataFrame:
    return partials.groupBy(*keys, "category").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders")
    )


def summary_columns() -> list[Column]:
    """Return the seven published columns in schema order, cast to their declared types."""
    return [F.col(name).cast(data_type) for name, data_type in SUMMARY_TYPES.items()]


def transform(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one summary row per known customer with a valid order line. The result is evaluated lazily.

    ``avg_order_value`` is revenue per order, unrounded. ``top_category`` is the customer's highest-revenue
    category, with ties broken in ascending code point order.
    """
    return with_customer(
        compute_customer_totals(kept_lines(tables, rules)), tables["customers"]
    ).select(summary_columns())


@job
def customer_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order count, revenue, average order value and top category."""
    return transform(read_shop_tables(spark, data_dir))
