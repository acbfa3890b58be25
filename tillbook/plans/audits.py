"""Audit the records that the summary's joins and filters exclude, and their revenue impact."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import (
    first_matching_label,
    zero_if_null,
    top_by,
    total,
    total_amount,
)
from tillbook.operators.joins import prepare_for_skew_join, with_match_flag
from tillbook.operators.partitioning import rebalance_by_keys
from tillbook.plans.lines import (
    DEFAULT_RULES,
    Rules,
    drop_suspicious,
    kept_lines,
    order_month,
    with_line_total,
    with_order,
)
from tillbook.registry import job
from tillbook.schemas import AMOUNT_TYPE, ORDERS, Tables
from tillbook.sources.parquet import read_shop_tables
from tillbook.sources.warehouse import Warehouse

REVIEW_TABLE = "excluded_lines"
CANDIDATE_QUANTITY_LIMITS = (5, 10, 50, 100, 500, 1000)


def compute_order_totals(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return every order, including cancelled and empty ones, with the count, units and value of its kept lines."""
    is_valid_line = F.col("line_total").isNotNull() & ~rules.suspicious
    order_metrics = (
        with_line_total(tables["order_items"], tables["products"], "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("all_lines"),
            F.count_if(is_valid_line).alias("usable_lines"),
            F.sum(F.when(is_valid_line, F.col("quantity"))).alias("units"),
            F.sum(F.when(is_valid_line, F.col("line_total"))).alias("order_value"),
        )
    )

    def zero_if_cancelled(column: str) -> Column:
        return zero_if_null(F.when(~rules.cancelled, F.col(column)))

    orders = tables["orders"].join(order_metrics, "order_id", "left")
    return orders.select(
        *ORDERS.columns,
        zero_if_null("all_lines").alias("all_lines"),
        zero_if_cancelled("usable_lines").alias("kept_lines"),
        zero_if_cancelled("units").alias("units"),
        zero_if_cancelled("order_value").cast(AMOUNT_TYPE).alias("order_value"),
        (zero_if_cancelled("usable_lines") > 0).alias("counted"),
    )


def find_excluded_lines(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return filtered-out lines with a matching order and product, flagging whether the order is still counted."""
    items = with_line_total(tables["order_items"], tables["products"])
    excluded = with_order(items, tables["orders"]).filter(
        rules.cancelled | rules.suspicious
    )
    excluded = with_match_flag(
        prepare_for_skew_join(excluded),
        drop_suspicious(items, rules),
        "order_id",
        "has_usable_line",
    )
    reasons = {"both": rules.cancelled & rules.suspicious, "cancelled": rules.cancelled}
    return excluded.select(
        "item_id",
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "line_total",
        first_matching_label(reasons, otherwise="suspicious_quantity").alias("reason"),
        (~rules.cancelled & F.col("has_usable_line")).alias("order_survives"),
    )


def reconcile_revenue(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Total all source lines by month and bucket: ``unmatched``, ``cancelled``, ``suspicious_quantity`` or ``kept``."""
    order_subtotals = (
        with_line_total(tables["order_items"], tables["products"], "left")
        .withColumns(
            {
                "known_product": F.col("line_total").isNotNull(),
                "suspicious": rules.suspicious,
            }
        )
        .groupBy("order_id", "known_product", "suspicious")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("line_total").alias("amount"),
        )
    )
    customers = tables["customers"].select(
        "customer_id", F.lit(True).alias("known_customer")
    )
    orders = tables["orders"].join(customers, "customer_id", "left")
    bucket_conditions = {
        "unmatched": ~F.col("known_product") | F.col("known_customer").isNull(),
        "cancelled": rules.cancelled,
        "suspicious_quantity": F.col("suspicious"),
    }
    return (
        with_order(order_subtotals, orders, "left")
        .groupBy(
            order_month(),
            first_matching_label(bucket_conditions, otherwise="kept").alias("bucket"),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("units").alias("units"),
            total_amount("amount").alias("amount"),
        )
    )


def find_excluded_customers(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the customers with no kept lines, each with the first exclusion reason that applies."""
    activity = (
        compute_order_totals(tables, rules)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders_placed"),
            F.bool_and(rules.cancelled).alias("all_cancelled"),
            F.bool_and(rules.cancelled | (F.col("all_lines") == 0)).alias("no_lines"),
            F.count_if("counted").alias("counted_orders"),
        )
    )
    reasons = {
        "no_orders": F.col("orders_placed").isNull(),
        "all_cancelled": F.col("all_cancelled"),
        "no_lines": F.col("no_lines"),
    }
    excluded = (
        tables["customers"]
        .join(activity, "customer_id", "left")
        .filter(zero_if_null("counted_orders") == 0)
    )
    return excluded.select(
        "customer_id",
        "customer_name",
        "city",
        "registration_date",
        zero_if_null("orders_placed").alias("orders_placed"),
        first_matching_label(reasons, otherwise="all_lines_dropped").alias("reason"),
    )


def _compute_metrics_per_limit(
    tables: Tables, limits: Sequence[int], rules: Rules
) -> DataFrame:
    """Compute each customer's ``lines_<i>``, ``orders_<i>``, ``revenue_<i>`` and ``top_<i>`` under the i-th limit.

    The lines are scanned once and pre-aggregated by tier, the lowest limit that their quantity satisfies.
    The metrics for all limits are then computed from each customer's sorted rows.
    """

    def assign_tier(quantity_col: str) -> Column:
        return F.coalesce(
            *(F.when(F.col(quantity_col) <= limit, limit) for limit in sorted(limits))
        ).alias("tier")

    lines = kept_lines(tables, replace(rules, quantity_limit=max(limits)))
    lines = rebalance_by_keys(lines, "customer_id").select("*", assign_tier("quantity"))
    is_order_level = F.grouping("category") == 1
    grouping_sets = [["customer_id", "category", "tier"], ["customer_id", "order_id"]]
    aggregated = lines.groupingSets(
        grouping_sets, "customer_id", "category", "tier", "order_id"
    ).agg(
        F.min("quantity").alias("least_quantity"),
        F.when(~is_order_level, F.count("*")).alias("lines"),
        is_order_level.cast("bigint").alias("orders"),
        F.when(~is_order_level, F.sum("line_total")).alias("revenue"),
    )
    metric_cols = ("lines", "orders", "revenue")
    tier_totals = aggregated.groupBy(
        "customer_id", "category", assign_tier("least_quantity")
    ).agg(*(F.sum(metric).alias(metric) for metric in metric_cols))
    tier_window = Window.partitionBy("customer_id", "category").orderBy("tier")
    cumulative = tier_totals.repartition("customer_id").withColumns(
        {
            "so_far": F.sum("revenue").over(tier_window),
            "next_tier": F.lead("tier").over(tier_window),
        }
    )
    agg_exprs = []
    for index, limit in enumerate(limits):
        is_within_limit = F.col("tier") <= limit
        is_highest_tier = is_within_limit & (
            F.col("next_tier").isNull() | (F.col("next_tier") > limit)
        )
        agg_exprs += [
            F.sum(F.when(is_within_limit, F.col(metric))).alias(f"{metric}_{index}")
            for metric in metric_cols
        ]
        agg_exprs.append(
            top_by("category", F.when(is_highest_tier, F.col("so_far"))).alias(
                f"top_{index}"
            )
        )
    return cumulative.groupBy("customer_id").agg(*agg_exprs)


def compare_limits(
    tables: Tables,
    limits: Sequence[int] = CANDIDATE_QUANTITY_LIMITS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the summary totals under each quantity limit, and count top category changes from the baseline."""
    all_limits = list(dict.fromkeys([rules.quantity_limit, *limits]))
    customer_metrics = _compute_metrics_per_limit(tables, all_limits, rules).join(
        tables["customers"].select("customer_id"), "customer_id"
    )
    totals = [
        F.struct(
            F.lit(all_limits[index]).alias("quantity_limit"),
            total(f"lines_{index}").alias("kept_lines"),
            total(f"orders_{index}").alias("orders"),
            F.count(f"lines_{index}").alias("customers"),
            total_amount(f"revenue_{index}").alias("revenue"),
            F.count_if(F.col(f"top_{index}") != F.col("top_0")).alias(
                "top_category_changes"
            ),
        )
        for index in map(all_limits.index, limits)
    ]
    return customer_metrics.agg(F.array(*totals).alias("totals")).select(
        F.inline("totals")
    )


@job
def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's value and flag whether it counts toward its customer's order count and average."""
    return compute_order_totals(read_shop_tables(spark, data_dir))


@job
def excluded_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write cancelled and suspicious-quantity lines to the review table, with the reason and excluded revenue."""
    warehouse = warehouse or Warehouse.fresh(spark)
    warehouse.replace(
        REVIEW_TABLE, find_excluded_lines(read_shop_tables(spark, data_dir))
    )
    return warehouse.read(REVIEW_TABLE)


@job
def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gross revenue to reported revenue by month, accounting for every source line."""
    return reconcile_revenue(read_shop_tables(spark, data_dir))


@job
def customers_not_in_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers excluded from the summary, with the reason for each."""
    return find_excluded_customers(read_shop_tables(spark, data_dir))


@job
def quantity_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the summary would change under different suspicious-quantity limits."""
    return compare_limits(read_shop_tables(spark, data_dir))
