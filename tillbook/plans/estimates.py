"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the number of order lines."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import total
from tillbook.plans.lines import (
    DEFAULT_RULES,
    Rules,
    kept_lines,
    aggregate_valid_orders,
    order_month,
    get_unpriced_valid_lines,
    with_customer,
)
from tillbook.registry import job
from tillbook.schemas import AMOUNT_TYPE, Tables
from tillbook.sources.parquet import read_shop_tables
from tillbook.sources.warehouse import Warehouse

SKETCH_TABLE = "monthly_buyer_sketches"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2 ** 14 registers: 16 KB per sketch at most, for a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# A frequent-items sketch with m counters over n rows has a count error of at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5


def build_buyer_sketches(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count valid order lines and build a HyperLogLog sketch of their buyers, per category and month."""
    return (
        kept_lines(tables, rules)
        .groupBy("category", order_month())
        .agg(
            F.count("*").alias("kept_lines"),
            F.hll_sketch_agg("customer_id", _HLL_BITS).alias("sketch"),
        )
    )


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month, with subtotals and a grand total.

    Rolled-up dimensions are null.
    """
    measures = [
        total("kept_lines").alias("kept_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    ]
    grouping_sets = [["category", "order_month"], ["category"], ["order_month"]]
    subtotals = sketches.groupingSets(grouping_sets, "category", "order_month").agg(
        *measures
    )
    return subtotals.unionByName(sketches.agg(*measures), allowMissingColumns=True)


def estimate_order_value_quantiles(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each city's exact order count and approximate median, 90th and 99th percentile order values."""
    estimates = F.percentile_approx(
        "order_value", list(QUANTILES.values()), _RANK_ACCURACY
    )
    orders = with_customer(aggregate_valid_orders(tables, rules), tables["customers"])
    quantile_columns = [
        estimates[index].cast(AMOUNT_TYPE).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return orders.groupBy("city").agg(F.count("*").alias("orders"), *quantile_columns)


def estimate_best_sellers(
    tables: Tables, share: float = 0.01, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every product on more than ``share`` of a month's valid order lines, and none below ``share / 2``.

    The sketch is sized for an error under ``share / 4``, and the filter threshold is midway between
    the two bounds, so both are guaranteed.
    """
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (share / 4))
    top_k = math.ceil(2 / share)
    top_products = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(top_k), F.lit(num_counters)
    )
    return (
        get_unpriced_valid_lines(tables, rules)
        .groupBy(order_month())
        .agg(F.count("*").alias("month_lines"), top_products.alias("leaders"))
        .select("*", F.inline("leaders").alias("product_id", "estimated_lines"))
        .filter(F.col("estimated_lines") > F.col("month_lines") * (0.75 * share))
        .select("order_month", "product_id", "month_lines", "estimated_lines")
    )


@job
def approx_buyers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct buyers by category and month, rolled up from small stored monthly sketches."""
    warehouse = warehouse or Warehouse.fresh(spark)
    warehouse.replace(
        SKETCH_TABLE, build_buyer_sketches(read_shop_tables(spark, data_dir))
    )
    return roll_up_buyers(warehouse.read(SKETCH_TABLE))


@job
def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per city, to complement the mean."""
    return estimate_order_value_quantiles(read_shop_tables(spark, data_dir))


@job
def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most frequently ordered products without keeping a count for every product."""
    return estimate_best_sellers(read_shop_tables(spark, data_dir))
