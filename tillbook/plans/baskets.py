"""Market basket analysis: association rules, frequent itemsets and centrality in the co-purchase graph."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize_columnar, measured
from tillbook.functions.measures import safe_divide
from tillbook.operators.cooccurrence import (
    compute_basket_sizes,
    find_frequent_pairs,
    find_frequent_itemsets,
    compute_item_centrality,
)
from tillbook.plans.lines import (
    DEFAULT_RULES,
    Rules,
    drop_cancelled,
    drop_suspicious,
    with_order,
)
from tillbook.registry import job
from tillbook.schemas import Tables
from tillbook.sources.parquet import read_shop_tables


def get_basket_members(
    tables: Tables, rules: Rules = DEFAULT_RULES, *order_columns: str
) -> DataFrame:
    """Materialize the distinct products on each order's kept lines as ``(basket, item)`` plus ``order_columns``."""
    items = (
        drop_suspicious(tables["order_items"], rules)
        .select("order_id", "product_id")
        .distinct()
    )
    lines = with_order(items, drop_cancelled(tables["orders"], rules))
    basket_items = lines.select(
        F.col("order_id").alias("basket"),
        F.col("product_id").alias("item"),
        *order_columns
    )
    return materialize_columnar(basket_items)


def compute_association_rules(
    basket_items: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Return the product pairs in at least ``min_orders`` baskets, with lift and confidence in both directions."""
    basket_sizes, metrics = measured(
        materialize_columnar, compute_basket_sizes(basket_items), baskets=F.count("*")
    )
    expected_count = safe_divide(
        F.col("baskets_a").cast("double") * F.col("baskets_b"),
        F.lit(metrics["baskets"]),
    )
    return find_frequent_pairs(basket_items, min_orders, sizes=basket_sizes).select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("baskets").alias("orders_both"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        safe_divide("baskets", "baskets_a").alias("confidence_a_to_b"),
        safe_divide("baskets", "baskets_b").alias("confidence_b_to_a"),
        safe_divide("baskets", expected_count).alias("lift"),
    )


def find_product_bundles(
    basket_items: DataFrame, min_orders: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Return the itemsets in at least ``min_orders`` baskets that have a support of at least 1 / ``support_divisor``."""
    basket_count = compute_basket_sizes(basket_items).count()
    return find_frequent_itemsets(
        basket_items, max(min_orders, math.ceil(basket_count / support_divisor))
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("orders"),
        safe_divide("baskets", F.lit(basket_count)).alias("support"),
    )


@job
def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are bought together, with the confidence and lift of each pair."""
    return compute_association_rules(
        get_basket_members(read_shop_tables(spark, data_dir))
    )


@job
def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size as candidates for product bundles."""
    return find_product_bundles(get_basket_members(read_shop_tables(spark, data_dir)))


@job
def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their weighted PageRank in the co-purchase graph."""
    return compute_item_centrality(
        get_basket_members(read_shop_tables(spark, data_dir))
    ).withColumnRenamed("item", "product_id")
