"""Recommend new products to each customer, based on which products are bought consecutively.

This is the item-based model of Deshpande and Karypis, "Item-Based Top-N Recommendation Algorithms" (2004).
Each purchase is paired only with the customer's previous and next one, so training is linear in the number of
order lines, however large an order or a customer is. There is no minimum support or confidence.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize_columnar
from tillbook.functions.measures import zero_if_null
from tillbook.models.regression import CUTOFF
from tillbook.operators.joins import prepare_for_skew_join
from tillbook.operators.ordering import OrderedFrame, following, with_serial_ids
from tillbook.operators.partitioning import (
    spread,
    estimate_task_count,
    partition_id_for,
)
from tillbook.plans.lines import (
    DEFAULT_RULES,
    Rules,
    drop_cancelled,
    drop_suspicious,
    filter_orders_before,
    with_order,
)
from tillbook.registry import job
from tillbook.schemas import Tables
from tillbook.sources.parquet import read_shop_tables

_AFFINITY = "decimal(8,7)"
_RANKS_PER_ROW = 1024
# Customers with more signals than this are scored across several tasks. Every other customer uses a single task.
_EVIDENCE_IN_ONE_TASK = 200_000


@dataclass(frozen=True)
class RecommenderConfig:
    """Model hyperparameters and the number of recommendations per customer."""

    offers: int = 10
    companions: int = 20
    """Number of nearest neighbours kept per product. Scoring processes this many signals for
    each product that a customer has bought."""
    prior_purchases: int = 10
    """Pseudo-count added to each product's sales to shrink its affinities towards zero."""


def _top_n_per_group(
    df: DataFrame, count: int, group: list[str], score_col: str, tie_break_col: str
) -> DataFrame:
    """Keep the top ``count`` rows per group. Spark also applies the limit before the shuffle, which avoids skew."""
    rank = F.row_number().over(
        Window.partitionBy(*group).orderBy(F.desc(score_col), tie_break_col)
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= count)


def find_similar_products(
    purchases: OrderedFrame, sales: DataFrame, model: RecommenderConfig
) -> DataFrame:
    """Return each product's nearest neighbours (``companion``), with a decimal ``affinity`` for deterministic sums."""
    transitions = purchases.annotate(
        ["customer_id"], next=following("product_id")
    ).filter("product_id != next")
    pairs = transitions.select(
        F.least("product_id", "next").alias("a"),
        F.greatest("product_id", "next").alias("b"),
    )
    pair_counts = spread(pairs, "a", "b", growth=8).groupBy("a", "b").count()
    symmetric_counts = pair_counts.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("product_id", "companion"), "count"
    )
    affinity = (
        (F.col("count") / (F.col("sales") + model.prior_purchases))
        .cast(_AFFINITY)
        .alias("affinity")
    )
    neighbours = _top_n_per_group(
        symmetric_counts, model.companions, ["product_id"], "count", "companion"
    )
    return neighbours.join(sales, "product_id").select(
        "product_id", "companion", affinity
    )


def _get_popular_candidates(
    customers: DataFrame, sales_ranking: DataFrame, num_offers: int
) -> DataFrame:
    """Return enough best sellers per customer to include ``num_offers`` products they haven't bought.

    Lower-ranked products can't be recommended on popularity alone, so pruning them doesn't change the result.
    """
    depths = customers.select(
        "customer_id", (F.col("products") + num_offers).alias("depth")
    )
    # Explode in two stages so that a customer who has bought most of the catalogue is spread across tasks.
    rank_chunks = depths.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW)))
    )
    last_rank = F.least(F.col("first") + _RANKS_PER_ROW - 1, "depth")
    ranks = prepare_for_skew_join(rank_chunks).withColumn(
        "place", F.explode(F.sequence("first", last_rank))
    )
    return ranks.join(sales_ranking, "place").select(
        "customer_id", "product_id", "sales"
    )


def _build_signal(
    product_col: str, sales: Column | None = None, affinity: Column | None = None
) -> Column:
    """Build a scoring signal struct for a product. Null ``sales`` marks a product the customer has already bought."""
    fields = [
        F.lit(sales).cast("bigint").alias("sales"),
        F.lit(affinity).cast(_AFFINITY).alias("affinity"),
    ]
    return F.struct(F.col(product_col).alias("product_id"), *fields)


def _build_product_signals(companions: DataFrame, sales: DataFrame) -> DataFrame:
    """For each ``bought`` product, collect one signal per neighbour into the ``clues`` array."""
    neighbour_sales = companions.join(sales.toDF("companion", "sales"), "companion")
    signals = F.collect_list(
        _build_signal("companion", F.col("sales"), F.col("affinity"))
    )
    return neighbour_sales.groupBy(F.col("product_id").alias("bought")).agg(
        signals.alias("clues")
    )


def _build_customer_signals(
    purchased: DataFrame,
    best_sellers: DataFrame,
    product_signals: DataFrame,
    num_partitions: int,
    *partition_cols: str,
) -> DataFrame:
    """Return one row per customer and signal. A product's signals are shuffled once per ``task``, then exploded."""
    partition_id = partition_id_for(num_partitions, *partition_cols).alias("task")
    buyers = purchased.groupBy(partition_id, "product_id").agg(
        F.collect_list("customer_id").alias("customers")
    )
    affinity_signals = spread(buyers, "product_id", growth=64).join(
        product_signals, F.col("product_id") == F.col("bought"), "left"
    )
    popularity_signals = best_sellers.select(
        partition_id,
        F.array("customer_id"),
        F.array(_build_signal("product_id", F.col("sales"))),
    )
    with_purchase_marker = F.array_append(
        F.coalesce("clues", F.array()), _build_signal("product_id")
    )
    partitioned = (
        affinity_signals.select(
            "task", "customers", with_purchase_marker.alias("clues")
        )
        .union(popularity_signals)
        .repartitionById(num_partitions, "task")
    )
    per_customer = partitioned.select(
        "task", F.explode("customers").alias("customer_id"), "clues"
    )
    return per_customer.select("task", "customer_id", F.inline("clues"))


def _rank_recommendations(
    signals: DataFrame, customer_keys: list[str], total_sales: int, num_offers: int
) -> DataFrame:
    score = (
        zero_if_null(F.sum("affinity")).cast("double") + F.max("sales") / total_sales
    )
    is_new = F.bool_and(F.col("sales").isNotNull())
    scored = signals.groupBy(*customer_keys, "product_id").agg(
        score.alias("score"), is_new.alias("is_new")
    )
    top_products = _top_n_per_group(
        scored.filter("is_new"), num_offers, customer_keys, "score", "product_id"
    )
    return top_products.select(
        "customer_id", F.col("rank").alias("offer_rank"), "product_id", "score"
    )


def recommend(
    tables: Tables,
    cutoff: date = CUTOFF,
    model: RecommenderConfig = RecommenderConfig(),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each customer's top ``model.offers`` products not bought before ``cutoff``, or all if fewer exist.

    A product's score is its summed affinity to the customer's purchased products, plus its share of total sales.
    """
    orders = drop_cancelled(filter_orders_before(tables, cutoff)["orders"], rules)
    sort_cols = ["customer_id", "order_date", "order_id", "item_id"]
    lines = with_order(drop_suspicious(tables["order_items"], rules), orders).select(
        *sort_cols, "product_id"
    )
    purchases = OrderedFrame.by(lines, *sort_cols, store=materialize_columnar)
    sales = materialize_columnar(
        purchases.rows.groupBy("product_id").agg(F.count("*").alias("sales"))
    )
    purchased = materialize_columnar(
        purchases.rows.select("customer_id", "product_id").distinct()
    )
    product_signals = materialize_columnar(
        _build_product_signals(find_similar_products(purchases, sales, model), sales)
    )
    sales_ranking = with_serial_ids(sales, "place", [F.desc("sales"), "product_id"])
    customers = materialize_columnar(
        purchased.groupBy("customer_id").agg(F.count("*").alias("products"))
    )
    hot_customers = materialize_columnar(
        customers.filter(F.col("products") * model.companions > _EVIDENCE_IN_ONE_TASK)
    )
    num_partitions = estimate_task_count(purchased, growth=12 * (model.companions + 1))
    total_sales = max(purchases.rows.count(), 1)

    def build_signals(join_type: str, *partition_cols: str) -> DataFrame:
        best_sellers = _get_popular_candidates(
            customers.join(hot_customers, "customer_id", join_type),
            sales_ranking,
            model.offers,
        )
        return _build_customer_signals(
            purchased.join(hot_customers, "customer_id", join_type),
            best_sellers,
            product_signals,
            num_partitions,
            *partition_cols,
        )

    recommendations = _rank_recommendations(
        build_signals("left_anti", "customer_id"),
        ["task", "customer_id"],
        total_sales,
        model.offers,
    )
    if hot_customers.isEmpty():
        return recommendations
    hot_customer_signals = build_signals("left_semi", "customer_id", "product_id")
    return recommendations.union(
        _rank_recommendations(
            hot_customer_signals, ["customer_id"], total_sales, model.offers
        )
    )


@job
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    companions: int = RecommenderConfig.companions,
) -> DataFrame:
    """Recommend ten new products to each customer based on past purchases."""
    return recommend(
        read_shop_tables(spark, data_dir),
        cutoff,
        RecommenderConfig(companions=companions),
    )
