"""Detect data entry errors that distort the summary: quantity outliers, duplicate orders and duplicate accounts."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize, materialize_columnar, measured
from tillbook.operators.constraints import later_holders
from tillbook.operators.frames import union_all
from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import prepare_for_skew_join, with_match_flag
from tillbook.operators.profiling import fingerprint
from tillbook.operators.ranking import compute_quartiles
from tillbook.plans.lines import DEFAULT_RULES, Rules, drop_cancelled, with_order
from tillbook.registry import job
from tillbook.schemas import Tables
from tillbook.sources.parquet import read_shop_tables

FENCE_SPREADS = 3


def find_quantity_outliers(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the lines whose quantity exceeds their product's upper fence, Q3 + 3 * max(IQR, 1)."""
    iqr = F.greatest(F.lit(1), F.col("q3").cast("bigint") - F.col("q1"))
    fences = compute_quartiles(items, "product_id", "quantity").withColumn(
        "fence", F.col("q3") + FENCE_SPREADS * iqr
    )
    outliers = items.join(prepare_for_skew_join(fences), "product_id").filter(
        F.col("quantity") > F.col("fence")
    )
    over_limit = rules.suspicious.alias("over_limit")
    return outliers.select(
        "item_id", "product_id", "quantity", "q1", "q3", "fence", over_limit
    )


def find_duplicate_orders(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return orders that duplicate another's customer, date and lines, with the lowest id as ``first_order_id``.

    Candidates are found by fingerprinting the lines, which avoids collecting each order's lines or comparing
    orders pairwise. Each candidate is then compared line by line with the first order in its group.
    Fingerprint collisions are regrouped among themselves and checked again, so the result is exact.
    """
    items = tables["order_items"].select("order_id", "product_id", "quantity")
    order_fingerprints = items.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        fingerprint("product_id", "quantity").alias("fingerprint"),
    )
    match_keys = ["customer_id", "order_date", "line_count", "fingerprint"]
    orders = with_order(order_fingerprints, drop_cancelled(tables["orders"], rules))
    unresolved = materialize_columnar(orders.select("order_id", *match_keys))
    duplicate_dfs = []
    while True:
        candidates = materialize_columnar(
            later_holders(unresolved, match_keys, "order_id", "first_order_id")
        )
        compared = with_match_flag(
            candidates, _find_line_differences(candidates, items), "order_id", "differs"
        )
        compared, metrics = measured(
            materialize, compared, differing=F.count_if("differs")
        )
        duplicate_dfs.append(compared.filter(~F.col("differs")))
        if not metrics["differing"]:
            return union_all(duplicate_dfs).select(
                "order_id", "first_order_id", "customer_id", "order_date", "line_count"
            )
        unresolved = compared.filter("differs").select(unresolved.columns)


def _find_line_differences(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Return the lines whose occurrence counts differ between a candidate and the first order in its group."""
    candidate_orders = candidates.select(
        "order_id", F.col("order_id").alias("holder"), F.lit(1).alias("sign")
    )
    first_orders = candidates.select(
        "order_id", F.col("first_order_id").alias("holder"), F.lit(-1).alias("sign")
    )
    return (
        candidate_orders.unionByName(first_orders)
        .join(items.withColumnRenamed("order_id", "holder"), "holder")
        .groupBy("order_id", "product_id", "quantity")
        .agg(F.sum("sign").alias("surplus"))
        .filter(F.col("surplus") != 0)
    )


def _normalize_text(name: str) -> Column:
    """Trim spaces and lowercase ASCII letters only, returning null if the result is empty."""
    return F.nullif(
        F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase),
        F.lit(""),
    )


def group_duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Assign every account to a connected component of accounts matching on email, or on name and city.

    Accounts that share a match key are linked only to the lowest id among them, rather than pairwise.
    """
    match_keys = F.array(
        F.struct(_normalize_text("email").alias("text"), F.lit("").alias("place")),
        F.struct(
            _normalize_text("customer_name").alias("text"),
            _normalize_text("city").alias("place"),
        ),
    )
    account_keys = customers.select(
        F.col("customer_id").alias("a"), F.inline(match_keys)
    ).dropna()
    components = connected_components(
        later_holders(account_keys, ["text", "place"], "a", "b")
    ).toDF("customer_id", "root")
    accounts = customers.join(components, "customer_id", "left").withColumn(
        "group_id", F.coalesce("root", "customer_id")
    )
    groups = accounts.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.min("registration_date").alias("first_registered"),
    )
    return accounts.join(prepare_for_skew_join(groups), "group_id").select(
        "customer_id", *groups.columns
    )


@job
def quantity_outliers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely quantity entry errors from each product's distribution, including those below the fixed limit."""
    return find_quantity_outliers(read_shop_tables(spark, data_dir)["order_items"])


@job
def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders submitted under different ids, which inflate order counts and revenue."""
    return find_duplicate_orders(read_shop_tables(spark, data_dir))


@job
def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same person by matching transitively on email, or on name and city."""
    return group_duplicate_accounts(read_shop_tables(spark, data_dir)["customers"])
