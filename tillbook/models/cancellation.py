"""Predict the risk that a new order will be cancelled and so drop out of reported revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize_columnar, measured
from tillbook.functions.measures import zero_if_null
from tillbook.models.regression import CUTOFF, fit_logistic
from tillbook.operators.joins import prepare_for_skew_join
from tillbook.plans.lines import DEFAULT_RULES, Rules, with_line_total
from tillbook.registry import job
from tillbook.schemas import Tables
from tillbook.sources.parquet import read_shop_tables

NEW_ACCOUNT_DAYS = 30

# Weight of the prior, in orders, when smoothing a customer's cancellation rate towards the shop-wide rate.
_PRIOR_ORDERS = 10


def _build_order_features(tables: Tables, cutoff: date, rules: Rules) -> DataFrame:
    """Return every order with its size, the account age, and the customer's order history before ``cutoff``."""
    orders = tables["orders"].withColumns(
        {"cancelled": rules.cancelled, "is_example": F.col("order_date") < cutoff}
    )
    customer_history = (
        orders.filter("is_example")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("earlier_orders"),
            F.count_if("cancelled").alias("earlier_cancelled"),
        )
    )
    accounts = customer_history.join(
        tables["customers"].select("customer_id", "registration_date"),
        "customer_id",
        "full",
    )
    order_sizes = (
        with_line_total(tables["order_items"], tables["products"], "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.when(~rules.suspicious, F.col("line_total"))).alias("value"),
        )
    )
    # Exclude each training example from its own customer's history to prevent target leakage.
    own_order = F.col("is_example").cast("int")
    own_cancellation = own_order * F.col("cancelled").cast("int")
    return (
        orders.join(prepare_for_skew_join(accounts), "customer_id", "left")
        .join(order_sizes, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "cancelled",
            "is_example",
            zero_if_null("lines").alias("lines"),
            F.greatest(F.col("value").cast("double"), F.lit(0.0)).alias("value"),
            F.greatest(F.datediff("order_date", "registration_date"), F.lit(0)).alias(
                "account_days"
            ),
            (zero_if_null("earlier_orders") - own_order).alias("other_orders"),
            (zero_if_null("earlier_cancelled") - own_cancellation).alias(
                "other_cancelled"
            ),
        )
    )


def predict_cancellations(
    tables: Tables, cutoff: date = CUTOFF, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the cancellation ``probability`` of each order on or after ``cutoff``, training on earlier orders."""
    orders, counts = measured(
        materialize_columnar,
        _build_order_features(tables, cutoff, rules),
        examples=F.count_if("is_example"),
        cancelled=F.count_if(F.col("is_example") & F.col("cancelled")),
    )
    base_rate = (counts["cancelled"] + 1) / (counts["examples"] + 2)
    customer_rate = (F.col("other_cancelled") + _PRIOR_ORDERS * base_rate) / (
        F.col("other_orders") + _PRIOR_ORDERS
    )
    features = [
        F.log(customer_rate / (1 - customer_rate)),
        F.col("lines") == 0,
        F.col("account_days") < NEW_ACCOUNT_DAYS,
        *map(F.log1p, ["lines", "value", "account_days"]),
    ]
    probability = fit_logistic(
        orders.filter("is_example"),
        features,
        F.col("cancelled"),
        untrained=F.lit(base_rate),
    )
    new_orders = orders.filter(~F.col("is_example"))
    return new_orders.select(
        "order_id", "customer_id", "cancelled", probability.alias("probability")
    )


@job
def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict which new orders will be cancelled and so drop out of reported revenue."""
    return predict_cancellations(read_shop_tables(spark, data_dir), cutoff)
