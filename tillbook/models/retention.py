"""Predict whether each customer will buy again in the next 90 days, and how much they will spend.

Both models are trained on a snapshot taken one horizon before the cutoff, so its labels are fully observed
by the cutoff. Later orders only populate the actuals that the predictions are evaluated against.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize
from tillbook.functions.measures import total_amount
from tillbook.models.regression import CUTOFF, fit_poisson, fit_logistic
from tillbook.plans.lines import DEFAULT_RULES, Rules, aggregate_valid_orders
from tillbook.registry import job
from tillbook.schemas import Tables
from tillbook.sources.parquet import read_shop_tables

HORIZON_DAYS = 90
MAX_MEAN_RATIO = 5.0

# Weight of the prior, in orders, when smoothing a customer's order value towards the shop-wide value.
_PRIOR_ORDERS = 5


def build_customer_histories(
    tables: Tables, cutoff: date, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return each known customer's history and 90-day outcomes, as of the training snapshot and as of ``cutoff``."""
    snapshot_dates = [cutoff - timedelta(HORIZON_DAYS), cutoff]
    age = F.datediff("seen_from", "order_date")
    value = F.col("order_value")
    is_past = age > 0
    is_recent = age.between(1, HORIZON_DAYS)
    is_in_horizon = age.between(1 - HORIZON_DAYS, 0)
    past_value = F.when(is_past, F.greatest(value.cast("double"), F.lit(0.0)))
    histories = (
        aggregate_valid_orders(tables, rules)
        .withColumn("seen_from", F.explode(F.lit(snapshot_dates)))
        .groupBy("customer_id", "seen_from")
        .agg(
            F.count_if(is_past).alias("past_orders"),
            F.count_if(age.between(1, 365)).alias("year_orders"),
            F.count_if(is_recent).alias("recent_orders"),
            F.min(F.when(is_past, age)).alias("days_since_last"),
            F.max(age).alias("days_since_first"),
            F.avg(past_value).alias("mean_value"),
            F.expm1(F.avg(F.log1p(past_value))).alias("geometric_value"),
            total_amount(F.when(is_recent, value)).alias("previous_revenue"),
            F.count_if(is_in_horizon).alias("coming_orders"),
            total_amount(F.when(is_in_horizon, value)).alias("actual_revenue"),
        )
        .filter(F.col("past_orders") > 0)
    )
    snapshots = materialize(
        histories.join(tables["customers"].select("customer_id"), "customer_id")
    )
    train_df, scoring_df = (
        snapshots.filter(F.col("seen_from") == day) for day in snapshot_dates
    )
    return train_df, scoring_df


def _build_features() -> list[Column]:
    """Build features for recency, frequency, tenure, and the orders expected since the last at the customer's rate."""
    recency = F.col("days_since_last")
    tenure = F.col("days_since_first")
    order_rate = F.col("past_orders") / (tenure - recency + 60)
    return [
        F.log("past_orders"),
        F.log(tenure + 30),
        *map(F.log1p, ["year_orders", "recent_orders", recency, recency * order_rate]),
    ]


def predict_repeat_purchases(
    tables: Tables, cutoff: date = CUTOFF, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each past buyer's ``probability`` of buying within 90 days of ``cutoff``, with the actual outcome."""
    train_df, scoring_df = build_customer_histories(tables, cutoff, rules)
    bought_again = (F.col("coming_orders") > 0).alias("bought_again")
    probability = fit_logistic(
        train_df, _build_features(), bought_again, untrained=F.lit(0.5)
    )
    return scoring_df.select(
        "customer_id", "past_orders", bought_again, probability.alias("probability")
    )


def forecast_revenue(
    tables: Tables,
    cutoff: date = CUTOFF,
    rules: Rules = DEFAULT_RULES,
    max_mean_ratio: float = MAX_MEAN_RATIO,
) -> DataFrame:
    """Forecast each past buyer's revenue for the 90 days from ``cutoff`` as expected orders times expected value.

    A customer's mean order value is capped at ``max_mean_ratio`` times their geometric mean, so that
    a single order at a placeholder price doesn't inflate the forecast.
    """
    train_df, scoring_df = build_customer_histories(tables, cutoff, rules)
    scoring_df = scoring_df.withColumn(
        "usual_value", F.least("mean_value", max_mean_ratio * F.col("geometric_value"))
    )
    expected_orders = fit_poisson(
        train_df,
        _build_features(),
        F.col("coming_orders"),
        untrained=F.col("recent_orders"),
    )
    weight = F.col("past_orders")
    prior_value = scoring_df.agg(
        F.expm1(F.sum(weight * F.log1p("usual_value")) / F.sum(weight))
    ).scalar()
    expected_value = (weight * F.col("usual_value") + _PRIOR_ORDERS * prior_value) / (
        weight + _PRIOR_ORDERS
    )
    predicted_revenue = (expected_orders * expected_value).alias("predicted_revenue")
    return scoring_df.select(
        "customer_id", "previous_revenue", "actual_revenue", predicted_revenue
    )


@job
def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict which customers will buy again within 90 days, to identify those at risk of churn."""
    return predict_repeat_purchases(read_shop_tables(spark, data_dir), cutoff)


@job
def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    max_mean_ratio: float = MAX_MEAN_RATIO,
) -> DataFrame:
    """Forecast each customer's revenue for the next 90 days."""
    return forecast_revenue(
        read_shop_tables(spark, data_dir), cutoff, max_mean_ratio=max_mean_ratio
    )
