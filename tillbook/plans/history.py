"""Reports built from the change logs: SCD Type 2 customer history, historical prices and summary diffs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import first_matching_label, total_amount
from tillbook.functions.periods import ceil_to_utc_day, month_start
from tillbook.operators.changes import (
    VERSION_COLUMNS,
    is_delete,
    get_latest_changes,
    build_scd2_history,
)
from tillbook.operators.joins import prepare_for_skew_join
from tillbook.plans.lines import DEFAULT_RULES, Rules, kept_lines, get_order_months
from tillbook.plans.refresh import apply_change_logs
from tillbook.plans.summary import transform
from tillbook.registry import job
from tillbook.schemas import CUSTOMERS, Tables
from tillbook.sources.parquet import read_change_logs, read_shop_tables
from tillbook.sources.warehouse import Warehouse

HISTORY_TABLE = "customer_history"

# The average is derived from revenue and order count, so it isn't compared.
COMPARED_COLUMNS = (
    "customer_name",
    "city",
    "total_orders",
    "total_revenue",
    "top_category",
)


def compare_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the customers ``added``, ``removed`` or ``changed`` between two summaries, using null-safe equality."""

    def pack_columns(summary: DataFrame, struct_name: str) -> DataFrame:
        return summary.select(
            "customer_id", F.struct(*COMPARED_COLUMNS).alias(struct_name)
        )

    before, after = F.col("old"), F.col("new")
    change_types = {"added": before.isNull(), "removed": after.isNull()}
    changed_columns = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in COMPARED_COLUMNS
    ]
    joined = pack_columns(old, "old").join(
        pack_columns(new, "new"), "customer_id", "full"
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        "customer_id",
        first_matching_label(change_types, otherwise="changed").alias("difference"),
        F.when(
            before.isNotNull() & after.isNotNull(), F.concat_ws(",", *changed_columns)
        ).alias("changed_columns"),
        before["total_revenue"].alias("old_revenue"),
        after["total_revenue"].alias("new_revenue"),
    )


def build_price_periods(product_log: DataFrame) -> DataFrame:
    """Return each logged ``past_price`` with its effective date range, evaluated at 00:00 UTC.

    ``first_day`` is inclusive. ``end_day`` is exclusive, or null for an open-ended period.
    Only the latest change per day is kept, so even a frequently updated product has at most one row per day.
    """
    changes = product_log.filter(~is_delete()).select(
        "product_id",
        ceil_to_utc_day("changed_at").alias("first_day"),
        F.col("unit_price").alias("past_price"),
        *VERSION_COLUMNS,
    )
    end_day = F.lead("first_day").over(
        Window.partitionBy("product_id").orderBy("first_day")
    )
    return (
        get_latest_changes(changes, "product_id", "first_day")
        .drop(*VERSION_COLUMNS)
        .withColumn("end_day", end_day)
    )


def compare_current_and_historical_revenue(
    tables: Tables, product_log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's revenue at current prices and at the prices in effect on each order date.

    Price periods are exploded by month, so the range join compares a line with only that month's prices
    rather than the product's full history. Orders before the first logged price fall back to the current price.
    """

    def ends_after(day: Column) -> Column:
        return F.col("end_day").isNull() | (F.col("end_day") > day)

    covered_months = F.filter(
        "months", lambda month: (month >= month_start("first_day")) & ends_after(month)
    )
    periods = (
        build_price_periods(product_log)
        .withColumn("months", get_order_months(tables["orders"]))
        .select(
            F.col("product_id").alias("priced_id"),
            F.explode(covered_months).alias("month"),
            "first_day",
            "end_day",
            "past_price",
        )
    )
    join_conditions = [
        F.col("product_id") == F.col("priced_id"),
        month_start("order_date") == F.col("month"),
        F.col("order_date") >= F.col("first_day"),
        ends_after(F.col("order_date")),
    ]
    lines = kept_lines(tables, rules).join(
        prepare_for_skew_join(periods), join_conditions, "left"
    )
    return lines.groupBy("customer_id").agg(
        total_amount("line_total").alias("present_revenue"),
        total_amount(F.col("quantity") * F.coalesce("past_price", "unit_price")).alias(
            "past_revenue"
        ),
        F.count_if(F.col("past_price") != F.col("unit_price")).alias("repriced_lines"),
    )


@job
def summary_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the summary before and after applying the change logs, and return the customers that differ."""
    tables = read_shop_tables(spark, data_dir)
    return compare_summaries(
        transform(tables),
        transform(apply_change_logs(tables, read_change_logs(spark, data_dir))),
    )


@job
def customer_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's name and city, with a validity period per version."""
    warehouse = warehouse or Warehouse.fresh(spark)
    customers = read_shop_tables(spark, data_dir)["customers"]
    changes = read_change_logs(spark, data_dir)["customers"]
    warehouse.replace(
        HISTORY_TABLE,
        build_scd2_history(
            customers, changes, CUSTOMERS.key, ["customer_name", "city"]
        ),
    )
    return warehouse.read(HISTORY_TABLE)


@job
def revenue_at_order_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's revenue at both order-date prices and current prices."""
    return compare_current_and_historical_revenue(
        read_shop_tables(spark, data_dir), read_change_logs(spark, data_dir)["products"]
    )
