"""Customer reports: spending, rankings and trends over time.

Per-customer windows run on rows pre-aggregated by day, month or category, so window partition
size doesn't depend on how many orders the customer has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize
from tillbook.functions.measures import safe_divide, top_by, total_amount
from tillbook.functions.periods import month_index, month_start, quarter_start
from tillbook.operators.partitioning import lane, spread
from tillbook.operators.ranking import with_quantile_scores, top_rows_with_total
from tillbook.plans.lines import (
    DEFAULT_RULES,
    Rules,
    drop_cancelled,
    drop_suspicious,
    kept_lines,
    aggregate_valid_orders,
    get_order_months,
    order_month,
    with_customer,
    with_order,
)
from tillbook.plans.summary import (
    compute_partial_aggregates,
    customer_measures,
    summary_columns,
)
from tillbook.registry import job
from tillbook.schemas import Tables
from tillbook.sources.parquet import read_shop_tables
from tillbook.sources.warehouse import Warehouse

SNAPSHOTS_TABLE = "customer_analytics_snapshots"


def compute_category_spending(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute revenue, distinct orders, revenue share and rank per customer and category."""
    spending = (
        aggregate_valid_orders(tables, rules, by=["category"])
        .groupBy("customer_id", "category")
        .agg(total_amount("order_value").alias("revenue"), F.count("*").alias("orders"))
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("revenue"), "category"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return spending.select(
        "*",
        safe_divide("revenue", F.sum("revenue").over(total_window)).alias(
            "revenue_share"
        ),
        F.row_number().over(rank_window).alias("category_rank"),
    )


def _forward_fill_months(
    df: DataFrame, months: Column, *partition_cols: str
) -> DataFrame:
    """Forward-fill each row over ``months``, from its ``order_month`` until the next row in its window partition."""
    next_order_month = F.lead("order_month").over(
        Window.partitionBy(*partition_cols).orderBy("order_month")
    )

    def is_in_range(month: Column) -> Column:
        return (month >= F.col("order_month")) & (
            F.col("until").isNull() | (month < F.col("until"))
        )

    ranges = df.withColumns({"until": next_order_month, "months": months})
    return ranges.withColumn(
        "order_month", F.explode(F.filter("months", is_in_range))
    ).drop("until", "months")


def build_month_end_summaries(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a month-end summary snapshot for every month with orders, in a single pass over the order lines.

    Each customer's summary is computed from running totals for their active months, then
    forward-filled over months with no purchases.
    """
    partial_aggregates = compute_partial_aggregates(
        kept_lines(tables, rules).select("*", order_month()),
        "customer_id",
        "order_month",
    )
    salted_totals = (
        spread(
            partial_aggregates.withColumn("lane", lane("order_id")),
            "customer_id",
            "lane",
            growth=16,
        )
        .groupBy("customer_id", "category", "order_month", "lane")
        .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    )
    monthly = spread(salted_totals.drop("lane"), "customer_id", growth=32)
    # All salt buckets of a month get the same running totals, and only the last one is forward-filled.
    cumulative_window = Window.partitionBy("customer_id", "category").orderBy(
        "order_month"
    )
    running_totals = monthly.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("revenue", "orders")}
    )
    active_months = F.collect_set("order_month").over(Window.partitionBy("customer_id"))
    summaries = (
        _forward_fill_months(running_totals, active_months, "customer_id", "category")
        .groupBy("customer_id", "order_month")
        .agg(*customer_measures())
    )
    enriched = with_customer(summaries, tables["customers"])
    snapshots = _forward_fill_months(
        enriched, get_order_months(tables["orders"]), "customer_id"
    )
    return snapshots.select(
        F.last_day("order_month").alias("as_of"), *summary_columns()
    )


def get_top_customers(
    tables: Tables, per_city: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each city's top customers by revenue, breaking ties by lowest id. Null cities form one group."""
    revenue = (
        kept_lines(tables, rules)
        .groupBy("customer_id")
        .agg(total_amount("line_total").alias("total_revenue"))
    )
    customers = with_customer(revenue, tables["customers"])
    top_customers = top_rows_with_total(
        customers,
        group="city",
        value="total_revenue",
        key="customer_id",
        count=per_city,
    )
    share = safe_divide("total_revenue", "group_total").alias("city_share")
    return top_customers.select(
        "city",
        F.col("rank").alias("city_rank"),
        "customer_id",
        "customer_name",
        "total_revenue",
        share,
    )


def compute_rfm_scores(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute exact recency, frequency and monetary (RFM) scores from 1 to 5. Equal values get equal scores."""
    latest_order_date = tables["orders"].agg(F.max("order_date")).scalar()
    totals = (
        aggregate_valid_orders(tables, rules)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_day"),
            F.count("*").alias("total_orders"),
            total_amount("order_value").alias("total_revenue"),
        )
    )
    recency = F.datediff(latest_order_date, "last_day").alias("recency_days")
    customers = materialize(
        totals.select("customer_id", recency, "total_orders", "total_revenue")
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("total_orders"),
        "m_score": F.col("total_revenue"),
    }
    return with_quantile_scores(customers, metrics, levels=5)


def compute_cohort_retention(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute active customers, revenue and retention by registration cohort and months since registration.

    ``months_since`` is negative for orders placed before the registration month.
    """
    cohorts = tables["customers"].select(
        "customer_id", month_start("registration_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    months_since = (month_index("order_month") - month_index("cohort_month")).alias(
        "months_since"
    )
    activity = (
        kept_lines(tables, rules)
        .groupBy("customer_id", order_month())
        .agg(F.sum("line_total").alias("revenue"))
        .join(cohorts, "customer_id")
        .groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"),
            total_amount("revenue").alias("revenue"),
        )
    )
    retention = safe_divide("active_customers", "cohort_size").alias("retention")
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "revenue",
        retention,
    )


def compute_purchase_intervals(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exact mean, median and maximum gap between each repeat customer's distinct purchase dates."""
    non_empty_order_ids = (
        drop_suspicious(tables["order_items"], rules).select("order_id").distinct()
    )
    purchase_dates = (
        with_order(non_empty_order_ids, drop_cancelled(tables["orders"], rules))
        .select("customer_id", "order_date")
        .distinct()
    )
    previous_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gaps = (
        purchase_dates.withColumn("gap", F.datediff("order_date", previous_date))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
            F.avg("gap").alias("mean_gap"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
        )
    )
    return gaps.filter(F.col("purchase_days") > 1)


def compute_category_transitions(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute customer count and revenue per quarter and top-category transition.

    ``from_category`` is null if the customer made no purchase in the previous quarter.
    """
    quarters = (
        kept_lines(tables, rules)
        .groupBy(
            "customer_id",
            quarter_start("order_date").alias("quarter_start"),
            "category",
        )
        .agg(F.sum("line_total").alias("revenue"))
        .repartition("customer_id")
        .groupBy("customer_id", "quarter_start")
        .agg(
            top_by("category", "revenue").alias("to_category"),
            F.sum("revenue").alias("revenue"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("quarter_start")
    is_consecutive = F.add_months(
        F.lag("quarter_start").over(customer_window), 3
    ) == F.col("quarter_start")
    return (
        quarters.withColumn(
            "from_category",
            F.when(is_consecutive, F.lag("to_category").over(customer_window)),
        )
        .groupBy("quarter_start", "from_category", "to_category")
        .agg(F.count("*").alias("customers"), total_amount("revenue").alias("revenue"))
    )


@job
def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's spending by category, which determines their top category."""
    return compute_category_spending(read_shop_tables(spark, data_dir))


@job
def summary_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill month-end snapshots of the customer summary, one partition per snapshot."""
    warehouse = warehouse or Warehouse.fresh(spark)
    snapshots = build_month_end_summaries(read_shop_tables(spark, data_dir))
    warehouse.replace(SNAPSHOTS_TABLE, snapshots, partition_by="as_of")
    return warehouse.read(SNAPSHOTS_TABLE).select(snapshots.columns)


@job
def top_customers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's ten highest-revenue customers and their share of the city's revenue."""
    return get_top_customers(read_shop_tables(spark, data_dir))


@job
def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value, relative to all customers."""
    return compute_rfm_scores(read_shop_tables(spark, data_dir))


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention and revenue for each registration-month cohort."""
    return compute_cohort_retention(read_shop_tables(spark, data_dir))


@job
def reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time between purchases for each repeat customer."""
    return compute_purchase_intervals(read_shop_tables(spark, data_dir))


@job
def top_category_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarter-over-quarter transitions in customers' top categories."""
    return compute_category_transitions(read_shop_tables(spark, data_dir))
