"""Revenue reports by city, category, product and time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize_columnar
from tillbook.functions.measures import (
    first_matching_label,
    zero_if_null,
    safe_divide,
    total_amount,
)
from tillbook.operators.ordering import OrderedFrame, running_sum
from tillbook.operators.partitioning import rebalance_by_keys
from tillbook.plans.lines import (
    DEFAULT_RULES,
    Rules,
    kept_lines,
    order_month,
    get_unpriced_valid_lines,
    with_customer,
)
from tillbook.registry import job
from tillbook.schemas import AMOUNT_TYPE, ORDER_STATUSES, Tables
from tillbook.sources.parquet import read_shop_tables
from tillbook.sources.warehouse import Warehouse

ORDER_LINES_TABLE = "order_lines"
TRAILING_DAYS = 28

# Bit value added to rollup_level when a dimension is rolled up.
ROLLUP_LEVELS = {"city": 4, "category": 2, "order_month": 1}

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def denormalize_lines(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the valid order lines of known customers, joined to all reporting dimensions."""
    return with_customer(kept_lines(tables, rules), tables["customers"]).select(
        "item_id",
        "order_id",
        "order_date",
        order_month(),
        "status",
        "customer_id",
        "customer_name",
        "city",
        "product_id",
        "category",
        "quantity",
        "unit_price",
        "line_total",
    )


def _with_subtotals(
    df: DataFrame, dimension: str, keys: list[str], measures: list[Column]
) -> DataFrame:
    """Aggregate by ``keys`` both with and without ``dimension``, and mark the subtotals in ``rollup_level``."""
    keys = ["rollup_level", *keys]
    subtotal = F.grouping(dimension).alias("subtotal")
    grouped = df.groupingSets([[*keys, dimension], keys], *keys, dimension).agg(
        subtotal, *measures
    )
    return grouped.withColumn(
        "rollup_level",
        F.col("rollup_level") + F.col("subtotal") * ROLLUP_LEVELS[dimension],
    )


def build_revenue_cube(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute revenue and exact distinct order and customer counts for every subset of city, category and month.

    A plain cube with two distinct counts would expand each line 24 times. Since an order has one
    month and a customer has one city, the dimensions can be rolled up one at a time as the grain
    coarsens from order to customer to city, turning each distinct count into a plain count.
    Each rollup doubles its input rows, so it runs in a separate stage, partitioned by customer.
    """
    lines = kept_lines(tables, rules).withColumns(
        {
            "order_month": order_month(),
            "revenue": F.col("line_total"),
            "rollup_level": F.lit(0),
        }
    )
    revenue = total_amount("revenue").alias("revenue")
    customer_measures = [revenue, F.count("*").alias("orders")]
    cube_measures = [
        revenue,
        F.sum("orders").alias("orders"),
        F.count("*").alias("customers"),
    ]

    lines = rebalance_by_keys(lines, "customer_id")
    orders = _with_subtotals(
        lines, "category", ["customer_id", "order_month", "order_id"], [revenue]
    )
    orders = rebalance_by_keys(orders, "customer_id")
    customers = _with_subtotals(
        orders, "order_month", ["customer_id", "category"], customer_measures
    )
    with_city = with_customer(customers, tables["customers"])
    cube = _with_subtotals(
        with_city, "city", ["category", "order_month"], cube_measures
    )
    average = safe_divide("revenue", "orders").alias("avg_order_value")
    return cube.select(
        "rollup_level",
        "city",
        "category",
        "order_month",
        "revenue",
        "orders",
        "customers",
        average,
    )


def rank_products(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each product's sales, rank within its category, cumulative share of total revenue and ABC class."""
    sales = (
        get_unpriced_valid_lines(tables, rules)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )
    products = (
        tables["products"]
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            "category",
            zero_if_null("units").alias("units"),
            (zero_if_null("units") * F.col("unit_price"))
            .cast(AMOUNT_TYPE)
            .alias("revenue"),
            zero_if_null("buyers").alias("buyers"),
        )
    )
    by_revenue_desc = OrderedFrame.by(products, F.desc("revenue"), "product_id")
    ranked = by_revenue_desc.annotate(["category"], category_rank=running_sum(F.lit(1)))
    ranked = OrderedFrame(ranked).annotate(revenue_so_far=running_sum("revenue"))
    ranked = ranked.withColumn(
        "all_revenue", by_revenue_desc.rows.agg(total_amount("revenue")).scalar()
    )
    preceding_revenue = (F.col("revenue_so_far") - F.col("revenue")).cast(AMOUNT_TYPE)
    classes = {
        name: preceding_revenue * 100 < F.col("all_revenue") * pct
        for name, pct in ABC_PERCENTAGES.items()
    }
    return ranked.select(
        *products.columns,
        "category_rank",
        safe_divide("revenue_so_far", "all_revenue").alias("cumulative_share"),
        first_matching_label(classes, otherwise="C").alias("abc_class"),
    )


def compute_trailing_revenue(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute daily revenue per category, with trailing 28-day revenue, exact distinct buyers and growth.

    Buyers are counted with a running sum instead of collected into sets. A buyer is added on a purchase
    with no earlier one in the window, and removed after 28 days without another.
    Each window partition holds at most one row per calendar day.
    """
    purchases = (
        kept_lines(tables, rules)
        .groupBy("category", "customer_id", F.unix_date("order_date").alias("day"))
        .agg(F.sum("line_total").alias("revenue"))
    )
    buyer_window = Window.partitionBy("category", "customer_id").orderBy("day")

    def is_outside_window(adjacent_day: Column) -> Column:
        return F.coalesce(
            F.abs(adjacent_day.over(buyer_window) - F.col("day")) >= TRAILING_DAYS,
            F.lit(True),
        )

    daily = (
        purchases.withColumns(
            {
                "enters": is_outside_window(F.lag("day")),
                "pauses": is_outside_window(F.lead("day")),
            }
        )
        .groupBy("category", "day")
        .agg(
            total_amount("revenue").alias("revenue"),
            *(F.count_if(name).alias(name) for name in ("enters", "pauses")),
        )
    )

    def sum_over_range(col_name: str, start: int, end: int) -> Column:
        return F.sum(col_name).over(
            Window.partitionBy("category").orderBy("day").rangeBetween(start, end)
        )

    trailing_revenue = sum_over_range("revenue", 1 - TRAILING_DAYS, 0)
    prior_period_revenue = sum_over_range(
        "revenue", 1 - 2 * TRAILING_DAYS, -TRAILING_DAYS
    )
    buyers_added = sum_over_range("enters", Window.unboundedPreceding, 0)
    buyers_removed = zero_if_null(
        sum_over_range("pauses", Window.unboundedPreceding, -TRAILING_DAYS)
    )
    return daily.select(
        "category",
        F.date_from_unix_date("day").alias("order_date"),
        "revenue",
        trailing_revenue.cast(AMOUNT_TYPE).alias("revenue_28d"),
        (buyers_added - buyers_removed).alias("buyers_28d"),
        safe_divide(trailing_revenue, prior_period_revenue).alias("growth_ratio"),
    )


def count_orders_by_status(tables: Tables) -> DataFrame:
    """Count known customers' orders by city, month and status. Unrecognized statuses count only toward ``orders``."""
    status_counts = [
        F.count_if(F.col("status") == status).alias(status) for status in ORDER_STATUSES
    ]
    orders = with_customer(tables["orders"], tables["customers"])
    counts = orders.groupBy("city", order_month()).agg(
        F.count("*").alias("orders"), *status_counts
    )
    return counts.withColumn("cancellation_rate", safe_divide("cancelled", "orders"))


def build_revenue_bridge(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate customer count and current and previous month's revenue by month and ``movement``.

    An active customer is classified as ``new``, ``returned`` (after a gap), ``grew``, ``shrank`` or ``steady``.
    They are ``lapsed`` in the first inactive month that follows, unless it falls after the end of the data.
    """
    monthly = (
        kept_lines(tables, rules)
        .groupBy("customer_id", order_month())
        .agg(F.sum("line_total").alias("revenue"))
    )
    active = materialize_columnar(
        monthly.join(tables["customers"], "customer_id", "left_semi")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    month = F.col("order_month")
    revenue = F.col("revenue")
    previous_revenue = F.col("previous")
    movements = {
        "new": F.col("before").isNull(),
        "returned": previous_revenue.isNull(),
        "grew": revenue > previous_revenue,
        "shrank": revenue < previous_revenue,
    }
    lapses_next_month = ~F.col("after").eqNullSafe(F.add_months(month, 1)) & (
        month < active.agg(F.max(month)).scalar()
    )

    def build_movement(*values: Column) -> Column:
        names = ["order_month", "movement", "previous", "revenue"]
        return F.struct(*(value.alias(name) for value, name in zip(values, names)))

    active_row = build_movement(
        month,
        first_matching_label(movements, otherwise="steady"),
        previous_revenue,
        revenue,
    )
    lapsed_row = F.when(
        F.col("lapses"),
        build_movement(F.add_months(month, 1), F.lit("lapsed"), revenue, F.lit(None)),
    )
    return (
        active.withColumns(
            {
                "before": F.lag(month).over(customer_window),
                "after": F.lead(month).over(customer_window),
            }
        )
        .withColumn(
            "previous",
            F.when(
                F.add_months("before", 1) == month, F.lag(revenue).over(customer_window)
            ),
        )
        .withColumn("lapses", lapses_next_month)
        .select(F.inline(F.array_compact(F.array(active_row, lapsed_row))))
        .groupBy("order_month", "movement")
        .agg(
            F.count("*").alias("customers"),
            total_amount(previous_revenue).alias("previous_revenue"),
            total_amount(revenue).alias("revenue"),
        )
    )


@job
def order_lines_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write valid, priced order lines to a denormalized table, partitioned by month, for downstream reports."""
    warehouse = warehouse or Warehouse.fresh(spark)
    lines = denormalize_lines(read_shop_tables(spark, data_dir))
    warehouse.replace(ORDER_LINES_TABLE, lines, partition_by="order_month")
    return warehouse.read(ORDER_LINES_TABLE).select(lines.columns)


@job
def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, orders, customers and average order value by city, category and month, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for city, 2 for category and 1 for month.
    """
    return build_revenue_cube(read_shop_tables(spark, data_dir))


@job
def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within each category and assign ABC classes by cumulative share of total revenue."""
    return rank_products(read_shop_tables(spark, data_dir))


@job
def trailing_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each category's daily revenue with its trailing 28-day revenue, buyers and growth."""
    return compute_trailing_revenue(read_shop_tables(spark, data_dir))


@job
def order_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order counts per status and the cancellation rate by city and month."""
    return count_orders_by_status(read_shop_tables(spark, data_dir))


@job
def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month revenue change by new, returning, growing, shrinking and lapsed customers."""
    return build_revenue_bridge(read_shop_tables(spark, data_dir))
