"""Standalone jobs for each step of the summary, for tracing a published metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import top_by, total_amount
from tillbook.plans import lines
from tillbook.plans.summary import compute_customer_totals, summary_columns
from tillbook.registry import job
from tillbook.schemas import ORDERS, ORDER_ITEMS
from tillbook.sources.parquet import read_shop_tables


@job
def filter_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out cancelled orders."""
    return lines.drop_cancelled(read_shop_tables(spark, data_dir)["orders"])


@job
def filter_suspicious_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep order lines with a quantity of 100 or less."""
    return lines.drop_suspicious(read_shop_tables(spark, data_dir)["order_items"])


@job
def join_orders_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order lines to orders, adding customer id, order date and status."""
    tables = read_shop_tables(spark, data_dir)
    joined = lines.with_order(tables["order_items"], tables["orders"])
    return joined.select(*ORDER_ITEMS.columns, "customer_id", "order_date", "status")


@job
def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order lines to products, adding category and unit price."""
    tables = read_shop_tables(spark, data_dir)
    joined = lines.with_product(tables["order_items"], tables["products"])
    return joined.select(*ORDER_ITEMS.columns, "category", "unit_price")


@job
def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join orders to customers, adding customer name and city."""
    tables = read_shop_tables(spark, data_dir)
    return lines.with_customer(tables["orders"], tables["customers"]).select(
        *ORDERS.columns, "customer_name", "city"
    )


@job
def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact total (quantity times unit price) of every line with a known product, without filtering."""
    tables = read_shop_tables(spark, data_dir)
    priced_lines = lines.with_line_total(tables["order_items"], tables["products"])
    return priced_lines.select("item_id", "quantity", "unit_price", "line_total")


def _compute_measure(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    """Compute a category-independent measure. Category is set to null so tasks hold only one sum per customer."""
    valid_lines = lines.kept_lines(read_shop_tables(spark, data_dir))
    return compute_customer_totals(
        valid_lines.withColumn("category", F.lit(None).cast("string"))
    ).select("customer_id", measure)


@job
def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders with at least one valid line, per customer id."""
    return _compute_measure(spark, data_dir, "total_orders")


@job
def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact revenue from valid order lines, per customer id."""
    by_customer = lines.kept_lines(read_shop_tables(spark, data_dir)).groupBy(
        "customer_id"
    )
    return by_customer.agg(total_amount("line_total").alias("total_revenue"))


@job
def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average revenue per order (not per line) for each customer id."""
    return _compute_measure(spark, data_dir, "avg_order_value")


@job
def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue category per customer id, breaking ties in ascending code point order."""
    by_category = lines.kept_lines(read_shop_tables(spark, data_dir)).groupBy(
        "customer_id", "category"
    )
    category_revenue = by_category.agg(F.sum("line_total").alias("revenue"))
    return category_revenue.groupBy("customer_id").agg(
        top_by("category", "revenue").alias("top_category")
    )


@job
def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers to their measures and select the seven published columns."""
    tables = read_shop_tables(spark, data_dir)
    return (
        tables["customers"]
        .join(compute_customer_totals(lines.kept_lines(tables)), "customer_id")
        .select(summary_columns())
    )
