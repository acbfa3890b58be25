"""Order line joins, pricing and filters shared by all revenue metrics."""

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.periods import month_start
from tillbook.operators.joins import join_lookup
from tillbook.schemas import LINE_AMOUNT_TYPE, Tables


@dataclass(frozen=True)
class Rules:
    """Revenue exclusion rules. Statuses are matched exactly, and a null status or quantity is filtered out."""

    excluded_status: str = "cancelled"
    quantity_limit: int = 100

    @property
    def cancelled(self) -> Column:
        return F.col("status") == self.excluded_status

    @property
    def suspicious(self) -> Column:
        return F.col("quantity") > self.quantity_limit


DEFAULT_RULES = Rules()


def drop_cancelled(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter out orders with the excluded status."""
    return orders.filter(~rules.cancelled)


def drop_suspicious(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter out lines above the quantity limit. Other lines of the same order are kept."""
    return items.filter(~rules.suspicious)


def with_order(items: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Add the customer id, date and status of each line's order."""
    return join_lookup(items, orders, "order_id", how)


def with_product(
    items: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each line's ``category`` and ``unit_price``."""
    return join_lookup(
        items,
        products.select("product_id", "category", "unit_price"),
        "product_id",
        how,
    )


def with_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_name`` and ``city``, dropping rows with no matching customer."""
    return df.join(
        customers.select("customer_id", "customer_name", "city"), "customer_id"
    )


def with_line_total(
    items: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the product columns and ``line_total``, computed as quantity times unit price without rounding."""
    line_total = (F.col("quantity") * F.col("unit_price")).cast(LINE_AMOUNT_TYPE)
    return with_product(items, products, how).withColumn("line_total", line_total)


def get_unpriced_valid_lines(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return lines that match an order and pass the status and quantity filters, even if their product is unknown."""
    return with_order(
        drop_suspicious(tables["order_items"], rules),
        drop_cancelled(tables["orders"], rules),
    )


def kept_lines(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return priced lines that match an order and a product and pass the status and quantity filters.

    Orders are joined first, while each line has only three numeric columns. Customers aren't joined here
    because that join is much cheaper after aggregation.
    """
    return with_line_total(get_unpriced_valid_lines(tables, rules), tables["products"])


def aggregate_valid_orders(
    tables: Tables, rules: Rules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate valid lines into ``units`` and ``order_value`` per order and any ``by`` columns, such as category.

    Lines are aggregated before the join to orders, so a plain row count gives the number of distinct orders.
    """
    items = with_line_total(
        drop_suspicious(tables["order_items"], rules), tables["products"]
    )
    aggregations = [
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("order_value"),
    ]
    return with_order(
        items.groupBy("order_id", *by).agg(*aggregations),
        drop_cancelled(tables["orders"], rules),
    )


def filter_orders_before(tables: Tables, cutoff: date) -> Tables:
    """Return ``tables`` with orders filtered to those dated before ``cutoff``."""
    return ChainMap(
        {"orders": tables["orders"].filter(F.col("order_date") < cutoff)}, tables
    )


def order_month() -> Column:
    """Return the first day of the order's month."""
    return month_start("order_date").alias("order_month")


def get_order_months(orders: DataFrame) -> Column:
    """Return the start dates of months with orders as an array. One element per month keeps it small."""
    return (
        orders.select(order_month())
        .distinct()
        .agg(F.collect_list("order_month"))
        .scalar()
    )
