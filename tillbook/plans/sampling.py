"""Sample the shop tables for testing while preserving referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import semi_join
from tillbook.plans.extraction import extract
from tillbook.plans.lines import with_order, with_product
from tillbook.registry import job
from tillbook.schemas import Tables
from tillbook.sources.parquet import read_shop_tables
from tillbook.sources.warehouse import Warehouse

_SAMPLE_HASH_BITS = 53


def write_sample(tables: Tables, warehouse: Warehouse, share: float, seed: int) -> None:
    """Sample a fraction (``share``) of customers and write them with all their orders, lines and products.

    Sampling hashes the seed and customer id, so it is deterministic across data layouts and task retries.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), "customer_id"), 64 - _SAMPLE_HASH_BITS
    )
    warehouse.replace(
        "customers",
        tables["customers"].filter(sample_hash < share * 2**_SAMPLE_HASH_BITS),
    )
    for name, sampled_table, join_key in (
        ("orders", "customers", "customer_id"),
        ("order_items", "orders", "order_id"),
        ("products", "order_items", "product_id"),
    ):
        warehouse.replace(
            name, semi_join(tables[name], warehouse.read(sampled_table), join_key)
        )


def count_customer_activity(tables: Tables) -> DataFrame:
    """Count each customer's orders, lines and distinct known products, without filtering."""
    order_counts = (
        tables["orders"].groupBy("customer_id").agg(F.count("*").alias("orders"))
    )
    known_product_id = F.when(F.col("unit_price").isNotNull(), F.col("product_id"))
    line_counts = (
        with_order(
            with_product(tables["order_items"], tables["products"], "left"),
            tables["orders"],
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_lines"),
            F.count_distinct(known_product_id).alias("products"),
        )
    )
    customers = tables["customers"].select("customer_id")
    return (
        customers.join(order_counts, "customer_id", "left")
        .join(line_counts, "customer_id", "left")
        .fillna(0)
    )


@job
def sample_with_keys_intact(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    share: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write a reproducible sample of customers and their related rows, and return per-customer activity counts."""
    warehouse = warehouse or Warehouse.fresh(spark)
    write_sample(read_shop_tables(spark, data_dir), warehouse, share, seed)
    return count_customer_activity(extract(warehouse))
