"""Bulk inserts into warehouse tables: serial ids, appends and atomic batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize_columnar, scratch_tables
from tillbook.functions.measures import zero_if_null
from tillbook.operators.constraints import with_duplicate_flag
from tillbook.operators.frames import split_in_order
from tillbook.operators.joins import anti_join
from tillbook.operators.ordering import fill_missing_ids, get_max_id, with_serial_ids
from tillbook.plans.extraction import copy_missing_tables
from tillbook.plans.loading import validate_rows, get_parent_keys, find_duplicate_rows
from tillbook.registry import job
from tillbook.schemas import ORDER_ITEMS, PRODUCTS, Table, Tables
from tillbook.sources.parquet import read_shop_tables, read_staged_tables
from tillbook.sources.warehouse import Warehouse

INSERTION_ORDER = ("batch_id", "row_id")


def append_with_new_ids(staged: DataFrame, table: Table, warehouse: Warehouse) -> None:
    """Append valid staged rows to a warehouse table, assigning new ids that start after its maximum id.

    Incoming ids are ignored. Rows that are invalid or violate a unique constraint are skipped and consume
    no id. The append is idempotent: the table stores ``row_id``, so rows already loaded are skipped.
    """
    existing = warehouse.read(table.name)
    parents = {
        field.parent.name: warehouse.read(field.parent.name)
        for field in table.foreign_keys
    }
    new_rows = anti_join(staged, existing, "row_id")
    valid_rows = (
        validate_rows(new_rows, table, parents)
        .filter(F.col("reason").isNull())
        .drop("raw", "reason")
    )
    with scratch_tables(warehouse.spark) as store:
        if table.unique_nouns:
            valid_rows = valid_rows.join(
                find_duplicate_rows(valid_rows, table.unique_nouns, existing, store),
                "row_id",
                "left_anti",
            )
        warehouse.append(
            table.name,
            with_serial_ids(
                valid_rows, table.key, INSERTION_ORDER, get_max_id(existing, table.key)
            ),
        )


def insert_valid_batches(
    staged: DataFrame, table: Table, parents: Tables, warehouse: Warehouse
) -> DataFrame:
    """Insert the batches with no invalid rows into an empty table, and return a report covering every batch.

    A row is invalid if it fails validation or duplicates the id of any earlier row.
    The table stores ``batch_id``, so ``rows_written`` is counted from the persisted rows.
    """
    warehouse.create(table.name, f"{table.schema}, batch_id bigint")
    if not warehouse.read(table.name).isEmpty():
        raise ValueError(f"Table {table.name} must start empty")
    validated = with_duplicate_flag(
        validate_rows(staged, table, parents).drop("raw"), table.key, "repeats_id"
    )
    rows = materialize_columnar(
        validated.withColumn("bad", F.col("reason").isNotNull() | F.col("repeats_id"))
    )
    batch_stats = materialize_columnar(
        rows.groupBy("batch_id").agg(
            F.count("*").alias("row_count"),
            F.count_if("bad").alias("bad_rows"),
            F.min(F.when(F.col("bad"), F.col("row_id"))).alias("first_bad_row_id"),
            (F.count_if("bad") == 0).alias("committed"),
        )
    )
    accepted = materialize_columnar(
        rows.join(batch_stats.filter("committed"), "batch_id", "left_semi")
    )
    # Generated ids must not collide with those of rejected rows either, as they may be corrected and resubmitted.
    warehouse.append(
        table.name,
        fill_missing_ids(
            accepted, table.key, INSERTION_ORDER, get_max_id(rows, table.key)
        ),
    )
    written_counts = (
        warehouse.read(table.name)
        .groupBy("batch_id")
        .agg(F.count("*").alias("rows_written"))
    )
    return batch_stats.join(written_counts, "batch_id", "left").withColumn(
        "rows_written", zero_if_null("rows_written")
    )


@job
def create_typed_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the products table with its declared schema, load the shop's products and return it."""
    warehouse = warehouse or Warehouse.fresh(spark)
    warehouse.create(PRODUCTS.name, PRODUCTS.schema)
    warehouse.replace(PRODUCTS.name, read_shop_tables(spark, data_dir)["products"])
    return warehouse.read(PRODUCTS.name)


@job
def assign_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to staged order lines in insertion order, starting after the shop's maximum id."""
    staged_items = read_staged_tables(spark, data_dir)["order_items"].select(
        "row_id", "batch_id"
    )
    max_id = get_max_id(
        read_shop_tables(spark, data_dir)["order_items"], ORDER_ITEMS.key
    )
    return with_serial_ids(staged_items, "new_item_id", INSERTION_ORDER, max_id)


@job
def bulk_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    appends: int = 2,
) -> DataFrame:
    """Append the staged products to a copy of the shop's products, continuing the id sequence across runs."""
    warehouse = warehouse or Warehouse.fresh(spark)
    existing = read_shop_tables(spark, data_dir)["products"]
    copy_missing_tables(
        {PRODUCTS.name: existing.withColumn("row_id", F.lit(None).cast("bigint"))},
        warehouse,
    )
    for batches in split_in_order(
        read_staged_tables(spark, data_dir)["products"], F.col("batch_id"), appends
    ):
        append_with_new_ids(batches, PRODUCTS, warehouse)
    return warehouse.read(PRODUCTS.name)


@job
def load_batches_atomically(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load staged order lines with multi-row INSERT semantics: each batch is committed or rejected as a whole."""
    staged = read_staged_tables(spark, data_dir)
    parents = get_parent_keys(ORDER_ITEMS, staged)
    return insert_valid_batches(
        staged["order_items"], ORDER_ITEMS, parents, warehouse or Warehouse.fresh(spark)
    )
