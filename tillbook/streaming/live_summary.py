"""Incremental updates to the customer summary from a stream of order lines."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import CheckpointFn
from tillbook.plans.lines import DEFAULT_RULES, Rules, kept_lines, with_customer
from tillbook.plans.summary import (
    compute_partial_aggregates,
    customer_measures,
    summary_columns,
)
from tillbook.registry import job
from tillbook.schemas import AMOUNT_TYPE, SUMMARY_COLUMNS, Tables
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.parquet import read_shop_tables
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.batches import (
    BATCH_ID_COLUMN,
    BatchPartitionedTable,
    foreach_batch_with_store,
)
from tillbook.streaming.replay import (
    DELIVERIES,
    Writers,
    replay_streams,
    create_table_source,
)

LIVE_SUMMARY_TABLE = "live_customer_analytics"
COUNTED_ORDERS_TABLE = "counted_orders"


def _build_summary_rows(
    partials_df: DataFrame, customers_df: DataFrame, batch_id: int
) -> DataFrame:
    """Build summary rows, retaining per-category partial aggregates in ``parts`` for later batches to update."""
    totals_df = (
        partials_df.groupBy("customer_id", "category")
        .agg(
            F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue"),
            F.sum("orders").alias("orders"),
        )
        .groupBy("customer_id")
        .agg(
            *customer_measures(),
            F.collect_list(F.struct("category", "revenue", "orders")).alias("parts")
        )
    )
    last_batch_col = F.lit(batch_id).cast("bigint").alias(BATCH_ID_COLUMN)
    return with_customer(totals_df, customers_df).select(
        *summary_columns(), "parts", last_batch_col
    )


def build_summary_writers(
    items_df: DataFrame,
    tables: Tables,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> Writers:
    """Build a writer that merges each micro-batch of ``items_df`` into the summary. The other ``tables`` are static.

    Processed lines are never reread. An order is counted in the first batch containing one of its valid lines.
    Each summary row records the last batch applied to it, so replaying a batch is idempotent.
    """
    summary_table = KeyedTable(warehouse, LIVE_SUMMARY_TABLE, "customer_id")
    counted_orders = BatchPartitionedTable(warehouse, COUNTED_ORDERS_TABLE)

    def process_batch(
        batch_df: DataFrame, batch_id: int, checkpoint: CheckpointFn
    ) -> None:
        # A batch usually spans a narrow range of order IDs, so Parquet statistics let Spark skip the other files.
        range_filter = F.col("order_id").between(
            *batch_df.agg(F.min("order_id"), F.max("order_id")).first()
        )
        lines_df = kept_lines(
            ChainMap(
                {
                    "order_items": batch_df,
                    "orders": tables["orders"].filter(range_filter),
                },
                tables,
            ),
            rules,
        )
        partials_df = checkpoint(compute_partial_aggregates(lines_df, "customer_id"))
        orders_df = partials_df.filter(F.col("order_id").isNotNull()).select(
            "order_id", "customer_id"
        )
        seen_orders_df = counted_orders.before(batch_id, like=orders_df).filter(
            range_filter
        )
        counted_orders.write(
            orders_df.join(seen_orders_df, "order_id", "left_anti"), batch_id
        )
        new_orders_df = (
            counted_orders.read()
            .filter(F.col(BATCH_ID_COLUMN) == batch_id)
            .select("customer_id", F.lit(1).alias("orders"))
        )
        increments_df = partials_df.filter(F.col("order_id").isNull()).unionByName(
            new_orders_df, allowMissingColumns=True
        )

        def merge_increments(existing_df: DataFrame) -> DataFrame:
            pending_df = increments_df.join(
                existing_df.filter(F.col(BATCH_ID_COLUMN) >= batch_id),
                "customer_id",
                "left_anti",
            )
            previous_df = existing_df.select("customer_id", F.inline("parts"))
            return _build_summary_rows(
                previous_df.unionByName(pending_df.select(previous_df.columns)),
                tables["customers"],
                batch_id,
            )

        if not summary_table.is_ready():
            summary_table.initialize(
                _build_summary_rows(increments_df, tables["customers"], batch_id)
            )
        else:
            summary_table.update(partials_df, merge_increments)

    return {LIVE_SUMMARY_TABLE: foreach_batch_with_store(items_df, process_batch)}


@job
def stream_customer_analytics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Incrementally update the customer summary from streamed order lines, resuming across restarts."""
    warehouse = warehouse or Warehouse.fresh(spark)
    tables = read_shop_tables(spark, data_dir)
    source = create_table_source("order_items", tables["order_items"], "item_id")
    replay_streams(
        warehouse,
        "summary",
        [source],
        lambda items_df: build_summary_writers(items_df, tables, warehouse),
        deliveries,
    )
    return warehouse.read(LIVE_SUMMARY_TABLE).select(SUMMARY_COLUMNS)
