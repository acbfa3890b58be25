"""Stream-stream join of new orders and order lines into priced lines, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import CheckpointFn
from tillbook.functions.periods import add_hours
from tillbook.plans.lines import (
    DEFAULT_RULES,
    Rules,
    drop_cancelled,
    drop_suspicious,
    with_line_total,
)
from tillbook.registry import job
from tillbook.sources.parquet import read_change_logs, read_shop_tables
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.batches import (
    BATCH_ID_COLUMN,
    BatchPartitionedTable,
    ChangeDeduplicator,
    foreach_batch_with_store,
)
from tillbook.streaming.replay import (
    DELIVERIES,
    Writers,
    create_change_log_source,
    replay_streams,
)

NEW_ORDER_LINES_TABLE = "new_order_lines"
INSERTS_TABLE = "seen_inserts"
JOIN_WINDOW_DAYS = 1


def _union_filtered_inserts(
    order_changes: DataFrame, line_changes: DataFrame, rules: Rules
) -> DataFrame:
    """Union the filtered inserts from both change logs, with ``is_line`` identifying the source."""
    orders_df = drop_cancelled(order_changes, rules).withColumn("is_line", F.lit(False))
    lines_df = drop_suspicious(line_changes, rules).withColumn("is_line", F.lit(True))
    inserts_df = orders_df.unionByName(lines_df, allowMissingColumns=True).filter(
        F.col("op") == "insert"
    )
    return inserts_df.drop("op", "received_at", "order_date", "status")


def _join_inserts_for_batch(
    inserts_df: DataFrame, batch_id: int, products: DataFrame
) -> DataFrame:
    """Join order and line inserts, keeping matches whose later side arrived in batch ``batch_id``."""
    orders_df = inserts_df.filter(~F.col("is_line")).select(
        F.col("change_id").alias("order_change_id"),
        "order_id",
        "customer_id",
        F.col("changed_at").alias("ordered_at"),
        F.col(BATCH_ID_COLUMN).alias("order_batch"),
    )
    window_hours = 24 * JOIN_WINDOW_DAYS
    joined_df = (
        inserts_df.filter("is_line")
        .drop("customer_id")
        .join(orders_df, "order_id")
        .filter(
            F.col("changed_at").between(
                add_hours("ordered_at", -window_hours),
                add_hours("ordered_at", window_hours),
            )
        )
        .filter(F.greatest(BATCH_ID_COLUMN, "order_batch") == batch_id)
    )
    return with_line_total(joined_df, products).select(
        F.col("change_id").alias("line_change_id"),
        "order_change_id",
        "item_id",
        "order_id",
        "customer_id",
        "ordered_at",
        "category",
        "line_total",
    )


def new_order_writers(
    order_changes: DataFrame,
    line_changes: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> Writers:
    """Build a writer that joins order and line inserts made at most a day apart, appending each match exactly once.

    Either side may arrive arbitrarily late, so a watermark cannot safely evict state. Inserts are instead
    buffered in a table partitioned by change date, and each batch reads only its own and adjacent dates.
    """
    deduplicator = ChangeDeduplicator(
        warehouse, INSERTS_TABLE, ["is_line", "change_id"], JOIN_WINDOW_DAYS
    )
    output_table = BatchPartitionedTable(warehouse, NEW_ORDER_LINES_TABLE)

    def process_batch(
        batch_df: DataFrame, batch_id: int, checkpoint: CheckpointFn
    ) -> None:
        output_table.write(
            _join_inserts_for_batch(
                deduplicator.add(batch_df, batch_id, checkpoint), batch_id, products
            ),
            batch_id,
        )

    return {
        NEW_ORDER_LINES_TABLE: foreach_batch_with_store(
            _union_filtered_inserts(order_changes, line_changes, rules), process_batch
        )
    }


@job
def stream_join_new_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Join the streams of new orders and new order lines into priced lines, regardless of arrival order."""
    warehouse = warehouse or Warehouse.fresh(spark)
    change_logs = read_change_logs(spark, data_dir)
    products = read_shop_tables(spark, data_dir)["products"]
    sources = [
        create_change_log_source(name, change_logs[name])
        for name in ("orders", "order_items")
    ]
    build_writers = partial(new_order_writers, products=products, warehouse=warehouse)
    replay_streams(warehouse, "new_orders", sources, build_writers, deliveries)
    return warehouse.read(NEW_ORDER_LINES_TABLE).drop(BATCH_ID_COLUMN)
