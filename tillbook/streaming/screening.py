"""Streaming validation that routes raw order lines to clean, suspicious or rejected outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import scratch_tables
from tillbook.functions.measures import first_matching_label
from tillbook.plans.lines import DEFAULT_RULES, Rules
from tillbook.plans.loading import validate_rows, get_parent_keys
from tillbook.registry import job
from tillbook.schemas import ORDER_ITEMS, Tables
from tillbook.sources.parquet import read_staged_tables
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.replay import (
    DELIVERIES,
    Writers,
    replay_streams,
    create_table_source,
)

SCREENED_FOLDER = "screened_order_items"


def route_lines(
    items_df: DataFrame, parent_tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cast and validate staged lines and assign a ``route``. Rejected lines include a ``reason`` and the raw quantity."""
    is_rejected = F.col("reason").isNotNull()
    return validate_rows(items_df, ORDER_ITEMS, parent_tables).select(
        "row_id",
        *ORDER_ITEMS.columns,
        "reason",
        F.when(is_rejected, F.col("raw.quantity")).alias("raw_quantity"),
        first_matching_label(
            {"rejected": is_rejected, "suspicious": rules.suspicious}, otherwise="clean"
        ).alias("route"),
    )


def build_screening_writers(
    items_df: DataFrame,
    parent_tables: Tables,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> Writers:
    """Build a writer that appends lines to ``output_dir``, partitioned by ``route`` (clean, suspicious or rejected).

    The three outputs share one file sink, so each batch is committed to all of them atomically.
    IDs must be unique within each of ``parent_tables``.
    """
    routed_df = route_lines(items_df, parent_tables, rules)
    return {
        SCREENED_FOLDER: routed_df.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", output_dir)
    }


@job
def stream_screen_order_items(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Validate a stream of raw order lines and route each to exactly one of three outputs."""
    warehouse = warehouse or Warehouse.fresh(spark)
    staged_tables = read_staged_tables(spark, data_dir)
    output_dir = warehouse.path(SCREENED_FOLDER)
    source = create_table_source("order_items", staged_tables["order_items"], "row_id")
    with scratch_tables(spark) as checkpoint:
        parent_keys = {
            name: checkpoint(keys_df)
            for name, keys_df in get_parent_keys(ORDER_ITEMS, staged_tables).items()
        }
        replay_streams(
            warehouse,
            "screening",
            [source],
            lambda items_df: build_screening_writers(items_df, parent_keys, output_dir),
            deliveries,
        )
    routed_df = spark.read.schema(
        route_lines(source.rows, staged_tables).schema
    ).parquet(output_dir)
    return routed_df.select("row_id", *ORDER_ITEMS.columns, "route", "reason")
