"""Streaming counts of order changes per hour and status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import CheckpointFn
from tillbook.functions.periods import add_hours, utc_hour
from tillbook.operators.changes import is_delete
from tillbook.registry import job
from tillbook.sources.parquet import read_change_logs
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

COUNTS_TABLE = "status_count_updates"
LATE_CHANGES_TABLE = "late_order_changes"
SEEN_CHANGES_TABLE = "seen_order_changes"
ALLOWED_LATENESS_HOURS = 24


def build_status_count_writers(changes: DataFrame, warehouse: Warehouse) -> Writers:
    """Build the stream writer that counts on-time ``changes`` and appends late ones to a side output.

    Lateness is computed from each change's ``changed_at`` and ``received_at``, and changes are deduplicated
    against the stored IDs. There is no watermark, so neither clock skew nor a backfilled file causes data loss.
    """
    deduplicator = ChangeDeduplicator(warehouse, SEEN_CHANGES_TABLE)
    is_late = F.col("received_at") > add_hours("changed_at", ALLOWED_LATENESS_HOURS)

    def process_batch(
        batch_df: DataFrame, batch_id: int, checkpoint: CheckpointFn
    ) -> None:
        new_changes = (
            deduplicator.add(batch_df, batch_id, checkpoint)
            .filter(F.col(BATCH_ID_COLUMN) == batch_id)
            .select(changes.columns)
        )
        by_hour = new_changes.filter(~is_late & ~is_delete()).groupBy(
            utc_hour("changed_at").alias("hour_start"), "status"
        )
        counts = by_hour.agg(
            F.count("*").alias("changes"),
            F.count_if(F.col("op") == "insert").alias("inserts"),
        )
        BatchPartitionedTable(warehouse, COUNTS_TABLE).write(counts, batch_id)
        BatchPartitionedTable(warehouse, LATE_CHANGES_TABLE).write(
            new_changes.filter(is_late), batch_id
        )

    return {COUNTS_TABLE: foreach_batch_with_store(changes, process_batch)}


def get_current_counts(warehouse: Warehouse) -> DataFrame:
    """Sum the per-batch counts into current totals per hour and status."""
    by_hour = warehouse.read(COUNTS_TABLE).groupBy("hour_start", "status")
    return by_hour.agg(
        F.sum("changes").alias("changes"), F.sum("inserts").alias("inserts")
    )


@job
def stream_hourly_status_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Count streamed order changes per hour and status, routing those over a day late to a side output."""
    warehouse = warehouse or Warehouse.fresh(spark)
    source = create_change_log_source(
        "orders", read_change_logs(spark, data_dir)["orders"]
    )
    replay_streams(
        warehouse,
        "status_counts",
        [source],
        lambda changes: build_status_count_writers(changes, warehouse),
        deliveries,
    )
    return get_current_counts(warehouse)
