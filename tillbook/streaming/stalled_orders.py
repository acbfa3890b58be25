"""Alerts for orders that remain in processing for too long without any change."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import CheckpointFn, measured
from tillbook.functions.periods import HOUR_MICROS
from tillbook.operators.changes import is_delete
from tillbook.operators.joins import semi_join
from tillbook.operators.ordering import OrderedFrame, following
from tillbook.registry import job
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.parquet import read_change_logs
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.batches import (
    BATCH_ID_COLUMN,
    BatchPartitionedTable,
    foreach_batch_with_store,
)
from tillbook.streaming.replay import (
    DELIVERIES,
    Writers,
    create_change_log_source,
    replay_streams,
)

ALERTS_TABLE = "stalled_orders"
EVENTS_TABLE = "order_events"
WAITING_STATUS = "processing"
STALL_TIMEOUT_HOURS = 48

_MAX_EVENT_TIME_PROPERTY = "tillbook.clock"
_MIN_EVENT_TIME = -(2**63)


def _build_order_events(changes: DataFrame, timeout_hours: int) -> DataFrame:
    """Convert changes to events, with a ``deadline`` on those that leave the order in processing.

    Times are epoch microseconds so that Parquet statistics can be used for data skipping.
    """
    event_time = F.unix_micros("changed_at")
    is_waiting = (F.col("status") == WAITING_STATUS) & ~is_delete()
    deadline = F.when(is_waiting, event_time + timeout_hours * HOUR_MICROS)
    return changes.select(
        "change_id",
        "order_id",
        "customer_id",
        event_time.alias("moment"),
        deadline.alias("deadline"),
    )


def _detect_stalled_orders(
    events: DataFrame, max_event_time: Column, checkpoint: CheckpointFn
) -> DataFrame:
    """Return events whose deadline is before the order's next change, or ``max_event_time`` if there is none."""
    ordered_events = OrderedFrame.by(
        events.distinct(), "order_id", "moment", "change_id", store=checkpoint
    )
    with_next_event = ordered_events.annotate(
        ["order_id"], next_moment=following("moment")
    )
    return with_next_event.filter(
        F.coalesce("next_moment", max_event_time) > F.col("deadline")
    ).select(
        "change_id",
        "order_id",
        "customer_id",
        F.timestamp_micros("deadline").alias("deadline"),
        F.timestamp_micros("next_moment").alias("next_change_at"),
    )


def build_alert_writers(
    changes: DataFrame, warehouse: Warehouse, timeout_hours: int = STALL_TIMEOUT_HOURS
) -> Writers:
    """Build the stream writer that maintains the alerts table.

    Event-time progress is the maximum ``changed_at`` seen so far. Each micro-batch re-evaluates only
    the orders it changes and those whose deadline has just expired. Their alerts are replaced, so a
    late-arriving change that was made by the deadline retracts its alert.
    """
    events_table = BatchPartitionedTable(warehouse, EVENTS_TABLE)
    alerts_table = KeyedTable(warehouse, ALERTS_TABLE, "order_id")

    def process_batch(
        batch_df: DataFrame, batch_id: int, checkpoint: CheckpointFn
    ) -> None:
        events_table.write(batch_df, batch_id)
        all_events = events_table.read()
        batch_events = all_events.filter(F.col(BATCH_ID_COLUMN) == batch_id)
        prev_max_event_time = int(
            warehouse.properties(EVENTS_TABLE).get(
                _MAX_EVENT_TIME_PROPERTY, _MIN_EVENT_TIME
            )
        )
        max_event_time = batch_events.agg(
            F.greatest(F.max("moment"), F.lit(prev_max_event_time))
        ).first()[0]
        affected_keys = batch_events.union(
            all_events.filter(
                F.col("deadline").between(prev_max_event_time, max_event_time)
            )
        ).select("order_id")
        affected_keys, key_bounds = measured(
            checkpoint, affected_keys, low=F.min("order_id"), high=F.max("order_id")
        )
        events_in_range = all_events.filter(
            F.col("order_id").between(key_bounds["low"], key_bounds["high"])
        ).drop(BATCH_ID_COLUMN)
        current_alerts = _detect_stalled_orders(
            semi_join(events_in_range, affected_keys, "order_id"),
            F.lit(max_event_time),
            checkpoint,
        )
        if alerts_table.is_ready():
            alerts_table.update(affected_keys, lambda _: current_alerts)
        else:
            alerts_table.initialize(current_alerts)
        warehouse.set_property(
            EVENTS_TABLE, _MAX_EVENT_TIME_PROPERTY, str(max_event_time)
        )

    return {
        ALERTS_TABLE: foreach_batch_with_store(
            _build_order_events(changes, timeout_hours), process_batch
        )
    }


@job
def stream_stalled_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Raise an alert for each order that remains in processing for more than 48 hours without any change."""
    warehouse = warehouse or Warehouse.fresh(spark)
    source = create_change_log_source(
        "orders", read_change_logs(spark, data_dir)["orders"]
    )
    replay_streams(
        warehouse,
        "stalled_orders",
        [source],
        lambda changes: build_alert_writers(changes, warehouse),
        deliveries,
    )
    return KeyedTable(warehouse, ALERTS_TABLE, "order_id").read()
