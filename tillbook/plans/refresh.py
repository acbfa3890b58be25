"""Incrementally refresh stored tables from change logs, without a full rebuild."""

from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import (
    CheckpointFn,
    materialize_columnar,
    measured,
    scratch_tables,
)
from tillbook.functions.measures import total_amount
from tillbook.functions.periods import is_in_dates
from tillbook.operators.changes import apply_changes, is_delete
from tillbook.operators.frames import run_concurrently, union_all
from tillbook.operators.joins import semi_join, split_by_bloom_filter
from tillbook.plans.etl import Outputs, publish
from tillbook.plans.lines import (
    DEFAULT_RULES,
    Rules,
    aggregate_valid_orders,
    order_month,
)
from tillbook.plans.summary import transform
from tillbook.plans.validation import validate
from tillbook.registry import job
from tillbook.schemas import ORDERS, TABLES, Tables
from tillbook.sources.keyed import KeyedTable, Replica
from tillbook.sources.parquet import read_change_logs, read_shop_tables
from tillbook.sources.warehouse import Warehouse

ORDERS_REPLICA = "orders_replica"
MONTHLY_TABLE = "monthly_revenue"
SECOND_MERGE_FROM = datetime(2025, 1, 16, tzinfo=timezone.utc)


def apply_change_logs(tables: Tables, logs: Tables) -> Tables:
    """Apply each change log to its table, leaving tables without a log unchanged. Deletes don't cascade."""
    return ChainMap(
        {
            name: apply_changes(tables[name], log, TABLES[name].key)
            for name, log in logs.items()
        },
        tables,
    )


def _apply_logs_to_order_subset(
    tables: Tables, logs: Tables, order_filter: Callable[[DataFrame], DataFrame]
) -> Tables:
    """Apply change logs for the orders selected by ``order_filter``, pruning other orders' lines before later joins."""
    orders = order_filter(apply_changes(tables["orders"], logs["orders"], ORDERS.key))
    subset = {
        "orders": orders,
        "order_items": tables["order_items"].join(orders, "order_id", "left_semi"),
    }
    return apply_change_logs(
        ChainMap(subset, tables),
        {name: logs[name] for name in logs if name != "orders"},
    )


def _apply_logs_for_customers(
    customers: DataFrame, tables: Tables, logs: Tables, checkpoint: CheckpointFn
) -> Tables:
    """Apply change logs, keeping only the orders of ``customers``. Rows ruled out by a Bloom filter skip the merge."""
    splits = {
        name: split_by_bloom_filter(tables[name], log, TABLES[name].key)
        for name, log in logs.items()
    }
    merged = apply_change_logs(
        {name: candidates for name, (candidates, _) in splits.items()}, logs
    )
    updated = {
        name: merged[name].unionByName(unchanged)
        for name, (_, unchanged) in splits.items()
    }
    # Checkpoint these so the planner knows if they are small enough to broadcast, which avoids shuffling the lines.
    orders = checkpoint(updated["orders"].join(customers, "customer_id"))
    products = checkpoint(updated["products"])
    return {**updated, "orders": orders, "products": products}


def _union_ids(key: str, *dfs: DataFrame) -> DataFrame:
    return union_all(df.select(key) for df in dfs)


def _get_changed_order_ids(tables: Tables, logs: Tables) -> DataFrame:
    """Return the ids of changed orders, plus the current and previous order ids of changed lines."""
    candidates, _ = split_by_bloom_filter(
        tables["order_items"], logs["order_items"], "item_id"
    )
    previous_lines = semi_join(candidates, logs["order_items"], "item_id")
    return _union_ids("order_id", logs["orders"], logs["order_items"], previous_lines)


def _get_order_versions(
    order_ids: DataFrame, tables: Tables, logs: Tables
) -> DataFrame:
    """Return the pre-change rows for ``order_ids``, plus every order version in the change log."""
    return semi_join(tables["orders"], order_ids, "order_id").unionByName(
        logs["orders"].select(ORDERS.columns)
    )


def find_affected_customers(
    tables: Tables, logs: Tables, checkpoint: CheckpointFn = materialize_columnar
) -> DataFrame:
    """Return the ids of all customers whose summary row may be affected by the change logs.

    A product change counts only if it updates the price or category, or inserts or deletes the
    product, since it forces every buyer of that product to be recomputed.
    """
    product_changes = logs["products"].join(
        tables["products"], ["product_id", "category", "unit_price"], "left_anti"
    )
    product_ids = checkpoint(
        _union_ids(
            "product_id", product_changes, logs["products"].filter(is_delete())
        ).distinct()
    )
    affected_lines = tables["order_items"].join(product_ids, "product_id", "left_semi")
    order_ids = _union_ids(
        "order_id", _get_changed_order_ids(tables, logs), affected_lines
    )
    return _union_ids(
        "customer_id", logs["customers"], _get_order_versions(order_ids, tables, logs)
    ).distinct()


@dataclass(frozen=True)
class RefreshableSummary:
    """The summary published by the ETL, with replicas of its source tables that track all applied changes."""

    outputs: Outputs
    rules: Rules = DEFAULT_RULES

    def start_from(self, tables: Tables) -> None:
        """Initialize refresh state for the summary built from ``tables``, publishing it first if it is missing.

        This is a no-op if already initialized. A new ETL run invalidates the state, so refreshes start over.
        """
        warehouse = self.outputs.store
        target = self._stored()
        replicas = self._replicas()
        if target.is_ready():
            return
        if not warehouse.exists(target.name):
            publish(transform(tables, self.rules), self.outputs)
        run_concurrently(
            warehouse.spark,
            lambda name: replicas[name].restart_from(tables[name]),
            TABLES,
        )
        target.initialize(target.read())

    def refresh(self, logs: Tables) -> int:
        """Apply unprocessed changes and return the number of customers recomputed.

        Recomputed rows are validated, then affected customers are upserted or deleted. The CSV can't be updated in
        place, so it is re-exported. Replicas are updated last, so an interrupted run can be retried with the same logs.
        """
        spark = self.outputs.store.spark
        target = self._stored()
        replicas = self._replicas()
        tables = {
            name: replicas[name].current_rows().select(table.columns)
            for name, table in TABLES.items()
        }
        with scratch_tables(spark) as checkpoint:
            changes = run_concurrently(
                spark, lambda name: checkpoint(replicas[name].news(logs[name])), TABLES
            )
            customers, metrics = measured(
                checkpoint,
                find_affected_customers(tables, changes, checkpoint),
                count=F.count("*"),
            )
            if metrics["count"]:
                recomputed = checkpoint(
                    transform(
                        _apply_logs_for_customers(
                            customers, tables, changes, checkpoint
                        ),
                        self.rules,
                    )
                )
                validate(recomputed)
                target.update(customers, lambda _: recomputed)
                self.outputs.write_csv(target.read())
            run_concurrently(
                spark, lambda name: replicas[name].accept(changes[name]), TABLES
            )
        return metrics["count"]

    def _stored(self) -> KeyedTable:
        return KeyedTable(self.outputs.store, self.outputs.table, "customer_id")

    def _replicas(self) -> dict[str, Replica]:
        warehouse = self.outputs.store
        prefix = self.outputs.table
        return {
            name: Replica(warehouse, f"{prefix}_{name}", table.key)
            for name, table in TABLES.items()
        }


def monthly_revenue(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate distinct orders, units and revenue by month and category."""
    measures = [
        F.count("*").alias("orders"),
        F.sum("units").alias("units"),
        total_amount("order_value").alias("revenue"),
    ]
    return (
        aggregate_valid_orders(tables, rules, by=["category"])
        .groupBy(order_month(), "category")
        .agg(*measures)
    )


def store_monthly_revenue(
    warehouse: Warehouse, tables: Tables, rules: Rules = DEFAULT_RULES
) -> None:
    """Rebuild the monthly revenue table, partitioned by month."""
    monthly_totals = monthly_revenue(tables, rules).withColumn("restated", F.lit(False))
    warehouse.replace(MONTHLY_TABLE, monthly_totals, partition_by="order_month")


def restate_months(
    warehouse: Warehouse, tables: Tables, logs: Tables, rules: Rules = DEFAULT_RULES
) -> list[date]:
    """Apply the order and line change logs to the monthly table and return the months overwritten or deleted.

    Only affected months are recomputed, and only partitions whose totals changed are written.
    """
    logs = {name: logs[name] for name in ("orders", "order_items")}
    affected_months = _collect_months(
        _get_order_versions(_get_changed_order_ids(tables, logs), tables, logs).select(
            order_month()
        )
    )
    warehouse.finish_pending(MONTHLY_TABLE)
    with scratch_tables(warehouse.spark) as checkpoint:
        is_affected = is_in_dates(order_month(), affected_months)
        updated = _apply_logs_to_order_subset(
            tables, logs, lambda orders: checkpoint(orders.filter(is_affected))
        )
        recomputed = checkpoint(monthly_revenue(updated, rules))
        existing = (
            warehouse.read(MONTHLY_TABLE)
            .filter(is_in_dates(F.col("order_month"), affected_months))
            .select(recomputed.columns)
        )
        restated = _collect_months(
            recomputed.union(existing)
            .groupBy(recomputed.columns)
            .count()
            .filter(F.col("count") == 1)
        )
        if restated:
            updates = recomputed.filter(
                is_in_dates(F.col("order_month"), restated)
            ).withColumn("restated", F.lit(True))
            warehouse.replace_partitions(
                MONTHLY_TABLE, updates, "order_month", restated
            )
    return restated


def _collect_months(df: DataFrame) -> list[date]:
    return sorted(
        row.order_month for row in df.select("order_month").distinct().collect()
    )


@job
def merge_order_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    second_run_from: datetime = SECOND_MERGE_FROM,
) -> DataFrame:
    """Merge the change log into an orders replica in two batches, handling late and duplicate changes."""
    replica = Replica(warehouse or Warehouse.fresh(spark), ORDERS_REPLICA, ORDERS.key)
    replica.start_from(read_shop_tables(spark, data_dir)["orders"])
    changes = read_change_logs(spark, data_dir)["orders"]
    replica.merge(changes.filter(F.col("received_at") < second_run_from))
    replica.merge(changes.filter(F.col("received_at") >= second_run_from))
    return replica.current_rows().select(
        *ORDERS.columns, F.col("change_id").alias("last_change_id")
    )


@job
def refresh_customer_analytics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the published summary from the change logs, recomputing only the affected customers."""
    outputs = Outputs.inside(warehouse or Warehouse.fresh(spark))
    summary = RefreshableSummary(outputs)
    summary.start_from(read_shop_tables(spark, data_dir))
    summary.refresh(read_change_logs(spark, data_dir))
    return outputs.store.read(outputs.table)


@job
def restate_changed_months(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Restate monthly revenue for late-arriving changes, overwriting only the months whose totals change."""
    tables = read_shop_tables(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    if not warehouse.exists(MONTHLY_TABLE) or warehouse.read(MONTHLY_TABLE).isEmpty():
        store_monthly_revenue(warehouse, tables)
    restate_months(warehouse, tables, read_change_logs(spark, data_dir))
    return warehouse.read(MONTHLY_TABLE).select(
        "order_month", "category", "orders", "units", "revenue", "restated"
    )
