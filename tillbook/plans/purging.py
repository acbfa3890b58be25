"""Cascade-delete dormant customers from warehouse tables and published outputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import scratch_tables
from tillbook.operators.frames import union_labelled
from tillbook.operators.joins import anti_join, join_lookup
from tillbook.plans.etl import Outputs, run_etl
from tillbook.plans.extraction import copy_missing_tables
from tillbook.registry import job
from tillbook.schemas import TABLES
from tillbook.sources.parquet import read_shop_tables
from tillbook.sources.warehouse import Warehouse

DORMANT_BEFORE = date(2024, 1, 1)
COUNTS_TABLE = "rows_before_purging"


def find_dormant_customers(
    customers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ids of customers who registered before ``cutoff`` and have no order of any status on or after it."""
    candidates = customers.filter(F.col("registration_date") < cutoff).select(
        "customer_id"
    )
    return anti_join(
        candidates, orders.filter(F.col("order_date") >= cutoff), "customer_id"
    )


def purge(
    warehouse: Warehouse, outputs: Outputs, cutoff: date = DORMANT_BEFORE
) -> None:
    """Delete dormant customers, their orders and order lines, and their records in the summary table and CSV.

    Child rows are deleted before their parents, so an interrupted run leaves no orphans. Customers are
    deleted last, so a rerun finds the same dormant customers and completes the purge.
    """

    def delete_by_keys(table_name: str, keys: DataFrame) -> None:
        warehouse.replace(
            table_name,
            join_lookup(warehouse.read(table_name), keys, keys.columns[0], "left_anti"),
        )

    with scratch_tables(warehouse.spark) as store:
        dormant_ids = store(
            find_dormant_customers(
                warehouse.read("customers"), warehouse.read("orders"), cutoff
            )
        )
        if dormant_ids.isEmpty():
            return
        delete_by_keys(
            "order_items",
            warehouse.read("orders")
            .join(dormant_ids, "customer_id", "left_semi")
            .select("order_id"),
        )
        delete_by_keys("orders", dormant_ids)
        outputs.write_table(
            outputs.store.read(outputs.table).join(
                dormant_ids, "customer_id", "left_anti"
            )
        )
        outputs.write_csv(outputs.store.read(outputs.table))
        delete_by_keys("customers", dormant_ids)


def _summarize_stores(warehouse: Warehouse, outputs: Outputs) -> DataFrame:
    stores = {name: warehouse.read(name) for name in TABLES}
    stores |= {f"summary_{sink}": df for sink, df in outputs.read_back().items()}
    ids = {
        name: df.select(df[0].cast("decimal(38,0)").alias("id"))
        for name, df in stores.items()
    }
    aggregations = F.count("*").alias("rows_left"), F.sum("id").alias("id_sum")
    return union_labelled(
        "store_name", {name: df.agg(*aggregations) for name, df in ids.items()}
    )


@job
def purge_dormant_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = DORMANT_BEFORE,
) -> DataFrame:
    """Purge dormant customers, and report the deleted and remaining row counts for each table and output.

    The first run copies any missing tables, publishes their summary and records baseline row counts
    before purging. Deletions are always counted against that baseline.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    outputs = Outputs.inside(warehouse)
    if not warehouse.exists(COUNTS_TABLE):
        copy_missing_tables(read_shop_tables(spark, data_dir), warehouse)
        run_etl(warehouse, outputs)
        baseline_counts = _summarize_stores(warehouse, outputs).select(
            "store_name", F.col("rows_left").alias("rows_before")
        )
        warehouse.replace(COUNTS_TABLE, baseline_counts)
    purge(warehouse, outputs, cutoff)
    report = _summarize_stores(warehouse, outputs).join(
        warehouse.read(COUNTS_TABLE), "store_name"
    )
    rows_removed = (F.col("rows_before") - F.col("rows_left")).alias("rows_removed")
    return report.select("store_name", rows_removed, "rows_left", "id_sum")
