"""Table replication from a change data capture (CDC) stream."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.registry import job
from tillbook.schemas import CUSTOMERS
from tillbook.sources.keyed import Replica
from tillbook.sources.parquet import read_change_logs, read_shop_tables
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.replay import (
    DELIVERIES,
    Writers,
    create_change_log_source,
    replay_streams,
)

CUSTOMERS_REPLICA = "customers_replica"


def build_replica_writers(changes_df: DataFrame, replica: Replica) -> Writers:
    """Build a writer that idempotently merges each micro-batch of ``changes_df`` into ``replica``."""
    return {
        replica.name: changes_df.writeStream.foreachBatch(
            lambda batch_df, _: replica.merge(batch_df)
        )
    }


@job
def stream_upsert_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain a replica of the customers table from its change stream."""
    warehouse = warehouse or Warehouse.fresh(spark)
    replica = Replica(warehouse, CUSTOMERS_REPLICA, CUSTOMERS.key)
    replica.start_from(read_shop_tables(spark, data_dir)["customers"])
    source = create_change_log_source(
        "customers", read_change_logs(spark, data_dir)["customers"]
    )
    replay_streams(
        warehouse,
        "replication",
        [source],
        lambda changes_df: build_replica_writers(changes_df, replica),
        deliveries,
    )
    return replica.current_rows().select(CUSTOMERS.columns)
