"""Tables that support exactly-once appends from ``foreachBatch``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.checkpoints import CheckpointFn, measured, scratch_tables
from tillbook.functions.periods import utc_day
from tillbook.sources.warehouse import Warehouse

BATCH_ID_COLUMN = "stream_batch"

_LAST_BATCH_PROPERTY = "tillbook.last_batch"


def foreach_batch_with_store(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame, int, CheckpointFn], None]
) -> DataStreamWriter:
    """Wrap ``foreachBatch``, also passing a function that materializes intermediate results until the batch ends."""

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        with scratch_tables(stream_df.sparkSession) as checkpoint:
            batch_fn(batch_df, batch, checkpoint)

    return stream_df.writeStream.foreachBatch(process_batch)


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table partitioned by micro-batch ID for idempotent writes.

    On restart, Spark replays the last batch with the same ID and rows, overwriting that batch's
    partitions. The table is therefore tied to a single streaming checkpoint.
    """

    warehouse: Warehouse
    name: str
    also_partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch: int) -> None:
        """Write a batch. Reject IDs below the last one, which indicate a lost checkpoint and would overwrite history."""
        if self.warehouse.exists(self.name) and batch < int(
            self.warehouse.properties(self.name).get(_LAST_BATCH_PROPERTY, 0)
        ):
            raise RuntimeError(
                f"Table {self.name} was written by a stream with another checkpoint"
            )
        batch_df = df.withColumn(BATCH_ID_COLUMN, F.lit(batch).cast("bigint"))
        self.warehouse.overwrite(
            self.name, batch_df, [*self.also_partition_by, BATCH_ID_COLUMN]
        )
        self.warehouse.set_property(self.name, _LAST_BATCH_PROPERTY, str(batch))

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def before(self, batch: int, like: DataFrame) -> DataFrame:
        """Return the rows from batches before ``batch``, projected to the columns of ``like``."""
        if not self.warehouse.exists(self.name):
            return like.limit(0)
        return self.read().filter(F.col(BATCH_ID_COLUMN) < batch).select(like.columns)


@dataclass(frozen=True)
class ChangeDeduplicator:
    """Deduplicates a change stream by ``identity``, recording the batch in which each change first arrived.

    Changes are partitioned by change date, so a batch reads only its own dates plus or minus ``days_around`` days.
    """

    warehouse: Warehouse
    name: str
    identity: Sequence[str] = ("change_id",)
    days_around: int = 0

    def add(
        self, changes_df: DataFrame, batch: int, checkpoint: CheckpointFn
    ) -> DataFrame:
        """Store changes not seen in earlier batches and return all stored changes in this batch's date window."""
        table = BatchPartitionedTable(
            self.warehouse, self.name, also_partition_by=["changed_on"]
        )
        incoming_df = changes_df.distinct().withColumn(
            "changed_on", utc_day("changed_at")
        )
        incoming_df, stats = measured(
            checkpoint, incoming_df, days=F.collect_set(F.unix_date("changed_on"))
        )
        days = {
            day + offset
            for day in stats["days"]
            for offset in range(-self.days_around, self.days_around + 1)
        }
        partition_filter = F.col("changed_on").isin(
            [F.date_from_unix_date(F.lit(day)) for day in sorted(days)]
        )
        existing_df = table.before(batch, like=incoming_df).filter(partition_filter)
        table.write(
            incoming_df.join(existing_df, list(self.identity), "left_anti"), batch
        )
        return table.read().filter(partition_filter)
