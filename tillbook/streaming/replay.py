"""Replay stored tables as streams, for backfills and restart testing."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.files import SharedPath
from tillbook.operators.frames import split_in_order
from tillbook.operators.joins import anti_join
from tillbook.sources.warehouse import Warehouse

DELIVERIES = 3

Writers = Mapping[str, DataStreamWriter]
"""Stream writers that are ready to start, keyed by checkpoint name."""


@dataclass(frozen=True)
class ReplaySource:
    """Stored rows to replay as a stream, identified by ``key`` and ordered by the integer ``position``."""

    name: str
    rows: DataFrame
    key: str
    position: Column

    def undelivered(self, input_dir: str) -> DataFrame:
        spark = self.rows.sparkSession
        if not SharedPath(spark, input_dir).exists():
            return self.rows
        return anti_join(
            self.rows, spark.read.schema(self.rows.schema).parquet(input_dir), self.key
        )


def create_change_log_source(name: str, changes_df: DataFrame) -> ReplaySource:
    """Create a source that replays a change log in ``received_at`` order."""
    return ReplaySource(name, changes_df, "change_id", F.unix_micros("received_at"))


def create_table_source(name: str, df: DataFrame, key: str) -> ReplaySource:
    """Create a source that replays a table ordered by its serial ``key``."""
    return ReplaySource(name, df, key, F.col(key))


def catch_up(writers: Writers, checkpoints: str) -> None:
    """Resume each query from its checkpoint, process all available data, then stop."""
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(
                writer.trigger(availableNow=True).start(
                    checkpointLocation=f"{checkpoints}/{name}"
                )
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_streams(
    warehouse: Warehouse,
    name: str,
    sources: Sequence[ReplaySource],
    build_writers: Callable[..., Writers],
    deliveries: int = DELIVERIES,
) -> None:
    """Write ``sources`` in chunks to the streams' input directories, restarting the queries for each chunk.

    ``build_writers`` takes one streaming DataFrame per source. Subsequent replays write only new rows.
    """
    spark = warehouse.spark
    base_dir = warehouse.path(f"streams/{name}")
    sources_by_dir = {f"{base_dir}/inbox/{source.name}": source for source in sources}
    source_chunks = [
        split_in_order(source.undelivered(input_dir), source.position, deliveries)
        for input_dir, source in sources_by_dir.items()
    ]
    for chunks in zip(*source_chunks):
        for input_dir, chunk_df in zip(sources_by_dir, chunks):
            chunk_df.write.parquet(input_dir, mode="append")
        streams = [
            spark.readStream.schema(source.rows.schema).parquet(input_dir)
            for input_dir, source in sources_by_dir.items()
        ]
        catch_up(build_writers(*streams), f"{base_dir}/checkpoints")
