"""Helpers for reading corpus tables and filtering documents by id, broadcasting when safe to avoid shuffling text."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000
"""Maximum row count to broadcast: tens of MB for a few fixed-width columns."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small. Larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def typed_literal(value: object, data_type: str) -> Column:
    """Encode a list or mapping as a single literal in the query plan, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )
