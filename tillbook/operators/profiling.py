"""Data profiling for any table: control totals, a fingerprint and per-column statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import zero_if_null, top_by, total
from tillbook.operators.frames import union_labelled


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return one row of totals for reconciling a copy with its source. The first column is treated as the ID."""
    id_col = F.col(df.columns[0])
    null_count = sum(F.count_if(F.col(name).isNull()) for name in df.columns)
    text_lengths = [
        total(F.char_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    return df.agg(
        F.count("*").alias("row_count"),
        F.min(id_col).alias("min_id"),
        F.max(id_col).alias("max_id"),
        F.sum(id_col.cast("decimal(38,0)")).alias("id_sum"),
        null_count.alias("null_values"),
        sum(text_lengths, F.lit(0)).cast("bigint").alias("text_length"),
    )


def fingerprint(*columns: Column | str) -> Column:
    """Return an aggregate checksum of ``columns`` that is independent of row order."""
    return F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact counts, min, max and mode, breaking ties by the smallest value.

    Values are compared in their native type and reported as strings. For Parquet input, each column is read once.
    """
    non_null_count = F.when(F.col("value").isNotNull(), F.col("count"))
    aggregations = [
        total("count").alias("row_count"),
        (total("count") - total(non_null_count)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").cast("string").alias("min_value"),
        F.max("value").cast("string").alias("max_value"),
        top_by("value", non_null_count).cast("string").alias("top_value"),
        zero_if_null(F.max(non_null_count)).alias("top_count"),
    ]
    profiles = {
        name: df.groupBy(F.col(name).alias("value")).count().agg(*aggregations)
        for name in df.columns
    }
    return union_labelled("column_name", profiles)
