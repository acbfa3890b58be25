"""Partitioning helpers that keep per-task memory bounded as the input grows.

Spark sizes a task by its compressed input bytes, regardless of the work it does. A task that sorts both sides
of a join, fans out the rows and aggregates them holds all of that in memory at once. These helpers add a stage
boundary before such a step, so that its tasks are sized separately.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import is_local
from tillbook.files import get_total_bytes

# To keep every core busy, a small input may be split into this many times more tasks than its size requires.
_MAX_SPLIT_FACTOR = 16
_SALT_BUCKETS = 64


def get_size_setting(spark: SparkSession, name: str, *default: str) -> int:
    """Return a size setting such as ``64m`` in bytes, or 0 if it is disabled by a negative value."""
    value = spark.conf.get(name, *default)
    return (
        0
        if value.startswith("-")
        else spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(value)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions Spark uses for joins and aggregations, regardless of input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_memory(spark: SparkSession) -> float:
    """Estimate the memory available per task, in bytes, when all executor cores are busy."""
    sc = spark.sparkContext
    if is_local(spark):
        heap_bytes = get_size_setting(spark, "spark.driver.memory", "1g")
        num_cores = sc.defaultParallelism
    else:
        num_executors = max(1, len(sc._jsc.sc().statusTracker().getExecutorInfos()) - 1)
        heap_bytes = get_size_setting(spark, "spark.executor.memory", "1g")
        num_cores = (
            int(spark.conf.get("spark.executor.cores", "0"))
            or sc.defaultParallelism / num_executors
        )
    return (
        heap_bytes * float(spark.conf.get("spark.memory.fraction", "0.6")) / num_cores
    )


def estimate_task_count(df: DataFrame, growth: int) -> int:
    """Estimate the task count for a step that needs ``growth`` times the memory of scanning ``df``'s input files.

    Based on ``spark.sql.files.maxPartitionBytes``, falling back to the shuffle partition count if there are no files.
    Reads no rows.
    """
    spark, files = df.sparkSession, df.inputFiles()
    if not files:
        return get_shuffle_partitions(spark)
    min_tasks = (
        get_total_bytes(spark, files)
        * growth
        / get_size_setting(spark, "spark.sql.files.maxPartitionBytes")
    )
    return math.ceil(
        max(
            1,
            min_tasks,
            min(min_tasks * _MAX_SPLIT_FACTOR, spark.sparkContext.defaultParallelism),
        )
    )


def spread(df: DataFrame, *keys: Column | str, growth: int) -> DataFrame:
    """Repartition by ``keys`` into ``estimate_task_count`` partitions. The combined key must not be skewed."""
    return df.repartition(estimate_task_count(df, growth), *keys)


def rebalance_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Co-locate rows by key, so that the next aggregation holds few groups per task.

    Skewed keys are safe, since AQE splits partitions that exceed the advisory size. It wouldn't if the aggregation
    could reuse this partitioning, which is why the rows are partitioned by a copy of the keys.
    """
    return (
        df.withColumn("_copy", F.struct(*keys)).hint("rebalance", "_copy").drop("_copy")
    )


def lane(key: str) -> Column:
    """Hash ``key`` into one of a fixed number of salt buckets, for splitting a skewed group."""
    return F.pmod(F.xxhash64(key), F.lit(_SALT_BUCKETS))


def partition_id_for(num_partitions: int, *keys: str) -> Column:
    """Hash ``keys`` to a partition ID for ``repartitionById``."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")
