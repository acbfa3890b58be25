"""Joins that stay balanced when the join key is skewed.

No input table is forced to broadcast. Spark broadcasts tables it estimates to be small; otherwise adaptive
query execution (AQE) splits skewed partitions across tasks. That requires three conditions,
which the query plans in this library satisfy:

- both sides come directly from a shuffle (``prepare_for_skew_join`` ensures this),
- the next step doesn't rely on the join's partitioning (so plans aggregate by a key before joining on it), and
- the skew shows in bytes: a key-only column compresses to almost nothing, so it is aggregated rather than joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.files import get_total_bytes
from tillbook.operators.partitioning import (
    get_shuffle_partitions,
    get_size_setting,
    estimate_task_count,
    task_memory,
)

# Bloom filter size in 64-bit words. It is broadcast to every executor, so it is capped regardless of key count.
_SIEVE_WORDS = 1 << 20
# After column pruning, Spark may broadcast a table whose files are this many times the broadcast threshold.
_BROADCAST_MARGIN = 4
# Approximate ratio of a hash table's in-memory size to the compressed file size of its rows.
_HASH_GROWTH = 16
# Joined rows may be buffered in memory for the next shuffle, so a join gets this many times more tasks than a scan.
_JOIN_GROWTH = 4
# Minimum ratio of the probe side's size to the combined size of all lookup table replicas.
_COPY_RATIO = 8


def _file_bytes(df: DataFrame) -> int:
    return 0 if df.isStreaming else get_total_bytes(df.sparkSession, df.inputFiles())


def _can_broadcast(df: DataFrame, lookup: DataFrame) -> bool:
    """Return whether to let Spark try a broadcast. For a large ``df`` it must be certain, as the fallback sorts."""
    spark = lookup.sparkSession
    lookup_bytes = _file_bytes(lookup)
    threshold = get_size_setting(spark, "spark.sql.autoBroadcastJoinThreshold")
    if lookup_bytes > _BROADCAST_MARGIN * threshold:
        return False
    if lookup_bytes <= threshold or _file_bytes(df) <= get_size_setting(
        spark, "spark.sql.files.maxPartitionBytes"
    ):
        return True
    return (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _plan_partitions_and_replicas(df: DataFrame, lookup: DataFrame) -> tuple[int, int]:
    """Return partition and replica counts: the session default and 1, or more if a partition exceeds task memory."""
    spark = df.sparkSession
    input_bytes = _file_bytes(df)
    shuffle_partitions = get_shuffle_partitions(spark)
    num_tasks = (
        estimate_task_count(df, _JOIN_GROWTH)
        if input_bytes / shuffle_partitions * _HASH_GROWTH > task_memory(spark)
        else shuffle_partitions
    )
    if num_tasks <= shuffle_partitions:
        return shuffle_partitions, 1
    return num_tasks, min(
        num_tasks, max(1, input_bytes // (_file_bytes(lookup) * _COPY_RATIO))
    )


def _should_hash_join(df: DataFrame, lookup: DataFrame, num_partitions: float) -> bool:
    """Return whether ``lookup`` is smaller than ``df`` and fits in task memory once partitioned. Reads no rows."""
    spark = lookup.sparkSession
    lookup_bytes = _file_bytes(lookup)
    lookup_fraction = lookup_bytes / (lookup_bytes + _file_bytes(df))
    partition_bytes = lookup_bytes / num_partitions
    coalesced_bytes = min(
        lookup_bytes,
        lookup_fraction
        * get_size_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"),
    )
    return lookup_fraction < 0.5 and max(
        partition_bytes, coalesced_bytes
    ) * _HASH_GROWTH <= task_memory(spark)


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with about one row per ``key``, without buffering ``df`` in memory.

    Prefers a shuffled hash join to a sort-merge join, with ``lookup`` as the build side and ``df`` streamed.
    A hash table can't spill, so Spark picks the strategy if it might not fit or no file sizes are available.

    If the session has too few shuffle partitions, the task count scales with the input size instead. AQE doesn't
    split such partitions, so hot keys are salted across replicas of ``lookup``, as far as its size allows.
    """
    if _can_broadcast(df, lookup):
        return df.join(lookup, key, how)
    num_tasks, num_replicas = _plan_partitions_and_replicas(df, lookup)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        # Right and full outer joins would emit the unmatched rows of every replica.
        num_replicas = 1
    if not _should_hash_join(df, lookup, num_tasks / num_replicas):
        return df.join(lookup, key, how)
    if num_tasks == get_shuffle_partitions(df.sparkSession):
        return df.join(lookup.hint("shuffle_hash"), key, how)
    join_keys = [key, "_copy"]
    salted = df.withColumn("_copy", F.spark_partition_id() % num_replicas).repartition(
        num_tasks, *join_keys
    )
    replicated = lookup.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    ).repartition(num_tasks, *join_keys)
    return salted.join(replicated.hint("shuffle_hash"), join_keys, how).drop("_copy")


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance a DataFrame that was just aggregated or joined by a key, before another join on that key.

    Otherwise Spark would reuse its partitioning, and AQE could not split the other side's skewed partitions.
    """
    return lookup.hint("rebalance")


def get_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``, prepared for a join to a skewed DataFrame."""
    return prepare_for_skew_join(
        df.select(key).filter(F.col(key).isNotNull()).distinct()
    )


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``. Either side may have duplicate keys."""
    return df.join(get_distinct_keys(other, key), key, "left_semi").select(df.columns)


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is null or has no match in ``other``."""
    return df.join(get_distinct_keys(other, key), key, "left_anti").select(df.columns)


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``other`` and rows whose key is not.

    Uses a Bloom filter, suited to a large stored table and far fewer keys. Only the first result needs an exact join.
    """

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        one = F.lit(1).cast("bigint")
        bit_positions = (
            F.shiftright(hashed, shift).bitwiseAND(63).cast("int") for shift in (32, 40)
        )
        first_bit, second_bit = (
            F.call_function("shiftleft", one, position) for position in bit_positions
        )
        return F.pmod(hashed, F.lit(_SIEVE_WORDS)), first_bit.bitwiseOR(second_bit)

    word_index, mask = hash_to_word_and_mask(
        F.col(key).try_cast(df.schema[key].dataType)
    )
    bloom_filter = F.broadcast(
        other.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    word_index, mask = hash_to_word_and_mask(F.col(key))
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def with_match_flag(
    df: DataFrame, other: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key exists in ``other``. No rows are dropped or duplicated."""
    joined = df.join(
        get_distinct_keys(other, key).withColumn(flag_col, F.lit(True)), key, "left"
    )
    return joined.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))
