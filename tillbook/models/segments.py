"""Customer segmentation by k-means clustering on each customer's share of spending per category."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.checkpoints import (
    CheckpointFn,
    materialize_columnar,
    measured,
    scratch_tables,
)
from tillbook.functions.measures import safe_divide, total_amount
from tillbook.operators.joins import prepare_for_skew_join
from tillbook.operators.ordering import with_serial_ids
from tillbook.plans.lines import DEFAULT_RULES, Rules, kept_lines
from tillbook.registry import job
from tillbook.schemas import Tables
from tillbook.sources.parquet import read_shop_tables

NUM_SEGMENTS = 8

_CUSTOMERS_PER_TASK = 1_000_000
_MIN_TASKS = 8
_MAX_ITERATIONS = 50


def compute_spending_shares(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each purchased category's ``share`` of a customer's ``total_revenue``, where that total is positive."""
    spending = (
        kept_lines(tables, rules)
        .groupBy("customer_id", "category")
        .agg(F.sum("line_total").alias("revenue"))
    )
    totals = spending.groupBy("customer_id").agg(
        total_amount("revenue").alias("total_revenue")
    )
    return spending.join(
        totals.filter(F.col("total_revenue") > 0), "customer_id"
    ).select(
        "customer_id",
        "total_revenue",
        "category",
        safe_divide("revenue", "total_revenue").alias("share"),
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector by parsing its serialized form from JSON, since no built-in function creates one."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _fit_segments(
    shares: DataFrame, segments: int, seed: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Assign each customer a ``segment`` by running k-means on sparse vectors with one dimension per category."""
    dimensions = with_serial_ids(
        shares.select("category").distinct(), "dimension", ["category"], after=-1
    )
    entries = F.sort_array(F.collect_list(F.struct("dimension", "share")))
    feature_vector = _sparse_vector(
        dimensions.count(), entries["dimension"], entries["share"]
    ).alias("features")
    features_df = (
        shares.join(dimensions, "category").groupBy("customer_id").agg(feature_vector)
    )
    features_df, metrics = measured(checkpoint, features_df, customers=F.count("*"))
    if not metrics["customers"]:
        return features_df.select("customer_id", F.lit(0).alias("segment"))
    # k-means samples its initial centroids per partition, so fix the partitioning and order for reproducibility.
    num_partitions = max(_MIN_TASKS, metrics["customers"] // _CUSTOMERS_PER_TASK)
    train_df = features_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    # The block solver, which Spark may otherwise choose, fails if there are fewer distinct vectors than segments.
    k_means = KMeans(
        k=segments,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        solver="row",
        predictionCol="segment",
    )
    return checkpoint(k_means.fit(train_df).transform(features_df).drop("features"))


def segment_customers(
    tables: Tables,
    segments: int = NUM_SEGMENTS,
    seed: int = 1,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each customer's k-means ``segment`` and their Euclidean ``distance`` from its centroid."""
    with scratch_tables(tables["orders"].sparkSession) as checkpoint:
        shares = checkpoint(compute_spending_shares(tables, rules))
        assignments = _fit_segments(shares, segments, seed, checkpoint)
        shares = shares.join(assignments, "customer_id")
        share_sums = shares.groupBy("segment", "category").agg(
            F.sum("share").alias("sum")
        )
        centroids = share_sums.join(
            assignments.groupBy("segment").count(), "segment"
        ).withColumn("mean", safe_divide("sum", "count"))
        # Use decimals so that subtracting the purchased categories' squares from the segment total is exact.
        centroids = checkpoint(
            centroids.withColumn("square", (F.col("mean") ** 2).cast("decimal(38,18)"))
        )
        squared_norms = prepare_for_skew_join(
            centroids.groupBy("segment").agg(F.sum("square").alias("squares"))
        )
        customers = (
            shares.join(centroids, ["segment", "category"])
            .groupBy("customer_id", "total_revenue", "segment")
            .agg(
                F.sum((F.col("share") - F.col("mean")) ** 2).alias("bought"),
                F.sum("square").alias("own_squares"),
            )
            .join(squared_norms, "segment")
        )
        distance = F.sqrt(
            F.col("bought") + (F.col("squares") - F.col("own_squares"))
        ).alias("distance")
        return materialize_columnar(
            customers.select("customer_id", "total_revenue", "segment", distance)
        )


@job
def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers into segments (eight by default) by their share of spending per category."""
    return segment_customers(read_shop_tables(spark, data_dir), segments)
