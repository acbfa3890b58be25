"""Exact ranks and quantiles that avoid sorting an entire group in a single task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.ordering import OrderedFrame, running_sum

_SALT_BUCKETS = 4096


def top_rows_with_total(
    df: DataFrame, group: str, value: str, key: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows by ``value`` in each group, with their ``rank`` and the ``group_total``.

    Ties are broken by the lower ``key``. Each group is first ranked and summed within salt buckets,
    so only the top rows of each bucket reach the final ranking.
    """

    def select_top_rows(
        input_df: DataFrame, partition_cols: list, amount: Column
    ) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(F.desc(value), key)
        total_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = input_df.withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "group_total": F.sum(amount).over(total_window),
            }
        )
        return ranked.filter(F.col("rank") <= count)

    top_per_bucket = select_top_rows(
        df, [group, F.pmod(F.xxhash64(key), F.lit(_SALT_BUCKETS))], F.col(value)
    )
    return select_top_rows(
        top_per_bucket, [group], F.when(F.col("rank") == 1, F.col("group_total"))
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score from 1 to ``levels`` for each metric: 1 + floor(``levels`` * rows with a lower value / total rows).

    The exact threshold for each score is computed from a histogram, and the rows are then
    scored against those thresholds without being sorted. ``df`` is scanned several times.
    """
    values = df.withColumns(dict(metrics)).unpivot([], list(metrics), "merit", "value")
    histogram = OrderedFrame.by(
        values.groupBy("merit", "value").count(), "merit", "value"
    )
    cumulative = histogram.annotate(["merit"], so_far=running_sum("count"))
    cumulative = cumulative.withColumn("all_rows", df.agg(F.count("*")).scalar())
    rows_below = F.col("so_far") - F.col("count")
    threshold_exprs = [
        F.min(F.when(rows_below * levels >= F.col("all_rows") * level, F.col("value")))
        for level in range(1, levels)
    ]
    thresholds = dict(
        cumulative.groupBy("merit")
        .agg(F.array_compact(F.array(*threshold_exprs)))
        .collect()
    )
    return df.withColumns(
        {
            name: sum(
                (
                    (metric >= threshold).cast("int")
                    for threshold in thresholds.get(name, [])
                ),
                F.lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def compute_quartiles(df: DataFrame, group: str, value: str) -> DataFrame:
    """Compute ``q1`` and ``q3`` per group: the values at positions ceil(n/4) and ceil(3n/4) of its n sorted rows.

    Intended for low-cardinality values such as counts, since the window holds one row per distinct value.
    """
    running_window = Window.partitionBy(group).orderBy(value)
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = df.groupBy(group, value).count()
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(running_window),
            "all_rows": F.sum("count").over(total_window),
        }
    )

    def get_quartile(quartile: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 4 >= F.col("all_rows") * quartile, F.col(value))
        )

    return cumulative.groupBy(group).agg(
        get_quartile(1).alias("q1"), get_quartile(3).alias("q3")
    )
