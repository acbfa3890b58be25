"""Apply change data capture (CDC) logs that may contain late, out-of-order or duplicate rows.

For each key, the change with the latest ``changed_at`` wins, with ties broken by the highest ``change_id``.
An ``op`` of ``delete`` removes the row; any other ``op`` upserts it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize
from tillbook.operators.joins import semi_join, anti_join, prepare_for_skew_join
from tillbook.operators.ordering import OrderedFrame, following, previous, running_sum

VERSION_COLUMNS = ["changed_at", "change_id"]


def is_delete() -> Column:
    return F.col("op") == "delete"


def get_latest_changes(changes: DataFrame, *key_cols: str) -> DataFrame:
    """Return the latest change for each key. Using an aggregate reduces hot keys before the shuffle."""
    other_cols = [name for name in changes.columns if name not in key_cols]
    latest_change = F.max_by(F.struct(*other_cols), F.struct(*VERSION_COLUMNS)).alias(
        "winner"
    )
    return changes.groupBy(*key_cols).agg(latest_change).select(*key_cols, "winner.*")


def apply_changes(base_df: DataFrame, changes: DataFrame, key_col: str) -> DataFrame:
    """Return ``base_df`` with the upserts and deletes in ``changes`` applied."""
    upserts = get_latest_changes(
        changes.select(*VERSION_COLUMNS, "op", *base_df.columns), key_col
    ).filter(~is_delete())
    return anti_join(base_df, changes, key_col).unionByName(
        prepare_for_skew_join(upserts.select(base_df.columns))
    )


def as_initial_inserts(base_df: DataFrame) -> DataFrame:
    """Convert rows to insert records with a null version, so that any real change supersedes them."""
    return base_df.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("bigint"),
            "op": F.lit("insert"),
        }
    )


def build_scd2_history(
    base_df: DataFrame, changes: DataFrame, key_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history: one row per continuous period in which a key had the same ``tracked_cols`` values.

    ``valid_from`` is null for the initial version from ``base_df``, and ``valid_to`` is null for the current version.
    If a key has several changes with the same timestamp, only the one with the highest ``change_id`` applies.
    """
    columns = [key_col, *VERSION_COLUMNS, "op", *tracked_cols]
    deduped_changes = get_latest_changes(changes.select(columns), key_col, "changed_at")
    state = F.when(~is_delete(), F.struct(*tracked_cols)).alias("state")
    # Most keys never change, so keep them out of the sort.
    unchanged = anti_join(base_df, changes, key_col).select(
        key_col, F.lit(1).alias("version_no"), *tracked_cols
    )
    initial_inserts = as_initial_inserts(semi_join(base_df, changes, key_col)).select(
        columns
    )
    states = OrderedFrame.by(
        initial_inserts.unionByName(deduped_changes).select(
            key_col, "changed_at", state
        ),
        key_col,
        "changed_at",
    )
    transitions = states.annotate([key_col], before=previous("state")).filter(
        ~F.col("state").eqNullSafe(F.col("before"))
    )
    periods = OrderedFrame(materialize(transitions.drop("before"))).annotate(
        [key_col],
        version_no=running_sum(F.col("state").isNotNull().cast("int")),
        valid_to=following("changed_at"),
    )
    versions = periods.filter(F.col("state").isNotNull()).select(
        key_col,
        F.col("version_no").cast("int"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )
    history = versions.unionByName(unchanged, allowMissingColumns=True)
    return history.withColumn("is_current", F.col("valid_to").isNull())
