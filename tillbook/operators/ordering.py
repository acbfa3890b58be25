"""Row numbers, running sums and lag/lead for groups of any size.

A standard window sorts each group in a single task, or the whole table if it is unpartitioned.
This module instead range-partitions the rows into slices of about equal size. Windows run within each
slice, and one summary row per group and slice carries state across slice boundaries.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.checkpoints import CheckpointFn, materialize
from tillbook.functions.measures import as_column, zero_if_null

SORT_POSITION = "_place"
"""A column that increases monotonically in sort order, with gaps."""

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four parts so that it can be evaluated across slices."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    from_other_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Build a measure that sums the current row and all preceding rows in its group."""
    return WindowMeasure(
        within_slice=lambda window: zero_if_null(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
        ),
        slice_summary=F.sum(value),
        from_other_slices=lambda slice_sums, window: zero_if_null(
            F.sum(slice_sums).over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        combine=operator.add,
    )


def previous(value: Column | str) -> WindowMeasure:
    """Build a lag measure: the previous row's value, or null on the group's first row."""
    return _offset_measure(value, F.lag, F.max_by)


def following(value: Column | str) -> WindowMeasure:
    """Build a lead measure: the next row's value, or null on the group's last row."""
    return _offset_measure(value, F.lead, F.min_by)


def _offset_measure(
    value: Column | str, offset_fn: Callable, boundary_fn: Callable
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = F.struct(as_column(value).alias("value"))
    return WindowMeasure(
        within_slice=lambda window: offset_fn(wrapped).over(window),
        slice_summary=boundary_fn(wrapped, SORT_POSITION),
        from_other_slices=lambda boundary_values, window: offset_fn(
            boundary_values
        ).over(window),
        combine=lambda local, carried: F.coalesce(local, carried)["value"],
    )


@dataclass(frozen=True)
class OrderedFrame:
    """A DataFrame whose row order is recorded in the ``SORT_POSITION`` column. Filtering preserves the order."""

    rows: DataFrame

    @classmethod
    def by(
        cls, df: DataFrame, *order_by: Column | str, store: CheckpointFn = materialize
    ) -> OrderedFrame:
        """Range-partition and sort ``df`` by columns that uniquely identify its rows.

        Partition boundaries come from a random sample, so the result is materialized to give
        later reads and task retries the same slices.
        """
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        return cls(
            store(sorted_df.withColumn(SORT_POSITION, F.monotonically_increasing_id()))
        )

    def annotate(
        self, group: Sequence[str] = (), **measures: WindowMeasure
    ) -> DataFrame:
        """Add a column for each measure, computed per ``group``, or over all rows if no group is given."""
        # A segment is the rows of one group within one slice.
        segment_keys = {"_slice": _slice(), "_group": F.struct(F.lit(True), *group)}
        df = self.rows.withColumns(segment_keys)
        within_segment = Window.partitionBy(*segment_keys).orderBy(SORT_POSITION)
        across_segments = Window.partitionBy("_group").orderBy("_slice")
        summary_cols, carry_cols, result_cols = [], [], {}
        for name, measure in measures.items():
            summary_cols.append(measure.slice_summary.alias(name))
            carry_cols.append(
                measure.from_other_slices(F.col(name), across_segments).alias(name)
            )
            result_cols[name] = measure.combine(
                measure.within_slice(within_segment), F.col("_carried")[name]
            )
        headers = (
            df.groupBy(*segment_keys)
            .agg(*summary_cols)
            .select(*segment_keys, F.struct(*carry_cols).alias("_carried"))
        )
        # Use one task per slice. Hash partitioning would give some tasks five slices and leave a third empty.
        num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        with_headers = df.unionByName(
            headers, allowMissingColumns=True
        ).repartitionById(num_tasks, F.col("_slice"))
        # A header row has a null sort position, so it sorts first in its segment.
        carried = F.first("_carried").over(
            within_segment.rowsBetween(Window.unboundedPreceding, 0)
        )
        df = with_headers.withColumn("_carried", carried).filter(
            F.col(SORT_POSITION).isNotNull()
        )
        return df.withColumns(result_cols).drop(*segment_keys, "_carried")


def _slice() -> Column:
    return F.shiftright(SORT_POSITION, _ROW_BITS).cast("int")


def with_serial_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[Column | str],
    after: Column | int = 0,
) -> DataFrame:
    """Assign consecutive IDs ``after + 1``, ``after + 2``, ... in the given order.

    After a single shuffle to sort, each ID is the row's index within its slice plus the sizes of
    the preceding slices. There is one slice per shuffle partition, regardless of row count.
    """
    sorted_df = OrderedFrame.by(df, *order_by).rows
    slice_sizes = dict(sorted_df.groupBy(_slice()).count().collect())
    offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=0,
    )
    slice_offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        _slice()
    ]
    row_index = F.col(SORT_POSITION).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(id_col, slice_offset + row_index + 1 + after).drop(
        SORT_POSITION
    )


def get_max_id(df: DataFrame, key: str) -> Column:
    """Return the maximum ``key`` in ``df``, or 0 if there is none, as a scalar subquery."""
    return df.agg(zero_if_null(F.max(key))).scalar()


def fill_missing_ids(
    df: DataFrame, key: str, order_by: Sequence[str], after: Column | None = None
) -> DataFrame:
    """Assign IDs to rows whose ``key`` is null, by default continuing from the maximum existing key."""
    after = get_max_id(df, key) if after is None else after
    numbered = with_serial_ids(df.filter(F.col(key).isNull()), key, order_by, after)
    return df.filter(F.col(key).isNotNull()).unionByName(numbered)
