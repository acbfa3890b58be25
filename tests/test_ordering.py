import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.shops import create_df
from tillbook.operators.frames import split_in_order
from tillbook.operators.ordering import (
    SORT_POSITION,
    OrderedFrame,
    fill_missing_ids,
    following,
    previous,
    running_sum,
    with_serial_ids,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def events(spark):
    """Return events with nullable keys and values. Half share one key, so that group spans several partitions."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([5, rng.choice([None, *range(12)])]),
            time,
            rng.choice([None, -2, 1, 7]),
        )
        for time in range(400)
    ]
    return create_df(
        spark, rng.sample(rows, len(rows)), "key bigint, time bigint, value bigint"
    )


@pytest.mark.parametrize(
    ("group", "order"),
    [(["key"], ["key", "time"]), (["key"], ["time"]), ([], ["time"])],
)
def test_measures_across_partitions_match_native_window_functions(events, group, order):
    measures = {
        "total": running_sum("value"),
        "before": previous("value"),
        "after": following("value"),
    }
    window = Window.partitionBy(*group).orderBy("time")
    expected_columns = [
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.lag("value").over(window),
        F.lead("value").over(window),
    ]
    assert collect_sorted_rows(
        OrderedFrame.by(events, *order).annotate(group, **measures).drop(SORT_POSITION)
    ) == collect_sorted_rows(events.select("*", *expected_columns))


@pytest.mark.parametrize("partitions", [1, 13])
def test_serial_ids_have_no_gaps_regardless_of_partitioning(events, partitions):
    numbered_df = with_serial_ids(
        events.repartition(partitions), "id", [F.desc("time")], after=2**40
    )
    assert collect_sorted_rows(numbered_df.select("time", "id")) == [
        (time, 2**40 + 400 - time) for time in range(400)
    ]


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ([None, None], [1, 2]),
        ([None, 9, None, 3], [10, 9, 11, 3]),
        ([-5, None], [-5, -4]),
    ],
)
def test_missing_ids_are_assigned_after_max_id(spark, given, expected):
    df = create_df(spark, enumerate(given), "row_id bigint, id bigint")
    assert collect_sorted_rows(fill_missing_ids(df, "id", ["row_id"])) == list(
        enumerate(expected)
    )


def test_splits_are_contiguous_and_complete(events):
    splits = [
        [time for (time,) in collect_sorted_rows(split_df.select("time"))]
        for split_df in split_in_order(events, F.col("time"), 3)
    ]
    assert sum(splits, []) == list(range(400))
    assert min(map(len, splits)) > 100
