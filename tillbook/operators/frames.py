"""Helpers to union, split and concurrently process DataFrames."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import pairwise
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union ``dfs``, adding each DataFrame's label as a new first column."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def split_in_order(df: DataFrame, sort_key: Column, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of similar size by a non-null integer key. Equal keys stay together."""
    if num_splits == 1:
        return [df]
    quantiles = [i / num_splits for i in range(1, num_splits)]
    bounds = df.agg(F.percentile_approx(sort_key, quantiles)).first()[0] or [0] * len(
        quantiles
    )
    inner_ranges = [
        (sort_key > low) & (sort_key <= high) for low, high in pairwise(bounds)
    ]
    return [
        df.filter(in_range)
        for in_range in (sort_key <= bounds[0], *inner_ranges, sort_key > bounds[-1])
    ]


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run a few independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
