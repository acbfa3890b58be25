"""Compare groups (families) of rows in bounded-size tiles and report matches without materializing all pairs."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import prepare_for_skew_join


def compute_block_counts(members: DataFrame, capacity: int) -> DataFrame:
    """Compute the number of ``blocks`` per ``family``, targeting a total ``weight`` of ``capacity`` per block."""
    return members.groupBy("family").agg(
        F.least(F.count("*"), F.ceil(F.sum("weight") / capacity)).alias("blocks")
    )


def hash_to_block(node_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(node_col, F.lit(seed)), "blocks")


def replicate_to_tiles(
    members: DataFrame, pairs: DataFrame, capacity: int
) -> DataFrame:
    """Replicate each member (``node``, ``family``, ``weight``) to every ``tile`` it belongs to.

    ``pairs`` lists the (``family``, ``other``) pairs to compare, in both directions. Families are split into
    blocks, and a tile pairs one block from each family. Within a tile, ``is_left`` rows are compared with
    the remaining rows, or a single block is compared with itself.
    """
    block_counts = compute_block_counts(members, capacity)
    pairs_with_counts = pairs.join(block_counts, "family").join(
        block_counts.toDF("other", "other_blocks"), "other"
    )
    other_block = F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
    replicated = members.join(
        prepare_for_skew_join(pairs_with_counts), "family"
    ).withColumn("block", other_block)
    own_key = F.struct("family", hash_to_block("node").alias("block"))
    other_key = F.struct(F.col("other").alias("family"), "block")
    tile = F.struct(
        F.least(own_key, other_key).alias("left"),
        F.greatest(own_key, other_key).alias("right"),
    )
    return replicated.select(
        *members.columns, tile.alias("tile"), (own_key <= other_key).alias("is_left")
    )


def find_component_roots(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each id's connected component. Edges ``(src, dst)`` are indices into ``ids``."""
    unique_ids, rank = np.unique(ids, return_inverse=True)
    src = rank[src]
    dst = rank[dst]
    parent = np.arange(len(unique_ids))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return unique_ids[parent[rank]]


def with_component_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``id`` in each row's connected component, given edges ``(a, b)``."""
    roots = connected_components(edges).toDF("id", "root")
    return (
        df.join(roots, "id", "left")
        .withColumn("component_id", F.coalesce("root", "id"))
        .drop("root")
    )
