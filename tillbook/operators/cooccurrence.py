"""Exact item co-occurrence counts for baskets of any size.

Every public function takes ``basket_items``: materialized, distinct ``(basket, item)`` rows. All pairs are generated
only for small baskets of up to ``tile`` items, which is linear work. Those pairs are then looked up in large baskets.
In a large basket, only the few items that can't be resolved otherwise are paired, in tiles distributed across tasks.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.checkpoints import (
    CheckpointFn,
    materialize,
    materialize_columnar,
    measured,
    scratch_tables,
)
from tillbook.functions.measures import zero_if_null
from tillbook.operators.frames import union_all
from tillbook.operators.graphs import pagerank
from tillbook.operators.joins import semi_join, prepare_for_skew_join
from tillbook.operators.partitioning import spread

TILE_ITEMS = 256


def compute_basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(F.count("*").alias("size"))


def _count_frequent_items(basket_items: DataFrame, min_baskets: int = 1) -> DataFrame:
    return (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def _split_by_basket_size(
    basket_items: DataFrame, sizes: DataFrame, tile: int, store: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    large_baskets = sizes.filter(F.col("size") > tile)
    if large_baskets.isEmpty():
        return basket_items, basket_items.limit(0)
    large_baskets = store(large_baskets)
    return basket_items.join(large_baskets, "basket", "left_anti"), store(
        basket_items.join(large_baskets, "basket", "left_semi")
    )


def _build_single_tiles(small_baskets: DataFrame) -> DataFrame:
    """Build one tile per basket."""
    return (
        small_baskets.groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .selectExpr("items", "items AS partners")
    )


def _split_into_tiles(basket_items: DataFrame, tile: int) -> DataFrame:
    """Split each basket into blocks of about ``tile`` items and return one row per ordered pair of its blocks."""
    block_counts = compute_basket_sizes(basket_items).select(
        "basket", F.ceil(F.col("size") / tile).alias("blocks")
    )
    blocks = (
        prepare_for_skew_join(
            basket_items.join(prepare_for_skew_join(block_counts), "basket")
        )
        .groupBy("basket", "blocks", F.pmod(F.xxhash64("item"), "blocks").alias("row"))
        .agg(F.collect_list("item").alias("items"))
        .select(
            "basket",
            "row",
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("column"),
            "items",
        )
    )
    # Tiles are small but expensive to process, so fix the partition count to stop AQE from coalescing by size.
    num_tasks = int(basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["basket", "row", "column"]
    transposed = blocks.toDF("basket", "column", "row", "partners")
    return (
        blocks.repartition(num_tasks, *join_keys)
        .join(transposed, join_keys)
        .select("items", "partners")
    )


def _meetings(tiles: DataFrame) -> DataFrame:
    """Explode tiles into item pairs ``(a, b)``, including both orderings and self-pairs."""
    return tiles.select(F.explode("items").alias("a"), "partners").select(
        "a", F.explode("partners").alias("b")
    )


def _look_up(pairs: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Count the large baskets containing each pair by probing its rarer item's baskets. Omit pairs with none."""
    item_counts = prepare_for_skew_join(_count_frequent_items(large_baskets))
    rarer_first = F.when(F.col("of_a") <= F.col("of_b"), F.array("a", "b")).otherwise(
        F.array("b", "a")
    )
    return (
        pairs.join(item_counts.toDF("a", "of_a"), "a")
        .join(item_counts.toDF("b", "of_b"), "b")
        .select("a", "b", rarer_first[0].alias("item"), rarer_first[1].alias("other"))
        .join(large_baskets.select("basket", "item"), "item")
        .join(
            large_baskets.select("basket", F.col("item").alias("other")),
            ["basket", "other"],
            "left_semi",
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("large_baskets"))
    )


def find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    tile: int = TILE_ITEMS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return pairs ``a < b`` in at least ``min_baskets`` baskets, with ``baskets``, ``baskets_a`` and ``baskets_b``.

    Infrequent items are pruned first. A pair in no small basket must occur in ``min_baskets`` large ones, so only
    items in that many are paired there. Pass ``sizes`` to reuse a result of ``compute_basket_sizes``.
    """
    item_counts = materialize_columnar(_count_frequent_items(basket_items, min_baskets))
    frequent = basket_items.select("basket", "item").join(
        item_counts, "item", "left_semi"
    )
    sizes = compute_basket_sizes(frequent) if sizes is None else sizes
    small_baskets, large_baskets = _split_by_basket_size(
        frequent, sizes, tile, materialize_columnar
    )
    frequent_in_large = large_baskets.join(
        prepare_for_skew_join(_count_frequent_items(large_baskets, min_baskets)),
        "item",
        "left_semi",
    )
    small_pairs = _meetings(_build_single_tiles(small_baskets)).withColumn(
        "is_small", F.lit(True)
    )
    candidates = small_pairs.unionByName(
        _meetings(_split_into_tiles(frequent_in_large, tile)), allowMissingColumns=True
    ).filter(F.col("a") < F.col("b"))
    pairs = candidates.groupBy("a", "b").agg(F.count("is_small").alias("baskets"))
    return (
        pairs.join(_look_up(pairs, large_baskets), ["a", "b"], "left")
        .withColumn("baskets", F.col("baskets") + zero_if_null("large_baskets"))
        .filter(F.col("baskets") >= min_baskets)
        .join(item_counts.toDF("a", "baskets_a"), "a")
        .join(item_counts.toDF("b", "baskets_b"), "b")
        .select("a", "b", "baskets", "baskets_a", "baskets_b")
    )


def compute_item_centrality(
    basket_items: DataFrame, tile: int = TILE_ITEMS
) -> DataFrame:
    """Return each connected ``item``'s degree (``neighbours``) and PageRank ``score`` weighted by shared baskets."""
    basket_items = basket_items.select("basket", "item")
    scores = pagerank(basket_items.toDF("clique", "node")).toDF("item", "score")
    with scratch_tables(basket_items.sparkSession) as store:
        small_baskets, large_baskets = _split_by_basket_size(
            basket_items, compute_basket_sizes(basket_items), tile, store
        )
        small_pairs = _meetings(
            _build_single_tiles(spread(small_baskets, "basket", growth=16))
        ).filter(F.col("a") < F.col("b"))
        pairs = spread(small_pairs, "a", "b", growth=64).distinct()
        small_only_pairs = pairs.join(
            _look_up(pairs, large_baskets), ["a", "b"], "left_anti"
        )
        counts = _count_neighbours(large_baskets, tile, store).union(
            small_only_pairs.select(F.explode(F.array("a", "b")), F.lit(1))
        )
        return materialize(
            counts.groupBy("item")
            .agg(F.sum("neighbours").alias("neighbours"))
            .join(scores, "item")
        )


def _count_neighbours(
    large_baskets: DataFrame, tile: int, store: CheckpointFn
) -> DataFrame:
    """Count each ``item``'s distinct ``neighbours``, pairing one representative for items with identical baskets."""
    row_number = F.row_number().over(Window.partitionBy("item").orderBy("basket"))
    truncated = large_baskets.withColumn("nth", row_number).filter(F.col("nth") <= tile)
    basket_lists = truncated.groupBy("item").agg(
        F.sort_array(F.collect_list("basket")).alias("baskets")
    )
    # An item whose basket list may be truncated gets a unique signature, so it is never grouped with others.
    signature = F.struct(
        "baskets", F.when(F.size("baskets") == tile, F.col("item")).alias("alone")
    )
    signatures = store(basket_lists.select("item", signature.alias("kind")))
    representatives = store(
        signatures.groupBy("kind").agg(
            F.min("item").alias("item"), F.count("*").alias("twins")
        )
    )
    neighbour_counts = (
        _meetings(
            _split_into_tiles(
                large_baskets.join(representatives, "item", "left_semi"), tile
            )
        )
        .distinct()
        .join(representatives.select(F.col("item").alias("b"), "twins"), "b")
        .groupBy(F.col("a").alias("item"))
        .agg((F.sum("twins") - 1).alias("neighbours"))
    )
    return signatures.join(
        representatives.join(neighbour_counts, "item").drop("item"), "kind"
    ).select("item", "neighbours")


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return all itemsets in at least ``min_baskets`` baskets, as sorted ``items`` with a ``baskets`` count.

    Itemsets grow by one item per iteration. Each row holds a frequent prefix and the suffix of items that follow
    it in a basket. Suffix items that yield no frequent extension are pruned before the next iteration, and
    identical rows are merged into one weighted row. Row length is bounded by the number of frequent items.
    """
    is_frequent = F.col("baskets") >= min_baskets
    with scratch_tables(basket_items.sparkSession) as store:
        frequent_items = store(_count_frequent_items(basket_items, min_baskets))
        itemsets = [frequent_items.select(F.array("item").alias("items"), "baskets")]
        prefixes = (
            semi_join(basket_items, frequent_items, "item")
            .groupBy("basket")
            .agg(F.sort_array(F.collect_list("item")).alias("rest"))
            .select(
                F.slice("rest", 1, 0).alias("items"), "rest", F.lit(1).alias("baskets")
            )
        )
        for size in count(2):
            prefixes = store(_extend_itemsets(prefixes))
            candidates = prefixes.withColumn("item", F.explode("rest"))
            counts = candidates.groupBy("items", "item").agg(
                F.sum("baskets").alias("baskets")
            )
            extended, metrics = measured(
                store, counts.filter(is_frequent), sets=F.count("*")
            )
            itemsets.append(
                extended.select(
                    F.array_append("items", F.col("item")).alias("items"), "baskets"
                )
            )
            # A frequent itemset with one more item would need size + 1 frequent subsets of this size.
            if metrics["sets"] <= size:
                break
            extensions = prepare_for_skew_join(
                extended.groupBy("items").agg(F.collect_list("item").alias("useful"))
            )
            prefixes = prefixes.join(extensions, "items").withColumn(
                "rest", F.array_intersect("rest", "useful")
            )
        return materialize(union_all(itemsets))


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix with each item of its suffix ``rest``, keeping the later items as the new suffix."""
    candidates = prefixes.select("*", F.posexplode("rest").alias("position", "item"))
    return (
        candidates.filter(F.col("position") + 1 < F.size("rest"))
        .groupBy(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
