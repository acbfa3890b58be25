"""Group documents using an exact self-join on the Jaccard similarity of their word shingles.

1. ``segment_screen`` prunes documents that share too few segments with any other document.
2. ``segment_index`` indexes each remaining distinct text by its ``segments`` and their one-deletion
   neighbourhoods. Each text probes the shortest posting lists that still guarantee full recall.
3. Candidate pairs are never materialised. Texts are grouped into families by their first candidate, and
   candidate family pairs are verified in tiles, each of which emits a spanning forest of its matches.

A family too large for one tile is first verified block by block. Texts that are already connected need no
further comparison, so a large cluster of near-duplicates takes linear time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.checkpoints import (
    CheckpointFn,
    materialize_columnar,
    measured,
    scratch_tables,
)
from tillbook.llm.segment_index import probe
from tillbook.llm.segment_screen import screen_candidates
from tillbook.llm.segments import JaccardSimilarity
from tillbook.llm.tables import broadcast_if_small, text_or_empty
from tillbook.llm.tiles import (
    compute_block_counts,
    hash_to_block,
    replicate_to_tiles,
    find_component_roots,
    with_component_id,
)
from tillbook.operators.joins import prepare_for_skew_join

BLOCK_SHINGLES = 1 << 17

# Minimum weight of a text, in shingles. This bounds the number of texts per block.
_LEAST_WEIGHT = 256
# One in this many texts is replicated to a second block of its family to connect the blocks.
_VISITORS = 4


def find_similarity_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each integer ``key`` with its ``n_shingles`` and ``component_id``, the lowest key in its component.

    Texts are tokenised on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle size is a
    single shingle. Null, empty and blank texts have no shingles and never match. Texts are never truncated, and
    the threshold is inclusive. Rows with the same key form one document, which can match through any of its texts
    and takes the largest shingle count. Rows with a null key never match and get a null ``component_id``. Other
    columns are ignored, and empty input produces empty output. ``docs`` is scanned three times, so it should be
    persisted.
    """
    texts = docs.select(
        F.col(key).cast("long").alias("id"),
        text_or_empty(text).cast("binary").alias("text"),
    )
    has_key = F.col("id").isNotNull()
    screened = materialize_columnar(
        screen_candidates(
            texts.withColumn("digest", F.unhex(F.sha2("text", 256))), similarity
        )
    )
    with scratch_tables(docs.sparkSession) as store:
        candidates = screened.filter(has_key & F.col("unsettled"))
        representatives = candidates.groupBy("digest").agg(
            F.min("id").alias("original"), F.max("n_shingles").alias("size")
        )
        representatives, metrics = measured(
            store, representatives, shingles=F.sum("size")
        )
        duplicate_edges = candidates.join(representatives, "digest").select(
            F.col("id").alias("a"), F.col("original").alias("b")
        )
        representative_ids = broadcast_if_small(
            representatives.select(F.col("original").alias("id"))
        )
        sets = texts.join(representative_ids, "id", "left_semi").distinct()
        sets = store(sets.withColumn("node", F.monotonically_increasing_id()))
        probes = store(probe(sets, similarity, metrics["shingles"] or 0))
        edges = _find_links(sets, probes, similarity, block_shingles, store)
        shingle_counts = (
            screened.filter(has_key)
            .groupBy("id")
            .agg(F.max("n_shingles").alias("n_shingles"))
        )
        groups = with_component_id(shingle_counts, edges.union(duplicate_edges))
    null_key_rows = screened.filter(~has_key).select("id", "n_shingles")
    return groups.unionByName(
        null_key_rows, allowMissingColumns=True
    ).withColumnRenamed("id", key)


def deduplicate_by_similarity(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the lowest key in each similarity group, preserving all columns.

    Ties on the key are broken by the text that sorts first. Rows with a null key are always kept.
    """
    groups = find_similarity_groups(docs, similarity, key, text).toDF(
        "id", "n_shingles", "component_id"
    )
    key_counts = docs.groupBy(F.col(key).alias("id")).count()
    key_stats = groups.join(key_counts, "id").select(
        "id", "count", (F.col("id") == F.col("component_id")).alias("leads")
    )
    keys_to_dedup = materialize_columnar(
        key_stats.filter(~F.col("leads") | (F.col("count") > 1))
    )

    def filter_docs(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("id"))
        return docs.join(ids, docs[key] == ids["id"], how)

    retained_docs = filter_docs(keys_to_dedup, "left_anti")
    if keys_to_dedup.filter("leads").isEmpty():
        return retained_docs
    first_row = F.min_by(F.struct("*"), text_or_empty(text)).alias("row")
    deduped = (
        filter_docs(keys_to_dedup.filter("leads"), "left_semi")
        .groupBy(F.col(key).alias("id"))
        .agg(first_row)
    )
    return retained_docs.union(deduped.select("row.*"))


def _find_links(
    sets: DataFrame,
    probes: DataFrame,
    similarity: JaccardSimilarity,
    capacity: int,
    store: CheckpointFn,
) -> DataFrame:
    """Return edges ``(a, b)`` between ids that give the same connected components as all similar pairs."""
    weight = F.greatest("n_shingles", F.lit(_LEAST_WEIGHT))
    members = probes.select(
        "node", "id", F.col("first_met").alias("family"), weight.alias("weight")
    )
    large_families = store(
        compute_block_counts(members, capacity).filter(F.col("blocks") > 1)
    )
    block_edges = members.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(
        0
    )
    if not large_families.isEmpty():
        replica_block = F.when(
            F.pmod(F.xxhash64("node"), _VISITORS) == 0, hash_to_block("node", seed=1)
        )
        blocks = F.array_distinct(
            F.array_compact(F.array(hash_to_block("node"), replica_block))
        )
        tile_rows = members.join(large_families, "family").select(
            "node", "family", F.explode(blocks).alias("block")
        )
        tile_rows = tile_rows.select(
            "node",
            F.struct("family", "block").alias("tile"),
            F.lit(True).alias("is_left"),
        )
        block_edges = store(_verify(tile_rows, sets, similarity))
        members = store(
            _isolate_large_components(with_component_id(members, block_edges), capacity)
        )
    tile_rows = replicate_to_tiles(
        members.drop("id"), _meetings(probes.join(members, "node")), capacity
    )
    return block_edges.union(
        store(_verify(tile_rows.select("node", "tile", "is_left"), sets, similarity))
    )


def _isolate_large_components(members: DataFrame, capacity: int) -> DataFrame:
    """Assign each large connected component to its own family, identified by a negative id."""
    components = members.groupBy("component_id").agg(
        F.sum("weight").alias("total"), F.min("node").alias("first")
    )
    large_components = prepare_for_skew_join(
        components.filter(F.col("total") > capacity / 4)
    )
    family = F.coalesce(-1 - F.col("first"), "family").alias("family")
    return members.join(large_components, "component_id", "left").select(
        "node", "id", family, "weight"
    )


def _meetings(probes: DataFrame) -> DataFrame:
    """Return candidate family pairs. Similar texts always find each other, so probes must match in both directions."""

    def explode_keys(keys_col: str, family_alias: str) -> DataFrame:
        return prepare_for_skew_join(
            probes.select(
                F.explode(keys_col).alias("key"), F.col("family").alias(family_alias)
            ).distinct()
        )

    def build_pair(family_col: str, other_col: str) -> Column:
        return F.struct(
            F.col(family_col).alias("family"), F.col(other_col).alias("other")
        )

    matches = explode_keys("probed", "prober").join(
        explode_keys("indexed", "holder"), "key"
    )
    pair_keys = F.least("prober", "holder").alias("low"), F.greatest(
        "prober", "holder"
    ).alias("high")
    is_mutual = (F.min("prober") == F.min("holder")) & (
        F.max("prober") == F.max("holder")
    )
    already_connected = (F.col("low") == F.col("high")) & (F.col("low") < 0)
    pairs = (
        matches.groupBy(*pair_keys)
        .agg(is_mutual.alias("mutual"))
        .filter(F.col("mutual") & ~already_connected)
    )
    symmetric_pairs = F.array_distinct(
        F.array(build_pair("low", "high"), build_pair("high", "low"))
    )
    return pairs.select(F.inline(symmetric_pairs))


def _verify(
    seats: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        is_left = tile["is_left"].to_numpy()
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(is_left if is_left.all() else ~is_left)
        row_idx, col_idx = similarity.linked(
            tile["text"].to_pylist(), left, right
        ).nonzero()
        roots = find_component_roots(ids, left[row_idx], right[col_idx])
        return pa.table({"a": ids, "b": roots}).filter(ids != roots)

    return (
        seats.join(sets, "node")
        .groupBy("tile")
        .applyInArrow(compare_tile, "a bigint, b bigint")
    )
