"""Group near-duplicate embeddings using a product-quantised index and exact cosine verification.

Identical vectors are first deduplicated and counted. Each distinct vector is assigned to one inverted list and
queries a set of lists. A list is compared with its queries in tiles of bounded size, which emit link counts
and a spanning forest instead of pairs. Vectors in a dense list are linked without comparison, so a large
cluster of near-duplicates takes linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.checkpoints import CheckpointFn, materialize_columnar, scratch_tables
from tillbook.functions.measures import zero_if_null
from tillbook.llm.batches import build_list_array
from tillbook.llm.quantiser import NO_LIST, Quantiser, l2_normalise
from tillbook.llm.tiles import (
    replicate_to_tiles,
    find_component_roots,
    with_component_id,
)
from tillbook.operators.joins import prepare_for_skew_join

_BATCH_ROWS = 1024
_CELL_KEYS = ["label", "width", "list"]


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and index settings."""

    threshold: float = 0.93
    recall: float = 0.99
    """Target recall for pairs exactly at the threshold. More similar pairs have higher recall."""
    sample_rows: int = 16_384
    """Maximum number of training vectors; n vectors support (n / 16)² lists. All rows are indexed."""
    block_rows: int = 1024
    """Number of vectors on each side of a tile. For large tables, each inverted list holds about one block."""
    seed: int = 0


def find_duplicate_groups(
    embeddings: DataFrame,
    config: SearchConfig = SearchConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return each row's integer ``key``, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if they have the same label and dimension and their double-precision cosine similarity
    is at least the threshold. ``component_id`` is the lowest key in the connected component, and that row is
    kept. A row has no links if its key or label is null, or if its vector is null, empty, zero or has a
    non-finite element. Duplicate rows count as separate vectors, and rows with the same key share a component.
    Other columns are ignored, and empty input produces empty output.
    """
    rows = embeddings.select(F.col(key).cast("long"), label, vector).toDF(
        "id", "label", "vector"
    )
    is_valid = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & _is_finite_nonzero(F.col("vector"))
    )
    with scratch_tables(rows.sparkSession) as store:
        grouped = rows.filter(is_valid).groupBy("label", "vector")
        deduped = grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        deduped = store(
            deduped.withColumns(
                {"node": F.monotonically_increasing_id(), "width": F.size("vector")}
            )
        )
        partial_links = store(_find_links(deduped, config, store))
        link_counts = partial_links.groupBy("node").agg(F.sum("links").alias("links"))
        representatives = deduped.join(link_counts, "node", "left").select(
            "label",
            "vector",
            F.col("id").alias("original"),
            (zero_if_null("links") + F.col("copies") - 1).alias("n_links"),
        )
        valid_rows = rows.filter(is_valid).join(
            prepare_for_skew_join(representatives), ["label", "vector"]
        )
        valid_rows = materialize_columnar(
            valid_rows.select("id", "original", "n_links")
        )
        edges = (
            partial_links.select("id", "root")
            .union(valid_rows.select("id", "original"))
            .toDF("a", "b")
        )
        invalid_rows = rows.filter(~is_valid).select("id", F.lit(0).alias("n_links"))
        groups = with_component_id(
            valid_rows.select("id", "n_links").union(invalid_rows), edges
        )
    return groups.withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id"))
    ).withColumnRenamed("id", key)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _find_links(
    deduped: DataFrame, config: SearchConfig, store: CheckpointFn
) -> DataFrame:
    """Return ``(node, id, links, root)`` rows, each with a vector's partial link count and a connected id."""
    largest_group = (
        deduped.groupBy("label", "width")
        .count()
        .agg(F.max(F.struct("count", "width")))
        .first()[0]
    )
    if largest_group is None:
        return deduped.select(
            "node", "id", F.lit(0).alias("links"), F.col("id").alias("root")
        )
    sample = deduped.filter(F.col("width") == largest_group["width"]).orderBy(
        F.xxhash64("id", "vector")
    )
    sample = _to_unit_matrix(
        sample.select("vector").limit(config.sample_rows).toArrow()["vector"]
    )
    n_lists = max(
        math.isqrt(largest_group["count"]), largest_group["count"] // config.block_rows
    )
    index = Quantiser.fit(sample, n_lists, config.threshold, config.recall, config.seed)
    quantised = store(_quantise_vectors(deduped, index))
    return _search_lists(quantised, index, config.block_rows).unionByName(
        _link_dense_lists(quantised, index)
    )


def _quantise_vectors(deduped: DataFrame, index: Quantiser) -> DataFrame:
    """Add each vector's assigned ``list``, lists to query (``probes``), PQ ``codes`` and quantisation ``error``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["width"].to_numpy()
            for same_dim_batch in (
                batch.filter(dims == dim) for dim in np.unique(dims)
            ):
                for chunk in pa.Table.from_batches([same_dim_batch]).to_batches(
                    _BATCH_ROWS
                ):
                    vectors = index.project(_to_unit_matrix(chunk["vector"]))
                    list_ids, probes = index.route(vectors)
                    codes, errors = index.encode(vectors, list_ids)
                    new_columns = {
                        "list": list_ids,
                        "probes": build_list_array(
                            probes[probes != NO_LIST], (probes != NO_LIST).sum(axis=1)
                        ),
                        "codes": [row.tobytes() for row in codes],
                        "error": errors,
                    }
                    yield pa.record_batch(
                        dict(zip(chunk.column_names, chunk.columns)) | new_columns
                    )

    new_columns_ddl = "list bigint, probes array<bigint>, codes binary, error float"
    return deduped.mapInArrow(
        encode_batches, f"{deduped.schema.toDDL()}, {new_columns_ddl}"
    )


def _search_lists(quantised: DataFrame, index: Quantiser, block_rows: int) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        is_member = tile["is_left"].to_numpy()
        nodes, ids, counts, list_ids = (
            tile[name].to_numpy() for name in ("node", "id", "copies", "list")
        )
        members = np.flatnonzero(is_member)
        queries = np.flatnonzero(~is_member)
        unit_vectors = _to_unit_matrix(tile["vector"])
        codes = np.frombuffer(
            b"".join(tile["codes"].take(members).to_pylist()), np.uint8
        ).reshape(len(members), -1)
        list_id = list_ids[members[0]]
        candidates = index.shortlist(
            index.project(unit_vectors[queries]),
            list_id,
            codes,
            tile["error"].to_numpy()[members],
        )
        candidates &= (list_ids[queries] != list_id) | (
            nodes[members, None] < nodes[queries]
        )
        row_mask = candidates.any(axis=1)
        col_mask = candidates.any(axis=0)
        members = members[row_mask]
        queries = queries[col_mask]
        src, dst = (
            candidates[row_mask][:, col_mask]
            & (unit_vectors[members] @ unit_vectors[queries].T >= index.threshold)
        ).nonzero()
        src, dst = members[src], queries[dst]
        link_counts = np.bincount(src, counts[dst], len(ids)) + np.bincount(
            dst, counts[src], len(ids)
        )
        result = {
            "node": nodes,
            "id": ids,
            "links": link_counts.astype(np.int64),
            "root": find_component_roots(ids, src, dst),
        }
        return pa.table(result).filter(link_counts > 0)

    def build_family_key(list_col: str, is_query: bool) -> Column:
        return F.struct(
            "label",
            "width",
            F.col(list_col).alias("list"),
            F.lit(is_query).alias("is_query"),
        )

    members = quantised.withColumn("family", build_family_key("list", False))
    queries = (
        quantised.withColumn("probe", F.explode("probes"))
        .withColumn("family", build_family_key("probe", True))
        .drop("probe")
    )
    families = members.select(
        F.explode(
            F.array(build_family_key("list", False), build_family_key("list", True))
        ).alias("family")
    ).distinct()
    family_pairs = families.withColumn(
        "other", F.col("family").withField("is_query", ~F.col("family.is_query"))
    )
    tile_rows = replicate_to_tiles(
        members.unionByName(queries).drop("probes").withColumn("weight", F.lit(1)),
        family_pairs,
        block_rows,
    )
    tiles = tile_rows.drop("family", "label", "width", "weight").groupBy("tile")
    return tiles.applyInArrow(
        compare_tile, "node bigint, id bigint, links bigint, root bigint"
    )


def _link_dense_lists(quantised: DataFrame, index: Quantiser) -> DataFrame:
    dense_rows = quantised.filter(F.col("list") >= index.n_ordinary)
    cell_stats = prepare_for_skew_join(
        dense_rows.groupBy(_CELL_KEYS).agg(
            F.sum("copies").alias("size"), F.min("id").alias("root")
        )
    )
    return dense_rows.join(cell_stats, _CELL_KEYS).select(
        "node", "id", (F.col("size") - F.col("copies")).alias("links"), "root"
    )


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of the same dimension to a matrix with L2-normalised rows."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return l2_normalise(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
