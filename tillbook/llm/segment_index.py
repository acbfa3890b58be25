"""Jaccard join, step 2: index segments and their one-deletion neighbourhoods, then allocate probes.

Posting lists are never materialized; only their lengths are computed. Each batch of sets sends its distinct keys
and their counts to the keys' buckets. Each bucket sums the counts and replies for lists that can yield a candidate pair.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.batches import build_list_array
from tillbook.llm.segments import PostingListLengths, JaccardSimilarity

# Sets whose node ids differ only in these low bits belong to the same batch.
_BATCH_BITS = 7
_SHINGLES_PER_BUCKET = 1 << 18

_PACKET_SCHEMA = "bucket bigint, batch bigint, keys array<bigint>, counts array<smallint>, first array<tinyint>"
_LIST_COLUMNS = ("subsets", "entries", "deletions", "first")
_PROBES_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "id": pa.int64(),
        "n_shingles": pa.int64(),
        "first_met": pa.int64(),
        "probed": pa.list_(pa.int64()),
        "indexed": pa.list_(pa.int64()),
    }
)


def probe(
    sets: DataFrame, similarity: JaccardSimilarity, total_shingles: int
) -> DataFrame:
    """Return the rows of the materialized ``sets`` (``node``, ``id``, ``text``) that have a candidate match.

    Each row has its probe keys (``probed``), its index keys (``indexed``) and the minimum node in its probed lists.
    """
    n_buckets = total_shingles // _SHINGLES_PER_BUCKET + 1

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            boundaries = [
                0,
                *(np.flatnonzero(np.diff(rows["batch"].to_numpy())) + 1),
                len(rows),
            ]
            yield from (
                _build_packets(rows[start:stop], similarity, n_buckets)
                for start, stop in pairwise(boundaries)
            )

    def build_probe_table(batch: pa.Table, replies: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_allocate_probes(batch, replies, similarity)) if len(replies) else [],
            _PROBES_SCHEMA,
        )

    batched = sets.withColumn("batch", F.shiftright("node", _BATCH_BITS))
    reply_schema = ", ".join(
        ["batch bigint", *(f"{name} array<bigint>" for name in _LIST_COLUMNS)]
    )
    replies = (
        batched.mapInArrow(emit_packets, _PACKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_count_postings, reply_schema)
    )
    return (
        batched.groupBy("batch")
        .cogroup(replies.groupBy("batch"))
        .applyInArrow(build_probe_table, from_arrow_schema(_PROBES_SCHEMA))
    )


def _build_packets(
    batch: pa.RecordBatch, similarity: JaccardSimilarity, n_buckets: int
) -> pa.RecordBatch:
    partitions = (
        similarity.partitions(similarity.shingles(text.as_py()))
        for text in batch["text"]
    )
    keys_per_set = [
        _concat_arrays(part.entries()[0] for part in parts) for parts in partitions
    ]
    node_offsets = np.repeat(
        (batch["node"].to_numpy() % (1 << _BATCH_BITS)).astype(np.int8),
        [len(keys) for keys in keys_per_set],
    )
    keys, first_idx, counts = np.unique(
        _concat_arrays(keys_per_set).view(np.uint64),
        return_index=True,
        return_counts=True,
    )
    buckets, sizes = np.unique((keys >> 32) * n_buckets >> 32, return_counts=True)
    payload = {
        "keys": keys.view(np.int64),
        "counts": counts.astype(np.int16),
        "first": node_offsets[first_idx],
    }
    shuffle_keys = {
        "bucket": buckets.astype(np.int64),
        "batch": pa.repeat(batch["batch"][0], len(buckets)),
    }
    return pa.record_batch(
        shuffle_keys
        | {name: build_list_array(values, sizes) for name, values in payload.items()}
    )


def _count_postings(packets: pa.Table) -> pa.Table:
    keys, counts, node_offsets = (
        pc.list_flatten(packets[name]).to_numpy()
        for name in ("keys", "counts", "first")
    )
    packet_idx = packets["keys"].combine_chunks().value_parent_indices().to_numpy()
    subsets, subset_idx = np.unique(keys & -2, return_inverse=True)
    n_entries, n_deletions = (
        np.bincount(subset_idx, weights).astype(np.int64)
        for weights in (counts, counts * (keys & 1))
    )
    min_nodes = np.full(len(subsets), np.iinfo(np.int64).max)
    np.minimum.at(
        min_nodes,
        subset_idx,
        packets["batch"].to_numpy()[packet_idx] << _BATCH_BITS | node_offsets,
    )
    # Segments that share only a deletion variant differ by two shingles, so a list needs a whole segment to yield candidates.
    has_candidates = ((n_entries > 1) & (n_entries > n_deletions))[subset_idx]
    matched_packets, sizes = np.unique(packet_idx[has_candidates], return_counts=True)
    list_arrays = [
        build_list_array(values[subset_idx[has_candidates]], sizes)
        for values in (subsets, n_entries, n_deletions, min_nodes)
    ]
    return pa.table(
        [packets["batch"].take(matched_packets), *list_arrays],
        ["batch", *_LIST_COLUMNS],
    )


def _allocate_probes(
    batch: pa.Table, replies: pa.Table, similarity: JaccardSimilarity
) -> Iterator[dict]:
    subsets, n_entries, n_deletions, min_nodes = (
        pc.list_flatten(replies[name]).to_numpy() for name in _LIST_COLUMNS
    )
    posting_lengths = PostingListLengths(
        np.concatenate([subsets, subsets | 1]),
        np.concatenate([n_entries - n_deletions, n_deletions]),
    )
    order = np.argsort(subsets)
    subsets = subsets[order]
    min_nodes = min_nodes[order]
    for row in batch.to_pylist():
        shingles = similarity.shingles(row["text"])
        partitions = list(similarity.partitions(shingles))
        probe_keys = _concat_arrays(
            part.allocate(posting_lengths) for part in partitions
        )
        if len(probe_keys):
            index_keys = _concat_arrays(part.entries()[0] for part in partitions)
            yield row | {
                "n_shingles": len(shingles),
                "first_met": min_nodes[np.searchsorted(subsets, probe_keys & -2)].min(),
                "probed": probe_keys,
                "indexed": index_keys[posting_lengths.of(index_keys) > 0],
            }


def _concat_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *arrays])
