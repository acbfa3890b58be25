"""Jaccard join, step 1: prune documents that have a zero-cost probe allocation.

A set that can allocate its entire probe budget to segments unique to it has no similar set. This holds for
most documents in a corpus, so they need neither one-deletion neighbourhoods nor a second pass over their text.

Signatures are shuffled in packed arrays, at six bytes each. A batch of documents sends one packet to each bucket
for which it has signatures, with at most two copies of each signature, and the bucket reports which ones are
duplicated. A hash collision between truncated signatures can only cause a false-positive candidate.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from tillbook.llm.batches import build_list_array, iter_batch_slices
from tillbook.llm.segments import JaccardSimilarity

_BATCH_BYTES = 1 << 23
_BATCH_ROWS = 4096
_TEXT_BYTES_PER_BUCKET = 1 << 24

_VERDICT = "id bigint, digest binary, n_shingles bigint, unsettled boolean"
_DOCUMENT = pa.struct(
    {
        "id": pa.int64(),
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "spare": pa.list_(pa.int64()),
    }
)
# One packet per batch carries the document metadata (roster). Owners are indices into its segment partitions.
_PACKET = pa.schema(
    {
        "bucket": pa.int64(),
        "batch": pa.binary(),
        "n_packets": pa.int64(),
        "signatures": pa.list_(pa.int32()),
        "owners": pa.list_(pa.int16()),
        "roster": pa.list_(_DOCUMENT),
    }
)


def screen_candidates(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return ``id``, ``digest``, ``n_shingles`` and a candidate flag (``unsettled``) per ``(id, digest, text)`` row."""
    n_buckets = math.ceil(
        (texts.agg(F.sum(F.length("text"))).first()[0] or 1) / _TEXT_BYTES_PER_BUCKET
    )

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_names = (
            f"{TaskContext.get().partitionId()} {batch_idx}".encode()
            for batch_idx in count()
        )
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], _BATCH_BYTES):
                for docs in pa.Table.from_batches([batch[row_slice]]).to_batches(
                    _BATCH_ROWS
                ):
                    yield _build_packets(docs, next(batch_names), similarity, n_buckets)

    def screen_batch(replies: pa.Table) -> pa.Table:
        if len(replies) != replies["n_packets"][0].as_py():
            raise RuntimeError(
                "The documents changed when a task was retried; store them before the join"
            )
        return _flag_candidates(replies)

    schema = from_arrow_schema(_PACKET)
    replies = (
        texts.mapInArrow(emit_packets, schema)
        .groupBy("bucket")
        .applyInArrow(_find_signature_collisions, schema)
    )
    return replies.groupBy("batch").applyInArrow(screen_batch, _VERDICT)


def _build_packets(
    docs: pa.RecordBatch, name: bytes, similarity: JaccardSimilarity, n_buckets: int
) -> pa.RecordBatch:
    doc_metadata, partition_signatures = docs.select(["id", "digest"]).to_pylist(), []
    for document, text in zip(doc_metadata, docs["text"]):
        shingles = similarity.shingles(text.as_py())
        partitions = list(similarity.partitions(shingles))
        document.update(
            n_shingles=len(shingles),
            spare=[len(part.starts) - part.units for part in partitions],
        )
        partition_signatures += [part.wholes() for part in partitions]

    owners = np.repeat(
        np.arange(len(partition_signatures), dtype=np.uint16),
        [len(signatures) for signatures in partition_signatures],
    )
    signatures = np.concatenate([np.empty(0, np.uint64), *partition_signatures])
    order = np.argsort(signatures)
    signatures, owners = signatures[order], owners[order]
    # Two copies are enough to detect a shared signature. Deduct the rest from their owners' spare segments locally.
    is_extra_copy = np.zeros(len(order), bool)
    is_extra_copy[2:] = signatures[2:] == signatures[:-2]
    extra_counts = iter(
        np.bincount(owners[is_extra_copy], minlength=len(partition_signatures)).tolist()
    )
    for document in doc_metadata:
        document["spare"] = [
            n_spare - next(extra_counts) for n_spare in document["spare"]
        ]

    signatures, owners = signatures[~is_extra_copy], owners[~is_extra_copy]
    buckets, sizes = np.unique(
        ((signatures >> 32) * n_buckets >> 32).astype(np.int64), return_counts=True
    )
    batch_id = xxh3_128_digest(
        name
        + repr(
            [(document["id"], document["digest"]) for document in doc_metadata]
        ).encode()
    )
    batch_hash = int.from_bytes(batch_id, "big")
    if not len(buckets):
        buckets, sizes = [batch_hash % n_buckets], [0]
    has_metadata = np.arange(len(buckets)) == batch_hash % len(buckets)
    columns = [
        buckets,
        pa.repeat(batch_id, len(buckets)),
        pa.repeat(len(buckets), len(buckets)),
        build_list_array(signatures.astype(np.int32), sizes),
        build_list_array(owners.view(np.int16), sizes),
        build_list_array(
            pa.array(doc_metadata, _DOCUMENT), has_metadata * len(doc_metadata)
        ),
    ]
    return pa.record_batch(columns, schema=_PACKET)


def _find_signature_collisions(packets: pa.Table) -> pa.Table:
    """Keep only the owners of signatures that occur more than once in the bucket."""
    signatures, owners = (
        packets[name].combine_chunks() for name in ("signatures", "owners")
    )
    _, signature_idx, counts = np.unique(
        signatures.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[signature_idx] > 1
    sizes = np.bincount(
        signatures.value_parent_indices().to_numpy()[is_shared], minlength=len(packets)
    )
    reply_columns = {
        "signatures": pa.nulls(len(packets), signatures.type),
        "owners": build_list_array(owners.flatten().filter(is_shared), sizes),
    }
    return pa.table(
        {name: reply_columns.get(name, packets[name]) for name in _PACKET.names}
    )


def _flag_candidates(replies: pa.Table) -> pa.Table:
    doc_metadata = pa.Table.from_struct_array(pc.list_flatten(replies["roster"]))
    spare_counts = doc_metadata["spare"].combine_chunks()
    shared_counts = np.bincount(
        pc.list_flatten(replies["owners"]).to_numpy().view(np.uint16),
        minlength=len(spare_counts.flatten()),
    )
    candidate_idx = spare_counts.value_parent_indices().to_numpy()[
        shared_counts > spare_counts.flatten().to_numpy()
    ]
    return doc_metadata.drop_columns("spare").append_column(
        "unsettled", [np.bincount(candidate_idx, minlength=len(doc_metadata)) > 0]
    )
