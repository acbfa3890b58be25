"""Exact token counts for a SentencePiece BPE model, with very large documents split across tasks.

Long texts are split into overlapping chunks that are encoded independently. Tokenization near a chunk boundary
may differ from that of the full text, so adjacent chunks are spliced at a token they share at the same offset.
This is provably correct: a sequence is the BPE encoding of its text if and only if every adjacent token
pair is the encoding of its own text, and after such a splice every adjacent pair comes from a single chunk.
If adjacent chunks share no token, e.g. within a long run of one character, the overlap is increased.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillbook.checkpoints import materialize_columnar, measured
from tillbook.llm.batches import Converter, make_text_udf
from tillbook.llm.tables import broadcast_if_small, text_or_empty
from tillbook.operators.frames import union_all

_OVERLAP_GROWTH_FACTOR = 8
# Overlap tokens are packed as offset * _ID_RANGE + id, with the offset relative to the start of the overlap.
_ID_RANGE = 1 << 24
# The digest distinguishes different texts that share an id.
_DOCUMENT_KEYS = ["doc", "digest", "n_bytes"]


def count_tokens(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the ``key``, ``n_bytes`` and ``n_tokens`` of each row, excluding BOS and EOS tokens.

    Counts are independent of the chunk and overlap sizes. Texts of up to ``chunk_chars`` are counted as one chunk
    without a shuffle. Null and empty texts have zero tokens. Each input row produces one output row, even with a
    null or duplicate key, and other columns are ignored. Only the driver needs access to ``model_path``.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be between 1 and chunk_chars")
    model = Path(model_path).read_bytes()
    # Wrap the key in a struct to make joins null-safe.
    texts = docs.select(
        F.struct(F.col(key).alias("key")).alias("doc"),
        text_or_empty(text).alias("text"),
    )
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = (F.col("n_bytes") > chunk_chars) & (F.char_length("text") > chunk_chars)
    results = [
        texts.filter(~is_long).withColumn(
            "n_tokens", _tokenize_chunk("text", model, 0)["n_tokens"]
        )
    ]

    pending = long_texts = texts.filter(is_long).withColumn(
        "digest", F.xxhash64("text")
    )
    while True:
        merged = _merge_chunk_counts(
            _encode_chunks(pending, model, chunk_chars, overlap_chars)
        )
        merged, metrics = measured(
            materialize_columnar, merged, failed=F.count_if(~F.col("aligned"))
        )
        results.append(
            merged.filter("aligned").withColumn(
                "copy", F.explode(F.sequence(F.lit(1), "copies"))
            )
        )
        if not metrics["failed"]:
            return union_all(
                df.select(F.col("doc.key").alias(key), "n_bytes", "n_tokens")
                for df in results
            )
        unaligned_digests = broadcast_if_small(
            merged.filter(~F.col("aligned")).select("digest")
        )
        pending = long_texts.join(unaligned_digests, "digest", "left_semi")
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)


def _encode_chunks(
    texts: DataFrame, model: bytes, stride: int, overlap: int
) -> DataFrame:
    """Split texts into chunks with the given ``stride`` and ``overlap``, shuffle them across tasks and encode them."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, value in enumerate(batch["text"]):
                text = value.as_py()
                starts = range(0, max(len(text) - overlap, 1), stride)
                chunks = batch.select(_DOCUMENT_KEYS).take([row_idx] * len(starts))
                chunks = chunks.append_column("start", pa.array(starts, pa.int64()))
                yield chunks.append_column(
                    "text",
                    pa.array(
                        text[start : start + stride + overlap] for start in starts
                    ),
                )

    schema = texts.select(
        *_DOCUMENT_KEYS, F.lit(0).cast("long").alias("start"), "text"
    ).schema.toNullable()
    chunks = (
        texts.mapInArrow(split_into_chunks, schema)
        .groupBy(schema.names)
        .agg(F.count("*").alias("copies"))
    )
    encoded = chunks.select(
        *_DOCUMENT_KEYS,
        "start",
        "copies",
        _tokenize_chunk("text", model, overlap).alias("encoded"),
    )
    return encoded.select(*_DOCUMENT_KEYS, "start", "copies", "encoded.*")


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum the chunk token counts per document, subtracting the overlap tokens dropped at each splice point."""
    next_head = F.lead("head").over(Window.partitionBy(_DOCUMENT_KEYS).orderBy("start"))
    splice_token = F.array_max(F.array_intersect("tail", "following"))
    n_dropped = (
        F.size("tail")
        - F.array_position("tail", splice_token)
        + F.array_position("following", splice_token)
    )
    return (
        chunks.withColumn("following", next_head)
        .groupBy(_DOCUMENT_KEYS)
        .agg(
            F.sum(F.col("n_tokens") - F.coalesce(n_dropped, F.lit(0))).alias(
                "n_tokens"
            ),
            F.bool_and(F.col("following").isNull() | splice_token.isNotNull()).alias(
                "aligned"
            ),
            F.max("copies").alias("copies"),
        )
    )


def _tokenize_chunk(text: str, model: bytes, overlap: int) -> Column:
    """Return a chunk's ``n_tokens`` and the tokens that start in its first and last ``overlap`` characters."""

    def create_encoder() -> Converter:
        processor = SentencePieceProcessor(model_proto=model)
        piece_widths = _get_piece_widths(processor) if overlap else None

        def encode(chunk: str) -> tuple:
            ids = processor.encode(chunk)
            head, tail = (
                _get_overlap_tokens(
                    np.array(ids, int), piece_widths, len(chunk), overlap
                )
                if overlap
                else ([], [])
            )
            return len(ids), head, tail

        return lambda chunks: [encode(chunk) for chunk in chunks]

    return make_text_udf(
        create_encoder,
        "struct<n_tokens: bigint, head: array<bigint>, tail: array<bigint>>",
    )(text)


def _get_overlap_tokens(
    ids: np.ndarray, piece_widths: np.ndarray, n_chars: int, overlap: int
) -> tuple[list, list]:
    """Return the packed head and tail overlap tokens in order, with None for invalid splice points."""
    token_widths = piece_widths[ids]
    # The model may prepend one space. With any further normalization, offsets are unknown and chunks can't be aligned.
    prefix_length = int(token_widths.sum()) - n_chars
    if prefix_length not in (0, 1):
        return [], []
    starts = np.cumsum(token_widths) - token_widths - prefix_length

    def pack_tokens(mask: np.ndarray, overlap_start: int) -> list:
        packed_tokens = (starts[mask] - overlap_start) * _ID_RANGE + ids[mask]
        can_splice = (token_widths[mask] > 0) & (starts[mask] >= overlap_start)
        return [
            token if is_valid else None
            for token, is_valid in zip(packed_tokens.tolist(), can_splice.tolist())
        ]

    return pack_tokens(starts < overlap, 0), pack_tokens(
        starts >= n_chars - overlap, n_chars - overlap
    )


def _get_piece_widths(processor: SentencePieceProcessor) -> np.ndarray:
    """Return each piece's width in characters. A UTF-8 leading byte counts as 1 and continuation bytes as 0."""
    token_ids = list(range(processor.get_piece_size()))
    pieces = zip(processor.id_to_piece(token_ids), processor.is_byte(token_ids))
    return np.array(
        [
            int(piece[1:-1], 16) & 0xC0 != 0x80 if is_byte else len(piece)
            for piece, is_byte in pieces
        ],
        int,
    )
