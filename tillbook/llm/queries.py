"""Queries that run each operator on a full corpus table with production settings.

The corpus directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet.
Large outputs, such as token ids, are returned as digests so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import scratch_tables, get_checkpoint_dir
from tillbook.files import SharedPath
from tillbook.functions.measures import zero_if_null
from tillbook.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    html_text,
    jaccard_join,
    pii,
    sharding,
    token_counts,
    toxicity,
    url_filter,
)
from tillbook.llm.pii_kinds import BASE_PII_KINDS
from tillbook.llm.tables import create_literal_df, read_table, text_or_empty

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = [
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
]


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout split, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document labels, excluding the holdout split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def shard_documents(
    spark: SparkSession, data_dir: str, n_shards: int = 16, map_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard and a position (``slot``) in it, balancing bytes and co-locating duplicates.

    The slot map is persisted in ``map_dir`` for the next run to update. By default it lasts until the application exits.
    """
    text = text_or_empty("text")
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    record_columns = sharding.RecordColumns(
        key="doc_id", size="size", group="text_crc32"
    )
    map_store = sharding.SlotMapStore(
        spark,
        map_dir
        or str(SharedPath(spark, get_checkpoint_dir(spark)).folder_until_exit()),
    )
    with scratch_tables(spark) as materialize:
        doc_sizes = materialize(doc_sizes)
        slot_map = sharding.rebalance(doc_sizes, record_columns, map_store, n_shards)
        sharded = sharding.with_positions(
            sharding.assign_shards(doc_sizes, record_columns, slot_map), record_columns
        )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the base PII kinds."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", pii.find_spans("text", pii.fit(docs)).alias("found")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path(WORD_VOCABULARY, tokenizer_dir))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL using ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.93), duplicate group and keep flag."""
    return embedding_dedup.find_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, using a model trained without holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_training_labels(spark, data_dir))
    offending_spans = F.transform(
        "scored.offending",
        lambda sentence: F.concat_ws(":", sentence["start"], sentence["end"]),
    )
    return docs.select("doc_id", toxicity.score("text", model).alias("scored")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "scored.score",
        (F.col("scored.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.array_join(offending_spans, ",").alias("offending"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and closest item by edit distance."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min(F.struct("edits", "item_id")).alias("closest"),
    )
    return (
        docs.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            zero_if_null("n_items").alias("n_items"),
            "closest.item_id",
            "closest.edits",
        )
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group (Jaccard similarity >= 0.75)."""
    return jaccard_join.find_similarity_groups(read_table(spark, data_dir, "documents"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length in code points."""
    texts = read_table(spark, data_dir, "pages").select(
        "page_id", "url", html_text.extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context window of ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        docs, get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
