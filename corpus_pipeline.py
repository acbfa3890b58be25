"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, PII redaction and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which also contains the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns. Every stage handles
empty input, nulls in any column, text of any length, duplicate rows and extra columns with arbitrary names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize_columnar, scratch_tables
from tillbook.llm import bpe, decontamination, jaccard_join, pii, toxicity
from tillbook.llm.queries import (
    WORD_VOCABULARY,
    get_tokenizer_path,
    read_training_labels,
)
from tillbook.llm.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop rows predicted toxic. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group. Rows with a null ID or no words never match."""
    return jaccard_join.deduplicate_by_similarity(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. All rows are kept, and null text stays null."""
    masked_df = docs.withColumn(
        "text", pii.redact("text", pii.find_spans("text", pii.fit(docs)))
    )
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row. Null and empty texts produce no tokens."""
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path(WORD_VOCABULARY))
    encoded_df = docs.select(
        "doc_id", bpe.encode("text", vocabulary).alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return materialize_columnar(last_stage(spark, docs, sf_dir))
