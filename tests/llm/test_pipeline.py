"""Tests for the corpus pipeline. The documents, including their insults and addresses, are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    create_df_with_extra_columns,
    generate_text,
    collect_sorted_rows,
)
from tillbook.checkpoints import materialize_columnar
from tillbook.llm.queries import WORD_VOCABULARY, get_tokenizer_path
from tillbook.llm.tables import read_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = "Which river flows through the old town, and in which year was its first stone bridge built?"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    base_texts = {
        doc_id: generate_text(rng, 60) + ". You grobblewit!" * (doc_id % 4 == 0)
        for doc_id in range(200)
    }
    injected_texts = [
        base_texts[1],
        base_texts[2] + " again",
        f"{generate_text(rng, 50)} {QUESTION}",
        "Mail kim@example.org today",
    ]
    return base_texts | dict(
        enumerate([*injected_texts, None, "", generate_text(rng, 50_000)], 200)
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory, texts):
    base_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in [*texts.items(), (3, texts[3]), (None, "no id")]
    ]
    tables = {
        "documents": create_df_with_extra_columns(spark, rows, DOCUMENTS_SCHEMA),
        "labels": create_df_with_extra_columns(
            spark,
            [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(150)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": create_df_with_extra_columns(
            spark, [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(base_dir / f"{name}.parquet"))
    return str(base_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_VOCABULARY))
    dropped_ids = {*range(0, 200, 4), 200, 201, 202}
    retained_texts = {
        doc_id: text or ""
        for doc_id, text in texts.items()
        if doc_id not in dropped_ids
    }
    expected_texts = {None: "no id"} | retained_texts | {203: "Mail [EMAIL] today"}
    expected_tokens = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in expected_texts.items()
    }
    assert collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir)) == [
        (doc_id, ids, len(ids)) for doc_id, ids in expected_tokens.items()
    ]


def test_masking_recomputes_n_chars(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").filter(
        F.col("doc_id").isin(203, 204)
    )
    masked_df = corpus_pipeline.mask_personal_data(spark, docs, corpus_dir)
    assert collect_sorted_rows(masked_df.select("text", "n_chars")) == [
        (None, 0),
        ("Mail [EMAIL] today", 18),
    ]


def test_stages_handle_empty_input_and_preserve_schema_until_tokenization(
    spark, corpus_dir
):
    empty_df = materialize_columnar(read_table(spark, corpus_dir, "documents").limit(0))
    results = [
        stage(spark, empty_df, corpus_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
