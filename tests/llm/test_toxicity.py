"""Tests for toxicity scoring. All insults are made-up words."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_df_with_extra_columns,
    generate_text,
    collect_sorted_rows,
)
from tillbook.llm import toxicity
from tillbook.llm.queries import is_held_out, score_toxicity
from tillbook.llm.tables import read_table

INSULTS = ["grobblewit", "snarfhead", "dunderclot"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)

    def generate_document(toxic):
        sentences = [generate_text(rng, 8) for _ in range(rng.randint(2, 12))]
        sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}" * toxic
        return ". ".join(sentences)

    labels = [(key, int(key % 5 == 0)) for key in range(600)]
    docs = [(key, generate_document(toxic)) for key, toxic in labels] + [
        (None, "no id"),
        (700, None),
        (701, ""),
        (701, ""),
    ]
    edge_case_labels = [(None, 1), (1, None), (700, 0), (701, 0), (701, 1), (999, 1)]
    return toxicity.train(
        create_df_with_extra_columns(spark, docs),
        create_df_with_extra_columns(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


def scored(spark, model, texts):
    return [
        row[1]
        for row in collect_sorted_rows(
            create_df_with_extra_columns(spark, enumerate(texts)).select(
                "doc_id", toxicity.score("text", model)
            )
        )
    ]


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    text = "😀 Bake lomi. You SNARFHEAD, you!\nNupra stovi? Such dunderclottery"
    (result,) = scored(spark, model, [text])
    assert result.score > 0.9
    assert [text[sentence.start : sentence.end] for sentence in result.offending] == [
        "You SNARFHEAD, you",
        "Such dunderclottery",
    ]


def test_classification_is_robust_to_document_length(spark, model):
    rng = random.Random(1)
    clean_text = ". ".join(generate_text(rng, 8) for _ in range(20_000))
    clean_result, toxic_result = scored(
        spark, model, [clean_text, f"{clean_text}. grobblewit"]
    )
    assert clean_result.score < 0.1 and toxic_result.score > 0.9
    assert [sentence.start for sentence in toxic_result.offending] == [
        len(clean_text) + 2
    ]


def test_texts_without_words_get_baseline_score_and_are_retained(spark, model):
    results = scored(spark, model, [None, "", " ... "])
    assert len({result.score for result in results}) == 1
    assert 0 < results[0].score < 0.5 and results[0].offending == []
    docs_df = create_df_with_extra_columns(
        spark, [(None, None), (1, "fine"), (1, "fine"), (2, "grobblewit")]
    )
    assert (
        collect_sorted_rows(toxicity.drop_toxic(docs_df, model))
        == collect_sorted_rows(docs_df)[:3]
    )


def test_empty_training_set_predicts_non_toxic(spark):
    untrained_model = toxicity.train(
        create_df_with_extra_columns(spark, []),
        create_df_with_extra_columns(spark, [], LABELS_SCHEMA),
    )
    assert scored(spark, untrained_model, ["grobblewit"])[0].score < 0.5
    assert scored(spark, untrained_model, []) == []


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = score_toxicity(spark, data_dir).filter("held_out")
    rows = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)


def test_held_out_labels_do_not_leak_into_training(
    spark, typical_dir, documents, tmp_path
):
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_table(spark, typical_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        score_toxicity(spark, str(tmp_path))
    ) == collect_sorted_rows(score_toxicity(spark, typical_dir))


def test_orphan_labels_do_not_count_toward_max_examples(spark):
    rng = random.Random(3)
    docs_df = create_df_with_extra_columns(
        spark,
        [
            (key, generate_text(rng, 20) + ". You grobblewit!" * (key % 4 == 0))
            for key in range(100)
        ],
    )
    labels_df = create_df_with_extra_columns(
        spark, [(key, int(key % 4 == 0)) for key in range(50_000)], LABELS_SCHEMA
    )
    non_toxic_df = toxicity.drop_toxic(
        docs_df,
        toxicity.train(docs_df, labels_df, toxicity.TrainingConfig(max_examples=100)),
    )
    assert collect_sorted_rows(non_toxic_df.select("doc_id")) == [
        (key,) for key in range(100) if key % 4
    ]
