"""Toxicity classifier that is trained on document-level labels and locates the offending sentences.

``train`` selects predictive features from a bounded sample of labelled documents, on the executors, and fits the
``noisy_or`` model to their occurrences. ``score`` applies the model to whole texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.checkpoints import measured, scratch_tables
from tillbook.llm.batches import (
    Converter,
    build_list_array,
    iter_batch_slices,
    make_text_udf,
)
from tillbook.llm.letters import folding_table
from tillbook.llm.noisy_or import (
    FeatureIndex,
    Sentences,
    fit_weights,
    compute_hazards,
    probability,
)
from tillbook.llm.tables import text_or_empty

THRESHOLD = 0.5

_SCORE_SCHEMA = "struct<score: double, offending: array<struct<start: int, end: int, score: double>>>"
_HASH_RANGE = 1 << 30


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits that keep the model and its training data small regardless of corpus size."""

    max_examples: int = 30_000
    """Maximum number of labelled documents, sampled by a hash of their id."""
    max_chars: int = 100_000_000
    """Approximate character budget. A larger sample is randomly downsampled to fit, keeping documents whole."""
    max_features: int = 50_000
    sparsity: float = 0.5
    """The L1 penalty, in log-likelihood per unit of weight."""


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the sorted hashes of the features with positive weight, their weights, and the leak hazard."""

    features: np.ndarray
    weights: np.ndarray
    leak: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the model to the documents that ``labels`` marks as ``toxic`` (1) or not (0), using only text features.

    Null labels, null keys, labels without a document and extra columns are ignored. Duplicate texts count as one
    example, which is toxic if at least half of its labels are. With no toxic examples, the model flags nothing.
    """
    texts = docs.select(
        F.col(key_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    # The key set grows with the corpus, so use a sort-merge join. Only the bounded sample is broadcast.
    doc_keys = texts.select("key").distinct().hint("merge")
    valid_labels = labels.select(
        F.col(key_col).alias("key"), F.col("toxic").cast("int")
    ).dropna()
    sampled_labels = (
        valid_labels.join(doc_keys, "key", "left_semi")
        .orderBy(F.xxhash64("key"), "toxic")
        .limit(config.max_examples)
    )
    labelled = texts.join(F.broadcast(sampled_labels), "key")
    with scratch_tables(docs.sparkSession) as checkpoint:
        examples = labelled.groupBy("text").agg((F.avg("toxic") >= 0.5).alias("toxic"))
        examples, metrics = measured(
            checkpoint, examples, chars=F.sum(F.char_length("text"))
        )
        sample_fraction = config.max_chars / (metrics["chars"] or 1)
        examples = examples.filter(
            F.pmod(F.xxhash64("text"), _HASH_RANGE) < sample_fraction * _HASH_RANGE
        )
        features, initial_weights = _select_features(examples, config.max_features)
        weights, leak = fit_weights(
            *_collect_feature_occurrences(examples, features),
            initial_weights,
            config.sparsity,
        )
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def score(text_col: Column | str, model: ToxicityModel) -> Column:
    """Score a text of any length, returning a struct of its ``score`` (0 to 1) and its ``offending`` sentences.

    Each sentence is ``(start, end, score)``, with offsets in code points. All sentences that reach ``THRESHOLD``
    are returned. If only the text as a whole reaches it, the top-scoring sentence and any ties are returned.
    A null, empty or wordless text is scored on the leak term alone, which is below the threshold.
    """
    fold_table = folding_table()

    def make_converter() -> Converter:
        index = FeatureIndex(model.features)

        def score_texts(texts: list[str]) -> pa.Array:
            sentences = Sentences.of(texts, fold_table)
            sentence_ids, feature_ids = index.occurrences(sentences)
            hazards = compute_hazards(
                np.bincount(
                    sentence_ids, model.weights[feature_ids], len(sentences.text)
                )
            )
            text_scores = probability(
                model.leak + np.bincount(sentences.text, hazards, len(texts))
            )
            sentence_scores = probability(hazards)
            max_scores = np.zeros(len(texts))
            np.maximum.at(max_scores, sentences.text, sentence_scores)
            thresholds = np.where(
                text_scores >= THRESHOLD, np.minimum(max_scores, THRESHOLD), np.inf
            )
            is_offending = sentence_scores >= thresholds[sentences.text]
            fields = [
                sentences.start[is_offending],
                sentences.end[is_offending],
                sentence_scores[is_offending],
            ]
            spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
            spans_per_text = np.bincount(
                sentences.text[is_offending], minlength=len(texts)
            )
            return pa.StructArray.from_arrays(
                [text_scores, build_list_array(spans, spans_per_text)],
                ["score", "offending"],
            )

        return score_texts

    return make_text_udf(make_converter, _SCORE_SCHEMA)(text_col)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Keep the rows whose text scores below ``THRESHOLD``, preserving duplicates and all columns."""
    return docs.filter(score(text_col, model)["score"] < THRESHOLD)


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and initial weights of the features most strongly associated with toxic documents."""
    fold_table = folding_table()

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_toxic in (False, True):
                texts = batch["text"].filter(
                    batch["toxic"].to_numpy(zero_copy_only=False) == is_toxic
                )
                for row_slice in iter_batch_slices(texts, 1 << 21):
                    features, doc_counts = _document_frequencies(
                        Sentences.of(texts[row_slice].to_pylist(), fold_table)
                    )
                    yield pa.record_batch(
                        {
                            "feature": features,
                            "toxic": doc_counts * is_toxic,
                            "documents": doc_counts,
                        }
                    )

    n_documents, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    counts = examples.mapInArrow(
        count_documents, "feature bigint, toxic bigint, documents bigint"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("documents") - F.col("toxic")
    lift = (toxic_count / (n_toxic + 1)) / (
        (clean_count + 1) / (n_documents - n_toxic + 1)
    )
    association = (
        toxic_count - F.col("documents") * n_toxic / max(n_documents, 1)
    ) / F.sqrt("documents")
    top_features = (
        counts.filter((toxic_count > 1) & (lift > 1.5))
        .orderBy(association.desc(), "feature")
        .limit(max_features)
    )
    precision = (toxic_count / (F.col("documents") + 2)).alias("precision")
    collected = top_features.select("feature", precision).toArrow().sort_by("feature")
    return collected["feature"].to_numpy(), 2 * collected["precision"].to_numpy() ** 2


def _document_frequencies(sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
    empty = np.empty(0, np.int64)
    sentence_ids, hashes = map(
        np.concatenate, zip((empty, empty), *sentences.features())
    )
    features, feature_ids = np.unique(hashes, return_inverse=True)
    pairs = np.sort(feature_ids << 32 | sentences.text[sentence_ids])
    return features, np.bincount(
        pairs[np.diff(pairs, prepend=-1) > 0] >> 32, minlength=len(features)
    )


def _collect_feature_occurrences(
    examples: DataFrame, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Collect the inputs to ``fit_weights``. Sentences without a selected feature have no effect and are omitted."""
    fold_table = folding_table()

    def make_converter() -> Converter:
        index = FeatureIndex(features)

        def extract_feature_bags(texts: list[str]) -> pa.Array:
            sentences = Sentences.of(texts, fold_table)
            sentence_ids, feature_ids = index.occurrences(sentences)
            matched_ids, bag_sizes = np.unique(sentence_ids, return_counts=True)
            return build_list_array(
                build_list_array(feature_ids, bag_sizes),
                np.bincount(sentences.text[matched_ids], minlength=len(texts)),
            )

        return extract_feature_bags

    bag_col = make_text_udf(make_converter, "array<array<int>>")("text")
    collected = (
        examples.select(
            F.xxhash64("text").alias("order"), "toxic", bag_col.alias("bag")
        )
        .toArrow()
        .sort_by("order")
    )
    doc_bags = collected["bag"].combine_chunks()
    sentence_bags = doc_bags.flatten()
    arrays = [
        sentence_bags.value_parent_indices(),
        sentence_bags.flatten(),
        doc_bags.value_parent_indices(),
    ]
    return (
        *(array.to_numpy().astype(np.intp) for array in arrays),
        collected["toxic"].to_numpy(),
    )
