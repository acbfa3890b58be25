"""A multiple-instance toxicity model that combines sentence scores into a document score with noisy-OR.

A sentence's evidence is the sum of its feature weights, where features are words and their stems
(fixed-length prefixes). Weights are non-negative and a sentence without evidence scores 0, so clean
text does not dilute toxic content, and length alone does not make a document toxic. A leak term
accounts for toxicity that no known feature explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillbook.llm.letters import SEPARATOR_CODE, to_code_points, fold_code_points

_STEM_LENGTHS = (4, 5, 6, 7)
_SENTENCE_ENDS = [ord(char) for char in ".!?\n。！？"]
_BATCH_WORDS = 1 << 17
# One multiplier per character position, plus a final value that distinguishes whole words from stems.
_HASH_MULTIPLIERS = (
    np.random.RandomState(6).randint(-(2**63), 2**63, 65, dtype=np.int64) | 1
)
_FILTER_BITS = 20

# Prior log-odds of a sentence, before any evidence.
_BIAS = -4.0
_LEAK_RANGE = (1e-3, 0.4)


@dataclass(frozen=True)
class Sentences:
    """Sentences in a batch of texts, each with its source text index and offsets from first to last word."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    _letters: np.ndarray
    _word_lengths: np.ndarray
    _word_sentence: np.ndarray

    @classmethod
    def of(cls, texts: list[str], fold_table: np.ndarray) -> Sentences:
        codes = to_code_points("\n".join(texts))
        letters = fold_code_points(codes, fold_table)
        is_letter = letters != SEPARATOR_CODE
        word_boundaries = np.flatnonzero(
            np.diff(is_letter, prepend=False, append=False)
        )
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        is_sentence_start = np.zeros(len(starts) + 1, bool)
        is_sentence_start[
            np.searchsorted(
                starts, np.flatnonzero(np.isin(codes, _SENTENCE_ENDS, kind="sort"))
            )
        ] = True
        is_sentence_start[[0, -1]] = True
        first_words = np.flatnonzero(is_sentence_start)
        start = starts[first_words[:-1]]
        end = ends[first_words[1:] - 1]
        offsets = np.cumsum([0] + [len(text) + 1 for text in texts])
        text_ids = np.searchsorted(offsets, start, side="right") - 1
        sentence_ids = np.cumsum(is_sentence_start[:-1]) - 1
        return cls(
            text_ids,
            start - offsets[text_ids],
            end - offsets[text_ids],
            letters[is_letter],
            ends - starts,
            sentence_ids,
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of sentence ids and feature hashes."""
        offset = 0
        for batch_start in range(0, len(self._word_lengths), _BATCH_WORDS):
            batch = slice(batch_start, batch_start + _BATCH_WORDS)
            lengths = self._word_lengths[batch]
            sentence_ids = self._word_sentence[batch]
            ends = np.cumsum(lengths)
            starts = ends - lengths
            positions = np.arange(ends[-1]) - np.repeat(starts, lengths)
            prefix_sums = np.concatenate(
                [
                    [0],
                    np.cumsum(
                        self._letters[offset : offset + ends[-1]]
                        * _HASH_MULTIPLIERS[positions & 63]
                    ),
                ]
            )
            offset += ends[-1]
            yield sentence_ids, prefix_sums[ends] - prefix_sums[
                starts
            ] + _HASH_MULTIPLIERS[-1]
            for stem_length in _STEM_LENGTHS:
                longer_words = np.flatnonzero(lengths > stem_length)
                lengths = lengths[longer_words]
                sentence_ids = sentence_ids[longer_words]
                starts = starts[longer_words]
                yield sentence_ids, prefix_sums[starts + stem_length] - prefix_sums[
                    starts
                ]


class FeatureIndex:
    """Looks up sentence features in a sorted array of known feature hashes."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._maybe_known = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe_known[hashes >> (64 - _FILTER_BITS)] = True

    def occurrences(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence id and feature id of every known feature occurrence, sorted by sentence."""
        pairs = [np.empty(0, np.int64)]
        for sentence_ids, hashes in sentences.features():
            candidates = np.flatnonzero(
                self._maybe_known[hashes >> (64 - _FILTER_BITS)]
            )
            feature_ids = np.searchsorted(self._hashes, hashes[candidates])
            is_known = self._hashes.take(feature_ids, mode="clip") == hashes[candidates]
            pairs.append((sentence_ids[candidates] << 32 | feature_ids)[is_known])
        return np.divmod(np.sort(np.concatenate(pairs)), 1 << 32)


def compute_hazards(evidence: np.ndarray) -> np.ndarray:
    """Return each sentence's hazard, ``-log(1 - score)``. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, _BIAS + evidence) - np.logaddexp(0, _BIAS)


def probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def fit_weights(
    sentence_ids: np.ndarray,
    feature_ids: np.ndarray,
    doc_ids: np.ndarray,
    is_toxic: np.ndarray,
    initial_weights: np.ndarray,
    l1_penalty: float,
    n_steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and leak hazard to the ``is_toxic`` labels by L1-penalized maximum likelihood.

    ``sentence_ids`` and ``feature_ids`` list the feature occurrences, and ``doc_ids`` maps sentences to documents.
    Sentences are unlabeled: a toxic document raises its sentences' scores only until one explains the label.
    """
    weights = initial_weights.copy()
    log_leak = np.log(0.02)
    mean = np.zeros(len(initial_weights) + 1)
    variance = np.zeros(len(initial_weights) + 1)
    for step in range(1, n_steps + 1):
        evidence = np.bincount(sentence_ids, weights[feature_ids], len(doc_ids))
        hazard = np.exp(log_leak) + np.bincount(
            doc_ids, compute_hazards(evidence), len(is_toxic)
        )
        doc_grad = np.where(is_toxic, 1 - 1 / probability(hazard), 1.0)
        sentence_grad = doc_grad[doc_ids] / (1 + np.exp(-_BIAS - evidence))
        weight_grad = (
            np.bincount(feature_ids, sentence_grad[sentence_ids], len(weights))
            + l1_penalty
        )
        gradient = np.append(weight_grad, doc_grad.sum() * np.exp(log_leak))
        # Adam (Kingma and Ba, 2015), with the learning rate decaying linearly to zero.
        mean += 0.2 * (gradient - mean)
        variance += 0.1 * (gradient**2 - variance)
        update = (
            0.4
            * (1 - step / n_steps)
            * mean
            / (np.sqrt(variance / (1 - 0.9**step)) + 1e-9)
        )
        weights = np.maximum(weights - update[:-1], 0)
        log_leak = np.clip(log_leak - update[-1], *np.log(_LEAK_RANGE))
    return weights, float(np.exp(log_leak))
