"""Partition shingle sets into segments for a set similarity join based on the pigeonhole principle.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
Similar sets differ in at most H shingles. Shingles are hashed into segments, and each set allocates a probe
budget of H + 1 units across its segments: one unit finds sets that match the segment exactly, and two also
find sets whose segment differs by one shingle. A set that matches no probe differs by more than H.

The number of segments depends on the power-of-two size band. Two sets are compared in the band of the
smaller one, so each set is also partitioned for the lower bands that could contain a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

# Use more segments than probe units so that a set can skip its empty and high-frequency segments.
_SEGMENTS_PER_UNIT = 1.25
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``."""

    words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted hashes of a text's distinct shingles."""
        words = _words(text)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        n_shingles = max(len(words) - self.words + 1, min(len(words), 1))
        shingle_hashes = word_hashes[:n_shingles].copy()
        for offset in range(1, min(self.words, len(words))):
            shingle_hashes *= _HASH_MULTIPLIER
            shingle_hashes += word_hashes[offset : offset + n_shingles]
        shingle_hashes.sort()
        return shingle_hashes[_find_run_starts(shingle_hashes)]

    def partitions(self, shingles: np.ndarray) -> Iterator[SegmentPartition]:
        """Yield the set's segment partition for each of its size bands."""
        size, (numerator, denominator) = (
            len(shingles),
            self.threshold.as_integer_ratio(),
        )
        min_match_size = -(-size * numerator // denominator)
        for band in range(max(min_match_size.bit_length(), 1), size.bit_length() + 1):
            band_max = (1 << band) - 1
            max_match_size = (
                size * denominator // numerator if size <= band_max else band_max
            )
            probe_budget = (denominator - numerator) * (size + max_match_size) // (
                denominator + numerator
            ) + 1
            n_segments = (
                math.ceil(
                    _SEGMENTS_PER_UNIT
                    * band_max
                    * (denominator - numerator)
                    / numerator
                )
                + 4
            )
            starts = _find_run_starts((shingles >> 32) * n_segments >> 32)
            yield SegmentPartition(
                shingles,
                starts,
                probe_budget,
                np.uint64(xxh3_64_intdigest(bytes([band]))),
            )

    def linked(
        self, texts: list[bytes], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the match matrix for the texts at indices ``left`` and ``right``, comparing words, not hashes."""
        text_idx, shingle_ids = self._numbered_shingles(texts)
        sizes = np.bincount(text_idx, minlength=len(texts))
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        text_idx = text_idx[is_shared]
        column_idx = pd.factorize(shingle_ids[is_shared])[0]
        intersection = np.zeros((len(left), len(right)), np.int64)
        batch_width = max(1, _BATCH_CELLS // len(texts))
        for start in range(0, column_idx.max(initial=-1) + 1, batch_width):
            batch = slice(*np.searchsorted(column_idx, [start, start + batch_width]))
            incidence = np.zeros(
                (len(texts), column_idx[batch][-1] - start + 1), np.float32
            )
            incidence[text_idx[batch], column_idx[batch] - start] = 1
            intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
        union = sizes[left, None] + sizes[right] - intersection
        return (
            intersection * self.threshold.denominator
            >= np.maximum(union, 1) * self.threshold.numerator
        )

    def _numbered_shingles(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, shingle id) pairs as two arrays, sorted by shingle id."""
        tokenized = [
            words + [b""] * (self.words - len(words)) if words else words
            for words in map(_words, texts)
        ]
        text_idx = np.repeat(np.arange(len(texts)), [len(words) for words in tokenized])
        shingle_ids = word_ids = pd.factorize(
            np.array([word for words in tokenized for word in words], object)
        )[0]
        for offset in range(1, self.words):
            shingle_ids = pd.factorize(
                shingle_ids[:-1] * len(word_ids) + word_ids[offset:]
            )[0]
        in_same_text = text_idx[: len(shingle_ids)] == text_idx[self.words - 1 :]
        pairs = np.sort(
            (shingle_ids * len(texts) + text_idx[: len(shingle_ids)])[in_same_text]
        )
        return np.divmod(pairs[_find_run_starts(pairs)], len(texts))[::-1]


@dataclass(frozen=True)
class SegmentPartition:
    """A set's non-empty segments in one size band. A subset's signature is the sum of its hashes and the band hash."""

    shingles: np.ndarray
    starts: np.ndarray
    units: int
    band: np.uint64

    def wholes(self) -> np.ndarray:
        """Return the signature of each whole segment."""
        return np.add.reduceat(self.shingles, self.starts) + self.band

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the set's inverted index keys and the segment index of each key.

        Whole segments (even keys) come first, followed by their one-deletion neighbourhoods (odd keys).
        Empty subsets are too frequent to index, so a single band-level fallback key is appended instead.
        """
        signatures = self.wholes()
        sizes = np.diff(self.starts, append=len(self.shingles))
        segment_idx = np.repeat(np.arange(len(sizes)), sizes)
        is_deletable = sizes[segment_idx] > 1
        deletion_signatures = (signatures[segment_idx] - self.shingles)[is_deletable]
        keys = np.concatenate(
            [signatures << 1, deletion_signatures << 1 | 1, [self.band << 1]]
        )
        return keys.view(np.int64), np.concatenate(
            [np.arange(len(sizes)), segment_idx[is_deletable], [len(sizes)]]
        )

    def allocate(self, posting_lengths: PostingListLengths) -> np.ndarray:
        """Allocate the probe budget to minimize candidates, and return the probe keys that have any."""
        keys, segment_idx = self.entries()
        n_segments = len(self.starts)
        # The first unit probes for an exact match. The second matches whole segments to deletions and vice versa.
        exact_costs = posting_lengths.of(keys[:n_segments]) - 1
        cross_counts = posting_lengths.of(keys[:-1] ^ 1)
        exact_costs = np.maximum(exact_costs, 0)
        deletion_segments = np.unique(segment_idx[n_segments:-1])
        deletion_costs = np.maximum(
            exact_costs, np.bincount(segment_idx[:-1], cross_counts)
        )[deletion_segments]
        if n_segments + len(deletion_costs) < self.units:
            return keys[-1:][posting_lengths.of(keys[-1:]) > 1]
        cheapest = np.argsort(
            np.concatenate([exact_costs, deletion_costs]), kind="stable"
        )[: self.units]
        allocation = np.bincount(
            np.concatenate([np.arange(n_segments), deletion_segments])[cheapest],
            minlength=n_segments,
        )
        exact_keys = keys[:n_segments][(allocation > 0) & (exact_costs > 0)]
        return np.concatenate(
            [
                exact_keys,
                keys[:-1][(allocation[segment_idx[:-1]] > 1) & (cross_counts > 0)] ^ 1,
            ]
        )


class PostingListLengths:
    """Lookup of the number of sets indexed under each key. Missing keys have no candidates and return 0."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        order = np.argsort(keys)
        self._keys = keys[order]
        self._lengths = lengths[order]

    def of(self, keys: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self._keys, keys)
        return self._lengths.take(idx, mode="clip") * (
            self._keys.take(idx, mode="clip") == keys
        )


def _words(text: bytes) -> list[bytes]:
    """Split text into lowercase words. On bytes, Python only lowercases A-Z and only splits on ASCII whitespace."""
    return text.lower().split()


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]
