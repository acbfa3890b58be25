"""Approximate substring search with edit-distance LSH: CGK embedding, bit sampling and exact verification.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a string. Each step emits
the current character, and a random bit determined by the step and character decides whether to advance. Two
walks misaligned by an insertion or deletion tend to resynchronise, so a small edit distance maps to a small
Hamming distance, and a random sample of the emitted characters is a locality-sensitive hash key.

Distortion is quadratic in the edit distance, so an item-sized window is embedded piecewise, restarting the
walk at each word. Overlapping windows can then share walks regardless of item length, and a single key
match anywhere in a window makes the whole window a candidate for verification.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillbook.llm.letters import SEPARATOR_CODE, to_code_points, fold_code_points

# Supported key lengths, in walk steps. A step advances half a character on average.
_KEY_STEPS = (6, 12, 24, 32, 40, 48, 56)
# From this step on, prune walks whose key prefix matches no indexed item.
_MIN_PRUNE_STEPS = 24
_SAMPLE_FRACTION = 0.5
# Scripts from this code point on are written without spaces, so a walk starts at every character.
_CJK_START_CODE_POINT = 0x2E80
_CALIBRATION_TRIALS = 400
_MAX_WALKS = 256
_NGRAM_SIZE = 4


@dataclass(frozen=True)
class NormalisedTexts:
    """Lower-cased texts packed into one array, with a separator after each text and separator runs collapsed."""

    letters: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: list[str], fold_table: np.ndarray) -> NormalisedTexts:
        texts = [text.replace("ß", "ss") for text in texts]
        codes = fold_code_points(to_code_points(" ".join([*texts, ""])), fold_table)
        keep_mask = codes != SEPARATOR_CODE
        keep_mask[1:] |= keep_mask[:-1].copy()
        offsets = np.cumsum([0] + [len(text) + 1 for text in texts])
        return cls(
            codes[keep_mask],
            offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
        )

    def part(self, start: int, end: int) -> str:
        return self.letters[start:end].tobytes().decode("utf-32-le")

    def texts(self) -> list[str]:
        return [
            self.part(start, max(start, end - 1))
            for start, end in pairwise(self.origins)
        ]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.origins, positions, side="right") - 1

    def symbols(self) -> np.ndarray:
        """Hash each character to one byte, padding the end so that the last walks stay in bounds."""
        return np.pad(
            (self.letters ^ self.letters >> 8).astype(np.uint8) + np.uint8(1),
            (0, _KEY_STEPS[-1]),
        )

    def word_starts(self) -> np.ndarray:
        after_separator = np.concatenate([[True], self.letters == SEPARATOR_CODE])[:-1]
        return np.flatnonzero(after_separator | (self.letters >= _CJK_START_CODE_POINT))


@dataclass(frozen=True)
class RandomWalk:
    """One LSH repetition: the embedding's random coefficients and a hash multiplier for each sampled step."""

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, rng: np.random.Generator) -> RandomWalk:
        n_steps = _KEY_STEPS[-1]
        stratum_size = round(1 / _SAMPLE_FRACTION)
        sampled_steps = np.arange(0, n_steps, stratum_size) + rng.integers(
            stratum_size, size=n_steps // stratum_size
        )
        multipliers = np.zeros(n_steps, np.uint32)
        multipliers[sampled_steps] = (
            rng.integers(2**32, size=len(sampled_steps), dtype=np.uint32) | 1
        )
        return cls(
            rng.integers(256, size=(n_steps, 2), dtype=np.uint8)
            | np.array([1, 0], np.uint8),
            multipliers,
        )

    def advance(
        self, symbols: np.ndarray, positions: np.ndarray, keys: np.ndarray, steps: range
    ) -> None:
        """Advance all ``positions`` through ``steps`` and hash the sampled symbols into ``keys``, both in place."""
        for step in steps:
            emitted = symbols.take(positions, mode="wrap")
            if self.samples[step]:
                keys += emitted * self.samples[step]
            emitted *= self.coins[step, 0]
            emitted += self.coins[step, 1]
            positions += emitted >> 7


@dataclass(frozen=True)
class _HashTable:
    """Sorted LSH keys for one random walk, each with its item index and offset within that item."""

    walk: RandomWalk
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    stops: tuple[int, ...]
    beginnings: np.ndarray
    """Membership filter over the items' partial and complete keys at each stop, indexed by a key's high bits."""

    @classmethod
    def build(
        cls, walk: RandomWalk, items: NormalisedTexts, key_steps: np.ndarray
    ) -> _HashTable:
        starts = items.word_starts()
        symbols = items.symbols()
        item_idx = items.text_at(starts)
        positions = starts.copy()
        keys = np.zeros(len(starts), np.uint32)
        final_keys = np.zeros(len(starts), np.uint32)
        in_bounds = np.zeros(len(starts), bool)
        prefix_keys = []
        stops = tuple(
            s
            for s in _KEY_STEPS
            if s <= key_steps.max() and (s >= _MIN_PRUNE_STEPS or s in key_steps)
        )
        for prev_stop, stop in pairwise((0, *stops)):
            walk.advance(symbols, positions, keys, range(prev_stop, stop))
            prefix_keys.append(keys[key_steps[item_idx] >= stop])
            is_final = key_steps[item_idx] == stop
            final_keys[is_final] = keys[is_final]
            in_bounds |= is_final & (positions < items.origins[item_idx + 1])
        prefix_filter = np.zeros(1 << min(24, (64 * len(starts)).bit_length()), bool)
        prefix_filter[np.concatenate(prefix_keys) >> _get_hash_shift(prefix_filter)] = (
            True
        )
        order = np.flatnonzero(in_bounds)[np.argsort(final_keys[in_bounds])]
        return cls(
            walk,
            final_keys[order],
            item_idx[order],
            (starts - items.origins[item_idx])[order],
            stops,
            prefix_filter,
        )

    def hits(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions whose key is in the table, paired with the matching entry indices."""
        positions = starts.copy()
        keys = np.zeros(len(starts), np.uint32)
        for prev_stop, stop in pairwise((0, *self.stops)):
            self.walk.advance(symbols, positions, keys, range(prev_stop, stop))
            active = np.flatnonzero(
                self.beginnings.take(keys >> _get_hash_shift(self.beginnings))
            )
            starts = starts[active]
            positions = positions[active]
            keys = keys[active]
            first_entry = np.searchsorted(self.keys, keys)
            matched = (
                np.flatnonzero(self.keys.take(first_entry, mode="clip") == keys)
                if len(self.keys)
                else active[:0]
            )
            counts = (
                np.searchsorted(self.keys, keys[matched], side="right")
                - first_entry[matched]
            )
            entries = np.arange(counts.sum()) + np.repeat(
                first_entry[matched] - np.cumsum(counts) + counts, counts
            )
            yield np.repeat(starts[matched], counts), entries


@dataclass(frozen=True)
class ItemIndex:
    """LSH index of normalised items, with a maximum edit distance per item and a hash table per walk."""

    items: list[str]
    max_edits: list[int]
    tables: list[_HashTable]

    @classmethod
    def build(
        cls,
        items: list[str],
        fold_table: np.ndarray,
        max_edit_ratio: float,
        recall: float,
        seed: int,
    ) -> ItemIndex:
        """Add hash tables until every length bucket reaches ``recall`` in trials with the maximum number of edits."""
        rng = np.random.default_rng(seed)
        normalised = NormalisedTexts.of(items, fold_table)
        max_edits = [int(max_edit_ratio * len(item)) for item in items]
        key_steps = np.array([_choose_key_steps(len(item)) for item in items])
        length_buckets = [
            np.flatnonzero(key_steps == steps) for steps in np.unique(key_steps)
        ]
        sampled_items = np.concatenate(
            [rng.choice(bucket, _CALIBRATION_TRIALS) for bucket in length_buckets]
        )
        trials = NormalisedTexts.of(
            [_apply_random_edits(items[i], max_edits[i], rng) for i in sampled_items],
            fold_table,
        )
        symbols = trials.symbols()
        starts = trials.word_starts()
        # Add a margin of two standard errors, since recall is estimated from a sample.
        required_recall = min(
            1.0, recall + 2 * np.sqrt(recall * (1 - recall) / _CALIBRATION_TRIALS)
        )
        matched = np.zeros(len(sampled_items), bool)
        tables = []
        while (
            matched.reshape(len(length_buckets), -1).mean(axis=1).min()
            < required_recall
        ):
            if len(tables) == _MAX_WALKS:
                raise ValueError(
                    f"{_MAX_WALKS} walks don't reach a recall of {recall}; allow fewer edits"
                )
            tables.append(_HashTable.build(RandomWalk.draw(rng), normalised, key_steps))
            for positions, entries in tables[-1].hits(symbols, starts):
                trial_idx = trials.text_at(positions)
                matched[
                    trial_idx[sampled_items[trial_idx] == tables[-1].items[entries]]
                ] = True
        return cls(items, max_edits, tables)

    def search(self, texts: NormalisedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield each match's text index, item index and minimum edit distance over its candidate windows."""
        symbols = texts.symbols()
        starts = texts.word_starts()
        candidates = defaultdict(set)
        for batch_start in range(0, len(starts), 1 << 16):
            for table in self.tables:
                for positions, entries in table.hits(
                    symbols, starts[batch_start : batch_start + (1 << 16)]
                ):
                    columns = (
                        texts.text_at(positions),
                        table.items[entries],
                        positions - table.offsets[entries],
                    )
                    for text_idx, item_idx, start in zip(
                        *(column.tolist() for column in columns)
                    ):
                        candidates[text_idx, item_idx].add(start)
        for (text_idx, item_idx), window_starts in sorted(candidates.items()):
            edits = self._verify(texts, text_idx, item_idx, window_starts)
            if edits <= self.max_edits[item_idx]:
                yield text_idx, item_idx, edits

    def _verify(
        self,
        texts: NormalisedTexts,
        text_idx: int,
        item_idx: int,
        window_starts: set[int],
    ) -> int:
        pattern = self.items[item_idx]
        max_edits = self.max_edits[item_idx]
        text_start = texts.origins[text_idx]
        text_end = texts.origins[text_idx + 1] - 1
        min_distance = max_edits + 1
        covered_until = -len(pattern)
        for start in sorted(window_starts):
            if start > covered_until and min_distance:
                covered_until = start + max_edits
                window = texts.part(
                    max(text_start, start - max_edits),
                    min(text_end, covered_until + len(pattern) + max_edits),
                )
                if pattern in window:
                    min_distance = 0
                elif _edit_distance_lower_bound(pattern, window) < min_distance:
                    min_distance = min(
                        min_distance, substring_edit_distance(pattern, window)
                    )
        return min_distance


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text`` (Myers' 1999 bit-vector algorithm)."""
    char_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vertical_pos, vertical_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks[char]
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & high_bit) - bool(horizontal_neg & high_bit)
        min_distance = min(min_distance, distance)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
    return min_distance


def _edit_distance_lower_bound(pattern: str, text: str) -> int:
    """Count the pattern's non-overlapping n-grams missing from the text. Each requires at least one edit."""
    return sum(
        pattern[start : start + _NGRAM_SIZE] not in text
        for start in range(0, len(pattern), _NGRAM_SIZE)
    )


def _choose_key_steps(item_length: int) -> int:
    """Choose a key length. Longer items have more words to match on, so they can use longer, more selective keys."""
    return max(
        (steps for steps in _KEY_STEPS if steps * max(1.25, steps / 14) <= item_length),
        default=_KEY_STEPS[0],
    )


def _apply_random_edits(item: str, n_edits: int, rng: np.random.Generator) -> str:
    chars = list(item)
    for target_idx, source_idx, edit_type in rng.integers(
        [len(item), len(item), 3], size=(n_edits, 3)
    ):
        chars[target_idx] = (
            item[source_idx],
            chars[target_idx] + item[source_idx],
            "",
        )[edit_type]
    return "".join(chars)


def _get_hash_shift(prefix_filter: np.ndarray) -> int:
    return 33 - len(prefix_filter).bit_length()
