"""Compile byte-pair encoding (BPE) merges into a DFA whose transitions are labeled with tokens.

The DFA accepts exactly the token sequences that the merges produce, so each word has a unique
path, which is its encoding. See Berglund, Martens and van der Merwe, "Constructing a BPE
Tokenization DFA" (2024).

Construction starts from one state with a self-loop per base symbol. Each merge ``left + right`` then adds:

- alongside every ``left`` transition, a merged-token transition to the target state of ``right``, and
- a copy of the target state of ``left`` without the ``right`` transition, which becomes the new target of ``left``.

All transitions on a token share one target state. Columns are assigned so that a token and all tokens later
added alongside it are contiguous. Each transition table row can then be stored as a short list of gaps
(column ranges with no transition).
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

Merge = tuple[int, int, int]
"""A merge rule as ``(left, right, merged)`` token ids."""

_NONE = -1
# One vectorized step costs roughly as much as this many single-word steps.
_MIN_VECTORIZED_WORDS = 64


@dataclass(frozen=True)
class MergeAutomaton:
    """DFA transition tables, indexed by token id. Each state is identified by its incoming token's id."""

    column: np.ndarray
    gaps: np.ndarray
    """Sorted boundaries of the ``state * n_tokens + column`` ranges that have no transition."""
    trie: pd.Index
    """Edges of the token trie, keyed by ``node * n_tokens + symbol``. Edge i leads to node i + 1."""
    token_at: np.ndarray
    """For each trie node, the longest token that ends at that node or one of its ancestors."""
    shorter: np.ndarray
    """For each token, the longest token that is a proper prefix of it."""
    length: np.ndarray

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets``, returning the token ids and the token count per word.

        ``symbols`` are base token ids. All words advance in lockstep, trying the longest token first and
        backtracking as needed. Only one path leads to each position, so no position is entered twice and the
        runtime is linear in word length. The last few words, which may be very long, are finished individually.
        """
        token_by_end = np.full(len(symbols) + 1, _NONE)
        non_empty = np.flatnonzero(np.diff(offsets))
        start = offsets[non_empty]
        position = offsets[non_empty]
        end = offsets[non_empty + 1]
        token = self._longest_arcs(symbols, position, end)
        while len(position) > _MIN_VECTORIZED_WORDS:
            state = np.where(position > start, token_by_end[position], _NONE)
            backtrack = token == _NONE
            cell = state * len(self.column) + self.column[token]
            accepted = ~backtrack & (
                np.searchsorted(self.gaps, cell, side="right") % 2 == 0
            )
            token_by_end[position[backtrack]], token[backtrack] = (
                _NONE,
                state[backtrack],
            )
            position = position + self.length[token] * (
                accepted.astype(int) - backtrack
            )
            token_by_end[position[accepted]] = token[accepted]
            active = np.flatnonzero(position < end)
            start = start[active]
            position = position[active]
            end = end[active]
            accepted = accepted[active]
            token = self.shorter[token[active]]
            token[accepted] = self._longest_arcs(
                symbols, position[accepted], end[accepted]
            )
        for word_state in np.column_stack([start, position, end, token]).tolist():
            self._finish(memoryview(symbols), memoryview(token_by_end), *word_state)
        token_ends = np.flatnonzero(token_by_end != _NONE)
        return token_by_end[token_ends], np.diff(
            np.searchsorted(token_ends, offsets, side="right")
        )

    def _longest_arcs(
        self, symbols: np.ndarray, position: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        node = np.zeros(len(position), int)
        word_ids = np.arange(len(position))
        while len(word_ids):
            child = (
                self.trie.get_indexer(
                    node[word_ids] * len(self.column) + symbols[position]
                )
                + 1
            )
            node[word_ids] = np.maximum(node[word_ids], child)
            active = np.flatnonzero((child > 0) & (position + 1 < end))
            word_ids = word_ids[active]
            position = position[active] + 1
            end = end[active]
        return self.token_at[node]

    def _finish(
        self,
        symbols: memoryview,
        output: memoryview,
        start: int,
        position: int,
        end: int,
        token: int,
    ) -> None:
        """Finish encoding one word from ``position``, trying ``token`` first, and write its tokens to ``output``."""
        column, gaps, longest_prefix, length = map(
            memoryview, (self.column, self.gaps, self.shorter, self.length)
        )
        while position < end:
            state = output[position] if position > start else _NONE
            if token == _NONE:
                output[position] = _NONE
                position = position - length[state]
                token = longest_prefix[state]
            elif bisect_right(gaps, state * len(column) + column[token]) % 2:
                token = longest_prefix[token]
            else:
                position += length[token]
                output[position] = token
                token = self._longest_arc(symbols[position:end])

    def _longest_arc(self, symbols: memoryview) -> int:
        node = 0
        children = self._children
        n_tokens = len(self.column)
        for symbol in symbols:
            if (edge := node * n_tokens + symbol) not in children:
                break
            node = children[edge]
        return self.token_at.item(node)

    @cached_property
    def _children(self) -> dict[int, int]:
        return {edge: node for node, edge in enumerate(self.trie.tolist(), 1)}


def compile_merges(n_tokens: int, merges: Sequence[Merge]) -> MergeAutomaton:
    """Build the DFA by applying the merges in order. Tokens not produced by any merge are the base symbols."""
    merged_tokens = {merged for _, _, merged in merges}
    token_symbols = {
        token: (token,) for token in range(n_tokens) if token not in merged_tokens
    }
    _validate_merge_order(set(token_symbols), merges)
    column, gaps = _assign_column_indices(n_tokens, list(token_symbols), merges)
    target_states = [array("i")] * n_tokens
    for (left, right, merged), gap in zip(merges, gaps):
        state = target_states[left]
        insert_at = bisect_right(state, column[right])
        if insert_at & 1 or left not in token_symbols or right not in token_symbols:
            continue  # Unreachable merge: these tokens are never adjacent after the earlier merges.
        token_symbols[merged] = token_symbols[left] + token_symbols[right]
        target_states[merged] = target_states[right]
        target_states[left] = state[:insert_at] + array("i", gap) + state[insert_at:]

    trie, token_at = {}, {0: _NONE}
    prefixes = np.full(n_tokens, _NONE)
    length = np.zeros(n_tokens, int)
    for token in sorted(token_symbols, key=lambda token: len(token_symbols[token])):
        node = 0
        for symbol in token_symbols[token]:
            parent = node
            node = trie.setdefault(node * n_tokens + symbol, len(token_at))
            token_at.setdefault(node, token_at[parent])
        prefixes[token], length[token], token_at[node] = (
            token_at[node],
            len(token_symbols[token]),
            token,
        )
    bounds = np.array(
        [
            state * n_tokens + bound
            for state, row in enumerate(target_states)
            for bound in row
        ],
        int,
    )
    return MergeAutomaton(
        np.array(column),
        bounds,
        pd.Index(trie),
        np.array([*token_at.values()]),
        prefixes,
        length,
    )


def _validate_merge_order(known_tokens: set[int], merges: Sequence[Merge]) -> None:
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                "Each token must be made by one merge, after both of its parts"
            )
        known_tokens.add(merged)


def _assign_column_indices(
    n_tokens: int, base_tokens: list[int], merges: Sequence[Merge]
) -> tuple[list[int], list[tuple[int, int]]]:
    """Return each token's column and, per merge, the column range of its right token and its later extensions."""
    width = [1] * n_tokens
    offsets, gap_widths = [], []
    for left, right, merged in reversed(merges):
        offsets.append(width[left])
        width[left] += width[merged]
        gap_widths.append(width[right])
    column, next_column = [0] * n_tokens, 0
    for token in base_tokens:
        column[token], next_column = next_column, next_column + width[token]
    gaps = []
    for left, right, merged in merges:
        column[merged] = column[left] + offsets.pop()
        gaps.append((column[right], column[right] + gap_widths.pop()))
    return column, gaps
