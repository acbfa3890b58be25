"""Convert text to arrays of lower-case code points for vectorised text operators."""

import unicodedata
from functools import cache

import numpy as np

SEPARATOR_CODE = 0
"""Replacement code for any character that is not a letter, digit or combining mark."""

# Covers the Unicode planes that contain letters.
_NUM_CODE_POINTS = 0x40000


@cache
def folding_table() -> np.ndarray:
    """Map each code point to its lower-case form or ``SEPARATOR_CODE``. Build the table once and pass it to tasks."""
    characters = map(chr, range(_NUM_CODE_POINTS))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else SEPARATOR_CODE
            for c in characters
        ],
        np.uint32,
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def fold_code_points(codes: np.ndarray, fold_table: np.ndarray) -> np.ndarray:
    return fold_table.take(codes, mode="clip")
