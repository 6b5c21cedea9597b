"""Smith-Waterman local alignment of two sequences of word hashes."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    score: int
    #: The aligned span of the passage, end exclusive.
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of an item with a passage, using O(len(passage)) memory."""
    score, item_end, end = _best_cell(item, passage)
    # Align the reversed prefixes to recover the start position.
    _, _, length = _best_cell(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the scoring matrix's maximum and the row and column of its first occurrence."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_index, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # With a linear gap penalty, the horizontal recurrence reduces to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[col_index := row.argmax()] > best[0]:
            best = (int(row[col_index]), row_index, int(col_index))
    return best
