"""Full or banded local alignment of word sequences (Smith and Waterman, 1981) in linear memory."""

from typing import NamedTuple

import numpy as np

# Score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH_SCORE = 2
EDIT_PENALTY = 1


class Alignment(NamedTuple):
    """An alignment of the pattern with ``text[start:stop]``, in which ``matched`` pattern words match in order."""

    score: int
    matched: int
    start: int
    stop: int


def local_align(
    pattern: np.ndarray, text: np.ndarray, band: tuple[int, int] | None = None
) -> Alignment:
    """Return the best local alignment. ``band`` restricts pattern word ``i`` to text positions within ``i + band``.

    Each cell packs the score, start and match count of its best path into one mixed-radix integer. Taking the
    maximum propagates all three, so no traceback matrix is needed.
    """
    min_offset, max_offset = band or (-len(pattern), len(text))
    start_unit = len(pattern) + 1
    score_unit = start_unit * (len(text) + 1)
    empty_cells = np.arange(len(text) + 1) * start_unit
    gap_penalties = np.arange(len(text) + 1) * (EDIT_PENALTY * score_unit)
    row, best_cell, stop = empty_cells.copy(), 0, 0
    for position, word in enumerate(pattern, start=1):
        first_col = max(1, position + min_offset)
        last_col = min(len(text), position + max_offset)
        if first_col > last_col:
            continue
        cols = slice(first_col, last_col + 1)
        prev_cols = slice(first_col - 1, last_col)
        edit_cells = np.maximum(
            np.maximum(row[prev_cols], row[cols]) - EDIT_PENALTY * score_unit,
            empty_cells[cols],
        )
        cells = np.maximum(
            edit_cells,
            (row[prev_cols] + (MATCH_SCORE * score_unit + 1))
            * (text[prev_cols] == word),
        )
        row[cols] = (
            np.maximum.accumulate(cells + gap_penalties[cols]) - gap_penalties[cols]
        )
        max_index = int(cells.argmax())
        if cells[max_index] // score_unit > best_cell // score_unit:
            best_cell = int(cells[max_index])
            stop = first_col + max_index
    score, remainder = divmod(best_cell, score_unit)
    start, matched = divmod(remainder, start_unit)
    return Alignment(score, matched, start, stop)


def clusters(positions: np.ndarray, max_gap: int) -> list[np.ndarray]:
    """Sort ``positions`` and split them wherever consecutive values differ by more than ``max_gap``."""
    sorted_positions = np.sort(positions)
    return np.split(
        sorted_positions, np.flatnonzero(np.diff(sorted_positions) > max_gap) + 1
    )
