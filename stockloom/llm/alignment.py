"""Vectorized Smith-Waterman local alignment of one word sequence against a batch of passages."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs the alignment start into this many low bits and the score above them, so a maximum propagates both.
START_POSITION_BITS = 32


def align(
    query: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score, start and end of the best local alignment with `query` for each row of `passages`.

    Rows must be padded with a value that does not occur in the query. The scoring matrix is filled one query word at
    a time; with a linear gap penalty, the recurrence along a passage reduces to a running maximum.
    """
    num_passages, width = passages.shape
    positions = np.arange(width + 1)
    gap_penalties = positions * (-GAP << START_POSITION_BITS)
    cells = np.tile(positions, (num_passages, 1))
    best_cells = cells.copy()
    for word in query:
        diagonal = cells[:, :-1] + np.where(
            passages == word,
            MATCH << START_POSITION_BITS,
            MISMATCH << START_POSITION_BITS,
        )
        cells = np.maximum(cells + (GAP << START_POSITION_BITS), positions)
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = np.maximum.accumulate(cells + gap_penalties, axis=1) - gap_penalties
        np.maximum(best_cells, cells, out=best_cells)
    ends = (best_cells >> START_POSITION_BITS).argmax(axis=1)
    best_per_passage = best_cells[np.arange(num_passages), ends]
    return (
        best_per_passage >> START_POSITION_BITS,
        best_per_passage & (1 << START_POSITION_BITS) - 1,
        ends,
    )
