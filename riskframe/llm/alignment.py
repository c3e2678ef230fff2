"""Edit distance and local alignment for sequences of hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MATCH, MISMATCH, GAP = 2, -1, -1

_INITIAL_BAND_SLACK = 12
_CELLS_PER_STRIP = 1 << 22


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    Starts with a narrow band and returns early if it finds an alignment. Otherwise the band is widened
    until it covers every alignment within ``max_distance``, so the result is exact.
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    max_slack = (max_distance - (len(longer) - len(shorter))) // 2
    if max_slack < 0:
        return False
    slack = min(_INITIAL_BAND_SLACK, max_slack)
    while not _aligns_in_band(longer, shorter, slack, max_distance):
        if slack == max_slack:
            return False
        slack = min(8 * slack, max_slack)
    return True


def _aligns_in_band(
    longer: np.ndarray, shorter: np.ndarray, slack: int, max_distance: int
) -> bool:
    """Check banded edit distance with the bit-parallel algorithm of Hyyrö (2003), storing columns as bit vectors."""
    distance = len(longer) - len(shorter)
    width = distance + 2 * slack + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (distance + slack)
    vert_neg = (1 << slack) - 1
    vert_pos = band_mask ^ vert_neg
    for match_mask in _iter_match_bitmasks(longer, shorter, slack, width):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & last_diagonal:
            distance += 1
            if distance > max_distance:
                return False
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        shifted = diag_zero >> 1
        vert_pos = (diag_zero & vert_pos) | (band_mask ^ (shifted | horiz_pos))
        vert_neg = shifted & horiz_pos
    return True


def _iter_match_bitmasks(
    longer: np.ndarray, shorter: np.ndarray, slack: int, width: int
) -> Iterator[int]:
    """Yield one bitmask per element of ``shorter``, marking the matching positions in its band of ``longer``."""
    windows = sliding_window_view(np.pad(longer, slack), width)
    in_bounds = sliding_window_view(np.pad(np.ones(len(longer), bool), slack), width)
    n_rows = max(_CELLS_PER_STRIP // width, 1)
    n_bytes = -(-width // 8)
    for start in range(0, len(shorter), n_rows):
        strip = slice(start, start + n_rows)
        matches = (windows[strip] == shorter[strip, None]) & in_bounds[strip]
        packed = np.packbits(matches, axis=1, bitorder="little").tobytes()
        yield from [
            int.from_bytes(packed[i : i + n_bytes], "little")
            for i in range(0, len(packed), n_bytes)
        ]


def best_local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the Smith-Waterman score and the start and end offsets of the first best match in ``passage``.

    Each cell packs its score into the high 32 bits and its alignment's start offset into the low 32
    bits, so the matrix can be computed one row at a time without a traceback.
    """
    score_scale = 1 << 32
    initial_row = np.arange(len(passage) + 1, dtype=np.int64)
    gap_costs = initial_row * (-GAP * score_scale)
    row = initial_row
    best = initial_row
    for word in item:
        cells = np.maximum(initial_row, row + GAP * score_scale)
        np.maximum(
            cells[1:],
            row[:-1]
            + np.where(passage == word, MATCH * score_scale, MISMATCH * score_scale),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells + gap_costs) - gap_costs
        best = np.maximum(best, row)
    end = int(np.argmax(best // score_scale))
    return *divmod(int(best[end]), score_scale), end
