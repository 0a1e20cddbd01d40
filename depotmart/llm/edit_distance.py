"""Myers' bit-parallel edit distance (1999) between a pattern and its best-matching substring.

Each column of the dynamic programming matrix is stored as two bit vectors, which mark the rows with
a positive and a negative vertical delta. The same update step works on arbitrary-precision Python
integers, for one long pattern, and on NumPy 64-bit words, for many short patterns at once.
"""

import numpy as np

WORD_BITS = 64


def match_masks(pattern: bytes) -> list[int]:
    """Return a bitmask for each byte value, marking the positions where it occurs in ``pattern``."""
    masks = [0] * 256
    for position, byte in enumerate(pattern):
        masks[byte] |= 1 << position
    return masks


def min_substring_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to any substring of ``text``."""
    masks = match_masks(pattern)
    row_mask = 2 ** len(pattern) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = row_mask, 0
    distance = min_distance = len(pattern)
    for byte in text:
        vert_pos, vert_neg, horiz_pos, horiz_neg = _advance_column(
            masks[byte], vert_pos, vert_neg
        )
        vert_pos = vert_pos & row_mask
        vert_neg = vert_neg & row_mask
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        if distance < min_distance:
            min_distance = distance
    return min_distance


def min_substring_distances(
    patterns: list[bytes], pattern_indices: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Compute ``min_substring_distance`` for each ``patterns[pattern_indices[i]]`` and ``texts[i]``.

    Patterns must be at most 64 bytes long.
    """
    masks = np.array(list(map(match_masks, patterns)), np.uint64).ravel()
    distance = np.array(list(map(len, patterns)), np.uint64)[pattern_indices]
    min_distance = distance.copy()
    last_row = distance - 1
    mask_offsets = pattern_indices * 256
    vert_neg = np.zeros(len(pattern_indices), np.uint64)
    vert_pos = ~vert_neg
    for column in np.ascontiguousarray(texts.T):
        vert_pos, vert_neg, horiz_pos, horiz_neg = _advance_column(
            masks.take(mask_offsets + column), vert_pos, vert_neg
        )
        distance += horiz_pos >> last_row & 1
        distance -= horiz_neg >> last_row & 1
        np.minimum(min_distance, distance, out=min_distance)
    return min_distance.view(np.int64)


def _advance_column(match_mask, vert_pos, vert_neg):
    """Return the next column's vertical and horizontal deltas as positive and negative bit vectors."""
    diag_zero = (
        (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
    )
    horiz_pos = vert_neg | ~(diag_zero | vert_pos)
    horiz_neg = vert_pos & diag_zero
    return (
        horiz_neg << 1 | ~(diag_zero | horiz_pos << 1),
        diag_zero & horiz_pos << 1,
        horiz_pos,
        horiz_neg,
    )
