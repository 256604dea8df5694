"""Banded, bit-parallel edit distance, with each column of the DP matrix encoded as bit vectors.

See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999) for the bit vectors,
and Ukkonen, "Algorithms for Approximate String Matching" (1985) for banding and band widening.
"""

from collections.abc import Hashable, Sequence

# The DP matrix is computed in strips of this many rows, which bounds memory for any text length.
STRIP_ROWS = 1024


def is_within_edit_distance(
    source: Sequence[Hashable], target: Sequence[Hashable], max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_distance`."""
    if abs(len(source) - len(target)) > max_distance:
        return False
    band = min(max_distance, STRIP_ROWS)
    while banded_edit_distance(source, target, band) > max_distance:
        if band == max_distance:
            return False
        band = min(max_distance, 4 * band)
    return True


def banded_edit_distance(
    source: Sequence[Hashable], target: Sequence[Hashable], band: int
) -> int:
    """Compute the edit distance, evaluating about `band` cells on either side of the diagonal.

    The result is exact if the true distance is at most `band`, and an upper bound otherwise.
    """
    # Horizontal deltas between adjacent columns in the last completed row of the DP matrix.
    deltas = [1] * len(target)
    for strip_start in range(0, len(source), STRIP_ROWS):
        strip = source[strip_start : strip_start + STRIP_ROWS]
        match_masks: dict[Hashable, int] = {}
        for row, item in enumerate(strip):
            match_masks[item] = match_masks.get(item, 0) | 1 << row
        strip_mask = (1 << len(strip)) - 1
        last_row = len(strip) - 1

        # Bit vectors of the rows whose vertical delta (cell minus the cell above) is +1 or -1.
        vertical_pos, vertical_neg = strip_mask, 0
        for column in range(
            max(0, strip_start - band),
            min(len(target), strip_start + len(strip) + band),
        ):
            delta = deltas[column]
            matches = match_masks.get(target[column], 0) | vertical_neg | (delta < 0)
            diagonal_zero = (
                ((matches & vertical_pos) + vertical_pos) ^ vertical_pos | matches
            ) & strip_mask
            horizontal_pos = vertical_neg | (diagonal_zero | vertical_pos) ^ strip_mask
            horizontal_neg = vertical_pos & diagonal_zero
            deltas[column] = (horizontal_pos >> last_row) - (horizontal_neg >> last_row)
            horizontal_pos = horizontal_pos << 1 | (delta > 0)
            horizontal_neg = horizontal_neg << 1 | (delta < 0)
            vertical_pos = (
                horizontal_neg | ~(diagonal_zero | horizontal_pos)
            ) & strip_mask
            vertical_neg = horizontal_pos & diagonal_zero
    return len(source) + sum(deltas)
