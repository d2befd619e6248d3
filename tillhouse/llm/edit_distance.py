"""Check whether two strings are within a given Levenshtein distance."""

from __future__ import annotations

from os.path import commonprefix


def within_edit_distance(source: str, target: str, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between the strings is at most `max_distance`.

    Uses the bit-vector algorithm of Myers (1999) on a diagonal band (Hyyrö 2003). In each column,
    only the 2 * `max_distance` + 1 cells around the diagonal can affect the result. They are
    encoded as bit vectors of positive and negative deltas from the cell above, and updated in
    parallel.
    """
    length_diff = len(source) - len(target)
    distance = abs(length_diff)
    if distance > max_distance:
        return False
    for _ in ("head", "tail"):
        prefix_length = len(commonprefix((source, target)))
        source = source[prefix_length:][::-1]
        target = target[prefix_length:][::-1]

    bottom_cell_bit = 1 << 2 * max_distance
    band_mask = 2 * bottom_cell_bit - 1
    final_diagonal_bit = 1 << max_distance + length_diff
    vert_neg = (1 << max_distance) - 1
    vert_pos = band_mask ^ vert_neg
    # Maps each character to its match bitmask and the row at which that mask was last updated.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, row: int) -> int:
        mask, last_row = match_masks.get(char, (0, row))
        return mask >> row - last_row

    for row in range(len(target) + max_distance):
        if row < len(source):
            match_masks[source[row]] = (
                get_match_mask(source[row], row) | bottom_cell_bit,
                row,
            )
        if row < max_distance:
            continue
        matches = get_match_mask(target[row - max_distance], row)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal_bit:
            distance += 1
            if distance > max_distance:
                return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_neg = (diag_zero >> 1) & horiz_pos
        vert_pos = (horiz_neg | ~((diag_zero >> 1) | horiz_pos)) & band_mask
    return True
