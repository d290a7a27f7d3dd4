"""Banded edit distance between word sequences.

The DP matrix is filled in stripes of rows, each held as two bit vectors (Myers, "A Fast Bit-Vector
Algorithm for Approximate String Matching Based on Dynamic Programming", 1999). Each stripe covers
only the columns reachable by an alignment within the distance limit (Ukkonen, 1985).
"""

from collections.abc import Hashable, Sequence

import numpy as np

STRIPE_ROWS = 512
INITIAL_BAND_WIDTH = 256


def _fill_stripe(
    rows: Sequence[Hashable], columns: Sequence[Hashable], top_deltas: list[int]
):
    """Yield the horizontal deltas of a stripe's last row, given those of the row above the stripe."""
    match_masks: dict[Hashable, int] = {}
    for i, word in enumerate(rows):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    last_row = len(rows) - 1
    row_mask = (1 << len(rows)) - 1
    v_pos, v_neg = row_mask, 0
    for word, delta in zip(columns, top_deltas):
        match_or_neg = match_masks.get(word, 0) | v_neg | (delta < 0)
        diag_zero = (
            (((match_or_neg & v_pos) + v_pos) ^ v_pos) | match_or_neg
        ) & row_mask
        h_pos = v_neg | row_mask ^ (diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        yield (h_pos >> last_row) - (h_neg >> last_row)
        h_pos = h_pos << 1 | (delta > 0)
        h_neg = h_neg << 1 | (delta < 0)
        v_pos = (h_neg | ~(diag_zero | h_pos)) & row_mask
        v_neg = h_pos & diag_zero


def banded_distance(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    band: int,
    stripe_rows: int = STRIPE_ROWS,
) -> int:
    """Return the exact edit distance if it is at most ``band``, otherwise an upper bound on it."""
    rows, columns = sorted((left, right), key=len)
    length_diff = len(columns) - len(rows)
    slack = max(band - length_diff, 0) // 2
    deltas = [1] * len(columns)
    for start in range(0, len(rows), stripe_rows):
        band_slice = slice(
            max(start - slack, 0), start + stripe_rows + length_diff + slack
        )
        stripe = rows[start : start + stripe_rows]
        deltas[band_slice] = _fill_stripe(
            stripe, columns[band_slice], deltas[band_slice]
        )
    return len(rows) + sum(deltas)


def is_within_edit_distance(
    left: Sequence[Hashable], right: Sequence[Hashable], limit: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``limit``.

    The band starts narrow and widens as needed, so near-duplicates take linear time.
    """
    if abs(len(left) - len(right)) > limit:
        return False
    band = min(INITIAL_BAND_WIDTH, limit)
    while banded_distance(left, right, band) > limit:
        if band == limit:
            return False
        band = min(4 * band, limit)
    return True


def banded_distances(
    text: np.ndarray, candidates: Sequence[np.ndarray], band: int
) -> np.ndarray:
    """Compute ``banded_distance`` from ``text`` to many candidates at once.

    Candidate lengths must be within ``band`` of the length of ``text``. Cells on an anti-diagonal
    are independent, so one vectorized step fills its in-band cells for all candidates. This is
    most efficient with many short texts.
    """
    lengths = np.array(list(map(len, candidates)))
    n_lower = int(band + len(text) - lengths.min()) // 2
    n_upper = int(band + lengths.max() - len(text)) // 2
    padding = band + 1
    reversed_text = np.pad(text, padding)[::-1, None]
    padded = np.zeros((len(reversed_text), len(candidates)), text.dtype)
    for column, candidate in enumerate(candidates):
        padded[padding : padding + len(candidate), column] = candidate

    # Track the latest cost on each diagonal of the band, with a sentinel diagonal on either side
    # whose cost is too high to be chosen.
    bound = len(text) + padding
    initial_costs = np.pad(
        abs(np.arange(-n_lower, n_upper + 1)), 1, constant_values=bound
    )
    costs = initial_costs.astype(np.min_scalar_type(2 * bound))[:, None].repeat(
        len(candidates), axis=1
    )
    distances = lengths.copy()
    final_steps = set((lengths + len(text)).tolist())
    for step in range(2, max(final_steps) + 1):
        parity = (step + n_lower) % 2
        cells = costs[parity + 1 : -1 : 2]
        row = (step + n_lower - parity) // 2
        column = (step - n_lower + parity) // 2
        cells += (
            padded[band + column :][: len(cells)]
            != reversed_text[bound - row :][: len(cells)]
        )
        np.minimum(
            cells, np.minimum(costs[parity:-2:2], costs[parity + 2 :: 2]) + 1, out=cells
        )
        if step in final_steps:
            is_finished = lengths == step - len(text)
            distances[is_finished] = costs[
                step - 2 * len(text) + n_lower + 1, is_finished
            ]
    return distances
