"""Suffix arrays of short byte strings, and the longest previous factor of each suffix (Crochemore and Ilie, 2008)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    positions: np.ndarray,
    least: int,
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any suffix at a strictly smaller position.

    Each suffix spans `lengths` bytes of `data` from `starts` and has a minimum length of `least`. `data` must extend
    past every start by the maximum length. Factors shorter than `least` are reported as 0. A suffix's best earlier
    match is its previous or next smaller position in suffix order, so two scans of the suffix array find it.
    """
    order, lcp = _suffix_array(data, starts, lengths)
    suffix_positions = positions[order]
    prev_lcp = _shared_with_previous_smaller(suffix_positions, np.append(0, lcp), least)
    next_lcp = _shared_with_previous_smaller(
        suffix_positions[::-1], np.append(0, lcp[::-1]), least
    )[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(prev_lcp, next_lcp)
    return factors


def padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of `data` slices beginning at `starts`, and a mask of each row's first `lengths` bytes."""
    width = lengths.max(initial=1)
    return sliding_window_view(data, width)[starts], np.tri(
        width + 1, width, -1, bool
    ).take(lengths, axis=0)


def _suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix indices in lexicographic byte order, and the LCP length of each adjacent pair."""
    rows, valid_mask = padded_rows(data, starts, lengths)
    rows *= valid_mask.view(np.uint8)
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
    rows = rows.take(order, axis=0)
    lengths = lengths[order]
    mismatches = np.ones((len(rows) - 1, rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[:, :-1])
    return order, np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )


def _shared_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, least: int
) -> np.ndarray:
    """Find each suffix's LCP with its previous smaller position by pointer jumping, tracking the minimum LCP."""
    active = np.arange(len(positions))
    previous = active - 1
    while len(active):
        active = active[lcp[active] >= least]
        active = active[positions[previous[active]] >= positions[active]]
        skipped = previous[active]
        lcp[active], previous[active] = (
            np.minimum(lcp[active], lcp[skipped]),
            previous[skipped],
        )
    return np.where(lcp >= least, lcp, 0)
