"""Depth-limited suffix arrays and longest previous factor (LPF) computation."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbline.llm.arrays import stable_argsort, run_start_mask


def suffix_array(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` symbols using prefix doubling.

    Returns the positions in suffix order and each position's dense rank. Two suffixes share a rank if
    and only if their longest common prefix is at least ``depth``. Ties are ordered by position.
    """
    keys, sorted_depth = symbols, 1
    while True:
        order = stable_argsort(keys)
        ranks = np.empty(len(keys), np.int64)
        ranks[order] = np.cumsum(run_start_mask(keys[order]))
        if sorted_depth >= depth:
            return order, ranks
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks * (len(keys) + 1)
        keys[:-step] += ranks[step:]
        sorted_depth += step


def suffix_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return a matrix with one row of ``depth`` bytes per suffix, zero-padded beyond the suffix's length."""
    rows = sliding_window_view(np.pad(data, (0, depth)), depth)[starts]
    rows *= np.tri(depth + 1, depth, -1, np.uint8)[lengths]
    return rows


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the length of each suffix's longest common prefix (LCP) with any suffix at a smaller position.

    Suffixes are defined by ``starts`` and ``lengths``. The LCP never increases with distance in suffix
    order, so the best match is the nearest suffix on either side that has a smaller position
    (Crochemore and Ilie, 2008). Suffixes with equal positions don't match each other.
    """
    if not len(starts):
        return np.zeros(0, np.int64)
    depth = int(lengths.max())
    # Break ties between equal suffixes randomly to keep the pointer-jumping chains short.
    order = np.random.default_rng(0).permutation(len(starts))
    order = order[
        np.argsort(lengths[order].astype(np.min_scalar_type(depth)), kind="stable")
    ]
    rows = suffix_matrix(data, starts[order], lengths[order], depth)
    lex_order = np.argsort(rows.view(f"S{depth}").ravel(), kind="stable")
    order, rows = order[lex_order], rows[lex_order]
    lengths = lengths[order]
    positions = positions[order]

    mismatches = rows[1:] != rows[:-1]
    lcp = mismatches.argmax(axis=1)
    lcp[(lcp == 0) & ~mismatches[:, 0]] = depth
    lcp = np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1]))

    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(
        _match_with_previous_smaller(positions, lcp),
        _match_with_previous_smaller(positions[::-1], lcp[::-1])[::-1],
    )
    return factors


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the minimum ``lcp`` back to the previous smaller position (0 if none), using pointer jumping."""
    match_lengths = np.concatenate([[0], lcp])
    pointers = np.arange(len(positions)) - 1
    active = np.flatnonzero(match_lengths)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] > 0]
    return match_lengths
