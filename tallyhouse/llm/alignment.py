"""Exact check of whether two sequences are within a given edit distance.

An alignment within the threshold must stay inside a diagonal band. In prose, the band's matches form few runs,
and the optimal alignment is the best chain of those runs, regardless of text length (see Jain, Gibney and
Thankachan, "Co-linear chaining with overlap and gap costs", 2022). Highly repetitive sequences have too many
runs and fall back to banded dynamic programming. Both methods give the same result.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.ragged import concat_ranges, run_bounds

# Cap the number of enumerated matches to keep memory linear in the sequence length.
_MAX_MATCHES_PER_VALUE = 8


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> bool:
    """Check whether the edit distance is at most ``max_distance``."""
    short, long = _trim_common_affixes(*sorted((first, second), key=len))
    length_diff = len(long) - len(short)
    if length_diff > max_distance:
        return False
    if len(long) <= max_distance:
        return True
    margin = (max_distance - length_diff) // 2
    band = np.arange(-margin, length_diff + margin + 1, dtype=np.int32)
    runs = find_matching_runs(short, long, band)
    if runs is None or len(runs) ** 2 > len(short) * len(band):
        return _band_is_passable(short, long, band, max_distance)
    return compute_chaining_cost(runs, len(short), len(long)) <= max_distance


def find_matching_runs(
    first: np.ndarray, second: np.ndarray, band: np.ndarray
) -> np.ndarray | None:
    """Return the sorted maximal runs of matches within the band, or None if there are too many matches.

    Each row holds a run's start in ``first``, its start in ``second`` and its length.
    """
    sort_order = np.argsort(second)
    sorted_values = second[sort_order]
    lower_bounds = np.searchsorted(sorted_values, first, "left")
    match_counts = np.searchsorted(sorted_values, first, "right") - lower_bounds
    if match_counts.sum() > _MAX_MATCHES_PER_VALUE * len(first):
        return None

    positions = np.repeat(np.arange(len(first)), match_counts)
    diagonals = sort_order[concat_ranges(lower_bounds, match_counts)] - positions
    in_band = np.flatnonzero((band[0] <= diagonals) & (diagonals <= band[-1]))
    in_band = in_band[np.argsort(diagonals[in_band], kind="stable")]
    positions = positions[in_band]
    diagonals = diagonals[in_band]
    bounds = run_bounds(diagonals, positions - np.arange(len(positions)))
    first_starts = positions[bounds[:-1]]
    second_starts = (positions + diagonals)[bounds[:-1]]
    return np.column_stack((first_starts, second_starts, np.diff(bounds)))[
        np.lexsort((second_starts, first_starts))
    ]


def compute_chaining_cost(
    runs: np.ndarray, first_length: int, second_length: int
) -> int:
    """Return the minimum cost of an alignment whose matches all lie on ``runs``.

    Cost is constant along a run, so it is stored only for each run's start. A predecessor run is followed
    as far as possible without passing that start, and the longer of the two remaining gaps is added to the cost.
    """
    first_starts, second_starts, lengths = np.vstack(
        ([0, 0, 0], runs, [first_length, second_length, 0])
    ).T.copy()
    costs = np.zeros(len(first_starts), np.int64)
    for i in range(1, len(first_starts)):
        first_deltas = first_starts[i] - first_starts[:i]
        second_deltas = second_starts[i] - second_starts[:i]
        match_lengths = np.minimum(np.minimum(first_deltas, second_deltas), lengths[:i])
        costs[i] = (
            costs[:i] + np.maximum(first_deltas, second_deltas) - match_lengths
        )[match_lengths >= 0].min()
    return int(costs[-1])


def _trim_common_affixes(
    short: np.ndarray, long: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(2):
        prefix_length = np.append(short != long[: len(short)], True).argmax()
        short = short[prefix_length:][::-1]
        long = long[prefix_length:][::-1]
    return short, long


def _band_is_passable(
    short: np.ndarray, long: np.ndarray, band: np.ndarray, max_distance: int
) -> bool:
    margin = -int(band[0])
    padded = np.pad(long, margin)
    final_diagonal = margin + len(long) - len(short)
    costs = np.where(band < 0, np.int32(max_distance + 1), band)
    for row, value in enumerate(short):
        row_costs = costs + (padded[row : row + len(band)] != value)
        np.minimum(row_costs[:-1], costs[1:] + 1, out=row_costs[:-1])
        costs = np.minimum.accumulate(row_costs - band) + band
        # Exit early: costs never decrease along a diagonal, and the alignment ends on this one.
        if costs[final_diagonal] > max_distance:
            return False
    return True
