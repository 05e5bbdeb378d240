"""Batched Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.ragged import run_bounds


def decode_labels(
    scores: np.ndarray, sequence_ids: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximize the sum of ``scores[label, step]``, minus ``penalty`` per label switch.

    ``sequence_ids`` holds each step's sequence id, sorted ascending. If one label scores highest throughout a run
    and its total margin exceeds the cost of switching to it and back, the optimal path must use it. These runs
    split each sequence into short, independent segments, which are decoded in one vectorized Viterbi pass.
    """
    labels, margins = _get_top_labels_and_margins(scores)
    runs = run_bounds(labels, sequence_ids)
    is_ambiguous = np.repeat(
        np.add.reduceat(margins, runs[:-1]) <= 2 * penalty, np.diff(runs)
    )

    # Each segment includes the unambiguous step on either side, constrained to its known label.
    steps = np.flatnonzero(
        is_ambiguous | np.roll(is_ambiguous, 1) | np.roll(is_ambiguous, -1)
    )
    allowed = is_ambiguous[steps, None] | (
        labels[steps, None] == np.arange(len(scores))
    )
    segment_bounds = run_bounds(steps - np.arange(len(steps)), sequence_ids[steps])
    labels[steps] = _viterbi(
        np.where(allowed, scores[:, steps].T, -np.inf).astype(float),
        segment_bounds,
        penalty,
    )
    return labels


def _get_top_labels_and_margins(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each step's highest-scoring label and its margin over the second best."""
    labels = np.zeros(scores.shape[1], np.int32)
    best = scores[0]
    second_best = np.full_like(scores[0], -np.inf)
    for label, label_scores in enumerate(scores[1:], 1):
        labels = np.where(label_scores > best, np.int32(label), labels)
        best, second_best = np.maximum(best, label_scores), np.maximum(
            second_best, np.minimum(best, label_scores)
        )
    return labels, best - second_best


def _viterbi(path_scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    lengths = np.diff(bounds)
    by_length = np.argsort(lengths)
    starts = bounds[by_length]
    lengths = lengths[by_length]
    offsets = np.arange(1, lengths.max(initial=0))
    schedule = list(
        zip(offsets, np.searchsorted(lengths, offsets, "right"), strict=True)
    )

    for offset, first_active in schedule:
        steps = starts[first_active:] + offset
        prev = path_scores[steps - 1]
        path_scores[steps] += np.maximum(
            prev, prev.max(axis=1, keepdims=True) - penalty
        )

    labels = path_scores.argmax(axis=1)
    for offset, first_active in reversed(schedule):
        prev = starts[first_active:] + offset - 1
        best_labels = labels[prev]
        next_labels = labels[prev + 1]
        labels[prev] = np.where(
            path_scores[prev, next_labels] >= path_scores[prev, best_labels] - penalty,
            next_labels,
            best_labels,
        )
    return labels
