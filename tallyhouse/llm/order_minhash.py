"""Order MinHash sketches of a text's k-mers, and alignment-based verification of candidate matches.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyhouse.llm.alignment import is_within_edit_distance
from tallyhouse.llm.words import salted_hash, window_hashes

# Prevents floating-point error from rounding a product such as 0.8 * 15 up past its exact integer value.
ROUNDING_TOLERANCE = 1e-9

_MAX_RANKS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Kmers:
    """A text's k-mer hashes in order: ``plain``, and ``labelled`` with each k-mer's prior occurrence count."""

    plain: np.ndarray
    labelled: np.ndarray

    def __len__(self) -> int:
        return len(self.plain)


@dataclass(frozen=True)
class OrderMinHash:
    """The similarity threshold and sketch parameters for near-duplicate detection.

    A text is represented by its sequence of k-mers, the shingles of ``kmer_words`` words; a shorter text is one
    k-mer. The similarity of two texts is 1 minus the edit distance of their sequences divided by the longer length.
    Each of the ``sketches`` takes the first ``sample_size`` k-mers under its own random permutation and hashes
    them in text order. With the defaults, two texts exactly at the threshold collide in a given sketch with
    probability about 0.3, and in no sketch with probability about 0.00001.
    """

    kmer_words: int = 5
    threshold: float = 0.8
    sample_size: int = 3
    sketches: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.kmer_words, self.sample_size, self.sketches) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the sizes at least 1."
            )

    def kmers(self, word_hashes: np.ndarray) -> Kmers:
        """Build a text's k-mers from its word hashes."""
        kmer_hashes = window_hashes(word_hashes, min(self.kmer_words, len(word_hashes)))
        return Kmers(
            kmer_hashes, salted_hash(kmer_hashes, _count_prior_occurrences(kmer_hashes))
        )

    def sketch(self, kmers: Kmers) -> np.ndarray:
        """Return one hash per sketch. Hashes from different sketches collide only by chance."""
        size = min(self.sample_size, len(kmers))
        batch_size = max(1, _MAX_RANKS_PER_BATCH // len(kmers))
        samples = [
            np.sort(
                np.argpartition(
                    self._orders[start : start + batch_size, None] * kmers.labelled,
                    size - 1,
                )[:, :size]
            )
            for start in range(0, self.sketches, batch_size)
        ]
        sampled_kmers = kmers.labelled[np.concatenate(samples)]
        return (
            salted_hash(sampled_kmers, np.arange(sampled_kmers.size).reshape(-1, size))
            .sum(axis=1)
            .view(np.int64)
        )

    def matches_needed(self, max_length: np.ndarray | int) -> np.ndarray:
        """Return the minimum number of k-mers that near duplicates must share, given the longer text's length."""
        return np.ceil(self.threshold * max_length - ROUNDING_TOLERANCE).astype(
            np.int64
        )

    def are_near(self, left: Kmers, right: Kmers) -> bool:
        """Return whether the exact similarity meets the threshold."""
        max_length = max(len(left), len(right))
        max_edits = max_length - int(self.matches_needed(max_length))
        return _compute_anchored_cost(
            left, right, max_edits
        ) <= max_edits or is_within_edit_distance(left.plain, right.plain, max_edits)

    @cached_property
    def _orders(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the 64-bit hashes."""
        return salted_hash(
            np.zeros(self.sketches, np.uint64), np.arange(1, self.sketches + 1)
        ) | np.uint64(1)


def _compute_anchored_cost(left: Kmers, right: Kmers, band: int) -> int:
    """Return the cost of a banded alignment anchored on the shared k-mers that appear in the same order.

    For most near duplicates this upper bound is low enough to skip the search for the optimal alignment.
    """
    _, left_pos, right_pos = np.intersect1d(
        left.labelled, right.labelled, assume_unique=True, return_indices=True
    )
    in_band = np.flatnonzero(np.abs(left_pos - right_pos) <= band)
    in_band = in_band[np.argsort(left_pos[in_band])]
    anchors = in_band[right_pos[in_band] == np.maximum.accumulate(right_pos[in_band])]
    left_pos = np.concatenate(([-1], left_pos[anchors], [len(left)]))
    right_pos = np.concatenate(([-1], right_pos[anchors], [len(right)]))
    return int(
        (
            np.maximum(left_pos[1:] - left_pos[:-1], right_pos[1:] - right_pos[:-1]) - 1
        ).sum()
    )


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(values), np.int64)
    sorted_values = np.sort(values)
    if (sorted_values[1:] == sorted_values[:-1]).any():
        counts[np.argsort(values, kind="stable")] = np.arange(
            len(values)
        ) - np.searchsorted(sorted_values, sorted_values)
    return counts
