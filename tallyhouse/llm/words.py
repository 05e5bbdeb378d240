"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import re
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.ragged import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)

# Word character classes. Both match all non-ASCII values, so they work on bytes as well as characters.
LOWER_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Runs of ``alphabet`` characters, indexed across a batch of texts. ``bounds`` holds each text's word offsets."""

    def __init__(self, texts: pa.Array, alphabet: str):
        data, byte_bounds = flatten_bytes(texts)
        # A space before each text separates words, and trailing padding lets every word be read in 8-byte blocks.
        pad_positions = np.concatenate((byte_bounds[:-1], np.full(8, len(data))))
        self._data = np.insert(data, pad_positions, ord(" "))
        self._text_starts = byte_bounds + np.arange(1, len(byte_bounds) + 1)
        in_word = np.frombuffer(
            self._data.tobytes().translate(_build_byte_table(alphabet)), bool
        )
        self._edges = np.concatenate(
            ([0], np.flatnonzero(in_word[1:] != in_word[:-1]) + 1)
        )
        self.starts, self.ends = self._edges[1::2], self._edges[2::2]
        self.bounds = np.searchsorted(self.starts, self._text_starts)

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Split texts into words, ignoring ASCII case, punctuation and whitespace."""
        return cls(pc.ascii_lower(texts), LOWER_ALPHANUMERIC)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A platform-independent 64-bit hash of each word."""
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return salted_hash(
                blocks[starts] & _LEADING_BYTE_MASKS[np.minimum(remaining_bytes, 8)],
                remaining_bytes,
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return hashes

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.rows[selection], minlength=len(self.bounds) - 1)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        return (
            to_binary_array(self._data, self._edges)
            .take(2 * indices + 1)
            .cast(pa.string())
        )

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each span of words as a string joined by single spaces."""
        word_lists = pa.ListArray.from_arrays(
            lengths_to_bounds(lengths).astype(np.int32),
            self.spelled(concat_ranges(start_indices, lengths)),
        )
        return pc.binary_join(word_lists, " ")

    def places(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Locate spans in their texts by word (``first_word``, ``end_word``) and character (``start``, ``end``)."""
        rows = self.rows[start_indices]
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_offsets = to_char_offsets(self._text_starts[rows])
        return {
            "first_word": start_indices - self.bounds[rows],
            "end_word": end_indices - self.bounds[rows],
            "start": to_char_offsets(self.starts[start_indices]) - text_offsets,
            "end": to_char_offsets(self.ends[end_indices - 1]) - text_offsets,
        }


class HashSet:
    """Sorted hashes for bulk lookups. A prefilter on the leading bits rejects most non-matching values."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        prefix_bits = max(16, len(hashes).bit_length() + 4)
        self._shift = np.uint64(64 - prefix_bits)
        self._taken = np.zeros(2**prefix_bits, bool)
        self._taken[hashes >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matching pairs as ascending indices into ``values`` and indices into the original hashes."""
        candidates = np.flatnonzero(self._taken[(values >> self._shift).view(np.int64)])
        starts = np.searchsorted(self._sorted, values[candidates], "left")
        counts = np.searchsorted(self._sorted, values[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]


def salted_hash(values: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash each value with its salt using the SplitMix64 finalizer."""
    mixed = values + salts.astype(np.uint64) * _GOLDEN_RATIO
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    windows = hashes[:num_windows].astype(np.uint64)
    for offset in range(1, window_size):
        windows *= _GOLDEN_RATIO
        windows += hashes[offset : offset + num_windows]
    return windows


@cache
def _build_byte_table(alphabet: str) -> bytes:
    return bytes(bool(re.match(alphabet, chr(byte))) for byte in range(256))
