"""Byte-level BPE vocabulary: pre-tokenizes text into words and merges each word's bytes into tokens."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.characters import NUM_CODE_POINTS, to_code_points
from tallyhouse.llm.ragged import to_binary_array, flatten_bytes

# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that a tokenizer file encodes as the Latin-1 character with the same value.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_char_kind_cache = np.full(NUM_CODE_POINTS, _UNSEEN, np.uint8)


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: token bytes by ID, ID by byte, merge rank and result by pair, and special token IDs."""

    tokens: pa.Array
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special_ids: dict[bytes, int]

    @classmethod
    def from_json(cls, content: str) -> Vocabulary:
        """Parse a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(content)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES}
        byte_to_char |= {
            byte: chr(256 + rank)
            for rank, byte in enumerate(sorted(set(range(256)) - set(byte_to_char)))
        }
        char_to_byte = {char: byte for byte, char in byte_to_char.items()}

        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {token_id: token for token, token_id in special_ids.items()}
        tokens |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token_id not in tokens
        }
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        return cls(
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.binary(),
            ),
            [vocab[byte_to_char[byte]] for byte in range(256)],
            {
                (vocab[left], vocab[right]): (rank, vocab[left + right])
                for rank, (left, right) in enumerate(pairs)
            },
            special_ids,
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts losslessly, returning the words as bytes and the word offsets of each text.

        A word is a special token, a contraction, a run of whitespace, or a run of letters, of numbers or
        of other characters with an optional leading space.
        """
        code_points, text_bounds = to_code_points(texts)
        kinds = _classify_code_points(code_points)
        special_spans = self._special_spans(texts, text_bounds)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[text_bounds] = is_boundary[special_spans.ravel()] = True

        is_word_start = is_boundary.copy()
        is_last_space = (
            (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        is_word_start[1:-1] |= (kinds[1:] != kinds[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_word_start[:-2] |= is_last_space
        apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False

        data, _ = flatten_bytes(texts)
        starts = np.flatnonzero(is_word_start)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return to_binary_array(data, byte_offsets[starts]), np.searchsorted(
            starts, text_bounds
        )

    def merge(self, word: bytes) -> list[int]:
        """Encode a word as token IDs by merging the lowest-rank pair, leftmost first, until no rule applies."""
        if word in self.special_ids:
            return [self.special_ids[word]]
        get_rule = self.merges.get
        # The trailing None is a sentinel for both ends of the word, since index -1 also points to it.
        ids: list[int | None] = [*map(self.byte_ids.__getitem__, word), None]
        prev_index = list(range(-1, len(word)))
        next_index = list(range(1, len(word) + 2))
        heap = [
            (rule, left)
            for left, rule in enumerate(map(get_rule, pairwise(ids)))
            if rule
        ]
        heapify(heap)
        while heap:
            rule, left = heappop(heap)
            right = next_index[left]
            if get_rule((ids[left], ids[right])) is not rule:
                continue
            ids[left], ids[right] = rule[1], None
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            if new_rule := get_rule((ids[prev_index[left]], ids[left])):
                heappush(heap, (new_rule, prev_index[left]))
            if new_rule := get_rule((ids[left], ids[next_index[left]])):
                heappush(heap, (new_rule, left))
        return [token_id for token_id in ids if token_id is not None]

    def _special_spans(self, texts: pa.Array, text_bounds: np.ndarray) -> np.ndarray:
        spans = []
        if self.special_ids:
            pattern = "|".join(
                re.escape(token.decode())
                for token in sorted(self.special_ids, key=len, reverse=True)
            )
            for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
                spans += [
                    text_bounds[row] + match.span()
                    for match in re.finditer(pattern, texts[row].as_py())
                ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point. Unicode versions disagree, so probe ``tokenizers`` and cache the result."""
    kinds = _char_kind_cache.take(code_points)
    uncached = np.unique(code_points[kinds == _UNSEEN])
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in uncached:
        examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}.items()
        _char_kind_cache[code_point] = next(
            (
                kind
                for kind, example in examples
                if len(pre_tokenize(example + chr(code_point))) == 1
            ),
            _SPACE,
        )
    return _char_kind_cache.take(code_points) if len(uncached) else kinds


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_settings = [
        model.get("type") != "BPE",
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        config["normalizer"],
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_settings):
        raise ValueError(
            "Only byte-level BPE without normalisation, prefixes, suffixes or dropout is supported."
        )
