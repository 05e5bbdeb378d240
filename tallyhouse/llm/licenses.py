"""Detect license notices using a positional index of their rarest words.

Each template is indexed by its anchors: the few key phrase words with the highest inverse document
frequency (IDF). Candidate matches are positions where all anchors occur at roughly the expected offsets.
A candidate is accepted if the key phrases match word for word and most other words appear nearby.
Every match must contain all key phrase words, so their frequencies affect performance but not results.

Texts are never truncated. Duplicate rows get identical results, empty input produces empty output,
and output columns overwrite input columns of the same name.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import (
    chunked_udf,
    aggregate_counts,
    sanitize_text,
    with_struct_fields,
)
from tallyhouse.llm.license_notices import TEMPLATES, Template
from tallyhouse.llm.ragged import to_record_lists, run_bounds
from tallyhouse.llm.words import HashSet, Words

_ANCHORS_PER_TEMPLATE = 3
_MATCH = "struct<template:int, label:string, score:double, first_word:long, end_word:long, start:long, end:long>"


@dataclass(frozen=True)
class IndexedTemplate:
    """A tokenized template with its key phrase bounds and (hash, position) anchors, rarest first."""

    label: str
    words: list[str]
    key_phrases: list[tuple[int, int]]
    anchors: list[tuple[int, int]]


def index_templates(
    documents: DataFrame, text: str = "text", templates: Sequence[Template] = TEMPLATES
) -> list[IndexedTemplate]:
    """Compute the document frequency of each template word and index the templates by their rarest words."""
    template_words = Words.normalised(
        pa.array([template.wording for template in templates], pa.string())
    )
    vocabulary = np.unique(template_words.hashes)
    vocabulary_set = HashSet(vocabulary)

    def count_documents(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.normalised(texts)
        positions, word_ids = vocabulary_set.find(words.hashes)
        doc_word_ids = np.unique(word_ids * len(texts) + words.rows[positions]) // len(
            texts
        )
        # The extra ID, len(vocabulary), holds the total document count.
        return np.arange(len(vocabulary) + 1), np.append(
            np.bincount(doc_word_ids, minlength=len(vocabulary)), len(texts)
        )

    texts_df = documents.select(sanitize_text(text).alias("text"))
    doc_counts = dict(
        aggregate_counts(texts_df, count_documents, "word long").collect()
    )
    num_documents = doc_counts.get(len(vocabulary), 0)
    idf = {
        word_hash: math.log((num_documents + 1) / (doc_counts.get(word_id, 0) + 1))
        for word_id, word_hash in enumerate(vocabulary.tolist())
    }
    return [_index_template(template, idf) for template in templates]


def with_licenses(
    documents: DataFrame,
    index: Sequence[IndexedTemplate],
    text: str = "text",
    slop: int = 4,
    min_score: float = 0.7,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches ordered by position and then template.

    Each match has the ``template`` index, its ``label``, the span of its key phrases and a ``score``: the fraction
    of template words within ``slop`` words of their expected position. Matches below ``min_score`` are dropped.
    ASCII case, ASCII punctuation and whitespace are ignored. Null text has zero words. No shuffle is required.
    """
    anchors = HashSet(
        np.array(
            sorted(
                {word_hash for template in index for word_hash, _ in template.anchors}
            ),
            np.uint64,
        )
    )
    labels = pa.array([template.label for template in index], pa.string())

    def detect_licenses(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        words = Words.normalised(texts)
        postings = _build_postings(words, anchors)
        matches = sorted(
            (*match, template_id)
            for template_id, template in enumerate(index)
            for match in _matches(words, postings, template, slop)
            if match[2] >= min_score
        )
        starts, ends, scores, template_ids = np.array(matches).reshape(-1, 4).T
        starts = starts.astype(int)
        ends = ends.astype(int)
        template_ids = template_ids.astype(int)
        fields = {
            "template": template_ids,
            "label": labels.take(template_ids),
            "score": scores,
            **words.places(starts, ends),
        }
        return words.counts, to_record_lists(len(texts), words.rows[starts], **fields)

    return_type = f"n_words long, licenses array<{_MATCH}>"
    return with_struct_fields(
        documents,
        chunked_udf(documents.sparkSession, detect_licenses, return_type)(
            sanitize_text(text)
        ),
    )


def _index_template(template: Template, idf: Mapping[int, float]) -> IndexedTemplate:
    parts = Words.normalised(pa.array(re.split("[{}]", template.wording)))
    bounds = parts.bounds.tolist()
    hashes = parts.hashes.tolist()
    key_phrases = [
        (start, end)
        for start, end in zip(bounds[1::2], bounds[2::2], strict=False)
        if start < end
    ]
    if not key_phrases:
        raise ValueError(f"A wording for {template.label} has no key phrase in braces.")
    key_words = [
        (hashes[position], position)
        for start, end in key_phrases
        for position in range(start, end)
    ]
    anchors = sorted(key_words, key=lambda word: -idf[word[0]])[:_ANCHORS_PER_TEMPLATE]
    return IndexedTemplate(
        template.label,
        parts.spelled(np.arange(len(parts))).to_pylist(),
        key_phrases,
        anchors,
    )


def _build_postings(words: Words, anchors: HashSet) -> dict[int, np.ndarray]:
    """Map the hash of each anchor found in ``words`` to its sorted word positions."""
    positions, anchor_ids = anchors.find(words.hashes)
    order = np.argsort(anchor_ids, kind="stable")
    posting_lists = np.split(positions[order], run_bounds(anchor_ids[order])[1:-1])
    return {
        int(words.hashes[postings[0]]): postings
        for postings in posting_lists
        if len(postings)
    }


def _matches(
    words: Words,
    postings: Mapping[int, np.ndarray],
    template: IndexedTemplate,
    slop: int,
) -> set[tuple[int, int, float]]:
    """Return the start and end word indices and the score of each match of the template's key phrases."""
    if any(word_hash not in postings for word_hash, _ in template.anchors):
        return set()
    # Each key phrase can shift by ``slop`` words relative to the first, so any two can differ by twice that.
    max_shift = slop if len(template.key_phrases) > 1 else 0
    offsets, *other_anchor_offsets = (
        postings[word_hash] - position for word_hash, position in template.anchors
    )
    for other in other_anchor_offsets:
        offsets = offsets[
            other.searchsorted(offsets - 2 * max_shift)
            < other.searchsorted(offsets + 2 * max_shift, "right")
        ]

    matches = set()
    for offset, row in zip(
        offsets.tolist(), words.rows[offsets + template.anchors[0][1]], strict=True
    ):
        start = max(offset - max_shift - slop, words.bounds[row])
        end = min(
            offset + len(template.words) + max_shift + slop, words.bounds[row + 1]
        )
        context = words.spelled(np.arange(start, end)).to_pylist()
        for shift in range(-max_shift, max_shift + 1):
            if match := _verify_match(context, offset + shift - start, template, slop):
                matches.add((start + match[0], start + match[1], match[2]))
    return matches


def _verify_match(
    context: list[str], offset: int, template: IndexedTemplate, slop: int
) -> tuple[int, int, float] | None:
    """Match the template at ``offset``, requiring its first key phrase at exactly the expected position."""
    match_start = match_end = offset + template.key_phrases[0][0]
    if match_start < 0:
        return None
    for phrase_index, (start, end) in enumerate(template.key_phrases):
        phrase, tolerance = template.words[start:end], slop if phrase_index else 0
        positions = range(
            max(offset + start - tolerance, match_end), offset + start + tolerance + 1
        )
        phrase_start = next(
            (pos for pos in positions if context[pos : pos + len(phrase)] == phrase),
            None,
        )
        if phrase_start is None:
            return None
        match_end = phrase_start + len(phrase)
    expected = enumerate(template.words, offset)
    num_matched = sum(
        word in context[max(pos - slop, 0) : max(pos + slop + 1, 0)]
        for pos, word in expected
    )
    return match_start, match_end, num_matched / len(template.words)
