"""Language identification with span-level labels for mixed-language text.

A word's script determines its candidate languages. Naive Bayes scores the candidates using character
unigrams, character trigrams and the whole word. Viterbi decoding then assigns a language to each
word, penalizing language switches so that an isolated loanword doesn't start a new span.

Texts are never truncated. Duplicate rows get identical results, empty input produces empty output,
and output columns overwrite input columns of the same name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    CHUNK_BYTES,
    chunked_udf,
    aggregate_counts,
    sanitize_text,
    with_struct_fields,
)
from tallyhouse.llm.characters import class_table, to_code_points
from tallyhouse.llm.ragged import parent_indices, to_record_lists, run_bounds
from tallyhouse.llm.viterbi import decode_labels

UNDETERMINED = "und"

# Unicode scripts. In scripts written without spaces, each letter is treated as a word.
_UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")
_SPACED_SCRIPTS = (
    "Latin Greek Cyrillic Armenian Georgian Hebrew Arabic Ethiopic Devanagari Bengali Gurmukhi Gujarati "
    "Tamil Telugu Kannada Malayalam Sinhala Tibetan Hangul"
).split()
_CLASSES = (
    r"\p{M}",
    *(rf"[\p{{{name}}}&&\p{{L}}]" for name in (*_UNSPACED_SCRIPTS, *_SPACED_SCRIPTS)),
    r"\p{L}",
)
_MARK = 1
_LAST_UNSPACED = 1 + len(_UNSPACED_SCRIPTS)

_FEATURE_BITS = 17
_FEATURES = 2**_FEATURE_BITS
# Counters per language: one per hashed feature, followed by one word count per character class.
_COUNTERS = _FEATURES + len(_CLASSES) + 1

# A language is a candidate for any script that accounts for at least this fraction of its words.
_MIN_SCRIPT_SHARE = 0.02
# Interpolation weight of the distribution pooled over all languages, used to smooth unseen features.
_SMOOTHING = 0.01
# A word's features overlap, so their evidence is discounted. Evidence per word is also capped, in nats.
_DISCOUNT, _MAX_WORD_EVIDENCE = 0.5, 8.0


@dataclass(frozen=True)
class LanguageModel:
    """Feature log probabilities (0.5 MB per language) and the scripts each language uses."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def collect_languages(documents: DataFrame, lang: str, max_languages: int) -> list[str]:
    """Return the sorted distinct non-null ``lang`` values. Raise above ``max_languages`` to bound model size."""
    rows = (
        documents.select(F.col(lang).cast("string"))
        .dropna()
        .distinct()
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"Column {lang} has more than {max_languages} languages.")
    return sorted(row[0] for row in rows)


def fit_language_model(
    labelled_documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_languages: int = 200,
) -> LanguageModel:
    """Fit the model from per-language feature counts. Rows with a null text or language are ignored."""
    languages = collect_languages(labelled_documents, lang, max_languages)
    language_id = (
        F.array_position(
            F.lit(languages).cast("array<string>"), F.col(lang).cast("string")
        )
        - 1
    )
    training_df = labelled_documents.where(F.col(lang).isNotNull()).select(
        sanitize_text(text).alias("text"), language_id.alias("language")
    )
    count_table = aggregate_counts(
        training_df, _count_features, "counter int"
    ).toArrow()

    counts = np.zeros((len(languages), _COUNTERS))
    counts.flat[count_table["counter"].to_numpy()] = count_table["count"].to_numpy()
    observed_ids = np.flatnonzero(counts.any(axis=1))
    feature_probs, script_probs = (
        block / block.sum(axis=1, keepdims=True)
        for block in np.hsplit(counts[observed_ids], [_FEATURES])
    )
    pooled_probs = feature_probs.sum(axis=0) / max(len(observed_ids), 1) + 1e-12
    return LanguageModel(
        tuple(languages[i] for i in observed_ids),
        np.log((1 - _SMOOTHING) * feature_probs + _SMOOTHING * pooled_probs).astype(
            np.float32
        ),
        script_probs >= _MIN_SCRIPT_SHARE,
    )


def with_language(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    switch_penalty: float = 10.0,
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans`` (``start``, ``end``, ``lang``), without a shuffle.

    The prediction is the language with the most letters, with ties broken by name. Its score, from 0 to 1,
    is the fraction of letters assigned to it times the posterior probability of that assignment.
    Letters in a script unknown to the model are labelled with their neighbours and lower the score.
    Null text and text with no letters get ``und``, score 0 and no spans, as does every text if the model
    is empty. ``switch_penalty`` is in nats.
    """
    return with_struct_fields(
        documents, _build_language_column(documents, model, text, switch_penalty)
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.6,
    switch_penalty: float = 10.0,
) -> DataFrame:
    """Return rows scoring above ``min_score`` unchanged, dropping heavily mixed texts and those with no letters.

    An empty model cannot score texts, so it only drops those with no letters.
    """
    if not model.languages:
        return documents.where(sanitize_text(text).rlike(r"\p{L}"))
    return documents.where(
        _build_language_column(documents, model, text, switch_penalty)["lang_score"]
        > min_score
    )


class _ScriptWords:
    """Words (same-script letter runs) and their hashed features for a batch of texts. Combining marks are skipped."""

    def __init__(self, texts: pa.Array):
        code_points, text_bounds = to_code_points(pc.utf8_lower(texts))
        classes = class_table(_CLASSES).take(code_points)
        positions = np.flatnonzero(classes > _MARK)
        letters = code_points[positions]
        scripts = classes[positions]
        letter_bounds = np.searchsorted(positions, text_bounds)

        is_word_start = np.ones(len(positions) + 1, bool)
        is_word_start[:-1] = (
            (classes[positions - 1] == 0)
            | (scripts != np.roll(scripts, 1))
            | (scripts <= _LAST_UNSPACED)
        )
        is_word_start[letter_bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        self.firsts = word_bounds[:-1]
        self.lengths = np.diff(word_bounds)
        self.scripts = scripts[self.firsts]
        self.rows = parent_indices(np.searchsorted(self.firsts, letter_bounds))
        self._places = positions
        self._text_bounds = text_bounds

        prev_letters = np.roll(letters, 1) * ~is_word_start[:-1]
        next_letters = np.roll(letters, -1) * ~is_word_start[1:]
        trigrams = (
            prev_letters * 0x85EBCA6B + letters * 0xC2B2AE35 + next_letters * 0x27D4EB2F
        )
        trigrams ^= trigrams >> 15
        self.letter_features = _hash_features(letters), _hash_features(trigrams)
        self.word_features = _hash_features(
            np.add.reduceat(trigrams, self.firsts, dtype=np.uint32) + 1
        )

    def extent(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the ``start`` and ``end`` character offsets of each word span within its text."""
        row_offsets = self._text_bounds[self.rows[first_words]]
        last_letters = self.firsts[last_words] + self.lengths[last_words] - 1
        return {
            "start": self._places[self.firsts[first_words]] - row_offsets,
            "end": self._places[last_letters] + 1 - row_offsets,
        }


def _hash_features(values: np.ndarray) -> np.ndarray:
    return ((values * 0x9E3779B1) >> (32 - _FEATURE_BITS)).astype(np.intp)


def _count_features(
    texts: pa.Array, languages: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    counter_ids, counts = [], []
    for language in pc.unique(languages):
        words = _ScriptWords(texts.filter(pc.equal(languages, language)))
        feature_arrays = (
            *words.letter_features,
            words.word_features,
            _FEATURES + words.scripts.astype(np.intp),
        )
        feature_counts = sum(
            np.bincount(features, minlength=_COUNTERS) for features in feature_arrays
        )
        nonzero_indices = np.flatnonzero(feature_counts)
        counter_ids.append(language.as_py() * _COUNTERS + nonzero_indices)
        counts.append(feature_counts[nonzero_indices])
    return np.concatenate(counter_ids), np.concatenate(counts)


def _build_language_column(
    documents: DataFrame, model: LanguageModel, text: str, switch_penalty: float
) -> Column:
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    identify_udf = chunked_udf(
        spark,
        lambda texts: _identify_languages(texts, broadcast_model.value, switch_penalty),
        "lang_pred string, lang_score double, lang_spans array<struct<start:long, end:long, lang:string>>",
        # Use smaller chunks to limit memory: the score matrix has one entry per word and language.
        chunk_bytes=CHUNK_BYTES // (2 + len(model.languages) // 16),
    )
    return identify_udf(sanitize_text(text))


def _score_words(words: _ScriptWords, model: LanguageModel) -> np.ndarray:
    """Return (language, word) scores in nats relative to the best language, with ``-inf`` for non-candidates."""
    scores = np.empty((len(model.languages), len(words.firsts)), np.float32)
    letters, trigrams = words.letter_features
    for language_scores, weights in zip(scores, model.log_probabilities, strict=True):
        language_scores[:] = (
            np.add.reduceat(weights[letters] + weights[trigrams], words.firsts)
            + weights[words.word_features]
        )
    is_candidate = model.uses_script | ~model.uses_script.any(axis=0)
    script_penalties = np.where(is_candidate, np.float32(0), -np.inf).take(
        words.scripts, axis=1
    )
    scores += script_penalties
    return (
        np.maximum(_DISCOUNT * (scores - scores.max(axis=0)), -_MAX_WORD_EVIDENCE)
        + script_penalties
    )


def _identify_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> tuple:
    num_texts, words = len(texts), _ScriptWords(texts)
    if not model.languages or not len(words.rows):
        return [UNDETERMINED] * num_texts, [0.0] * num_texts, [[]] * num_texts
    scores = _score_words(words, model)
    labels = decode_labels(scores, words.rows, switch_penalty)

    span_bounds = run_bounds(labels, words.rows)
    span_starts = span_bounds[:-1]
    span_rows = words.rows[span_starts]
    span_labels = labels[span_starts]
    known_script_lengths = words.lengths * model.uses_script.any(axis=0)[words.scripts]
    letter_counts = np.zeros((num_texts, len(model.languages)))
    np.add.at(
        letter_counts,
        (span_rows, span_labels),
        np.add.reduceat(known_script_lengths, span_starts),
    )
    predictions = letter_counts.argmax(axis=1)

    evidence = np.zeros_like(letter_counts)
    matches_prediction = span_labels == predictions[span_rows]
    np.add.at(
        evidence,
        span_rows[matches_prediction],
        np.add.reduceat(scores, span_starts, axis=1).T[matches_prediction],
    )
    confidence = np.exp(
        evidence[np.arange(num_texts), predictions]
        - np.logaddexp.reduce(evidence, axis=1)
    )
    total_letters = np.bincount(words.rows, words.lengths, num_texts)

    names = pa.array([*model.languages, UNDETERMINED])
    return (
        names.take(np.where(total_letters > 0, predictions, len(model.languages))),
        confidence * letter_counts.max(axis=1) / np.maximum(total_letters, 1),
        to_record_lists(
            num_texts,
            span_rows,
            **words.extent(span_starts, span_bounds[1:] - 1),
            lang=names.take(span_labels),
        ),
    )
