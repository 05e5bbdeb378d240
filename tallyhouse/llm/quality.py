"""Document quality filtering based on distance from a per-language reference profile.

Each document is summarized by two histograms: character classes, and word frequencies over the language's most
common words plus an "other" bin. Each is compared with the reference using Jensen-Shannon distance. The first
detects symbol-heavy and all-caps text; the second detects keyword lists, which lack the common words.

Texts are never truncated. Duplicate rows get identical results, empty input produces empty output,
and output columns overwrite input columns of the same name.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    chunked_udf,
    aggregate_counts,
    sanitize_text,
    with_struct_fields,
)
from tallyhouse.llm.characters import class_table, to_code_points
from tallyhouse.llm.language import collect_languages
from tallyhouse.llm.ragged import interval_mask, parent_indices
from tallyhouse.llm.words import (
    NON_WHITESPACE,
    HashSet,
    Words,
    salted_hash,
    window_hashes,
)
from tallyhouse.workspace import materialize

_WHITESPACE = " \t\n\v\f\r"
# Character classes, numbered from 1; class 0 is everything else.
_CLASSES = (
    f"[{_WHITESPACE}]",
    r"[#*$%&|<>]",
    r"\p{Lu}",
    r"[\p{L}\p{M}]",
    r"\p{N}",
    r"[.,;:]",
    r"[!?]",
    r"\p{P}",
)
_BLANK_CLASS = 1
_SYMBOL_CLASS = 2
_CLASS_COUNT = len(_CLASSES) + 1
# Shares are quantized to this many steps so the median can be computed from counts summed across tasks.
_SHARE_STEPS = 1000
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    The two maximum distances apply to long texts. Histograms of small samples are noisy, so the squared
    threshold is raised by ``noise_allowance`` times the divergence expected from sampling alone.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.15
    max_word_distance: float = 0.25
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class ReferenceProfile:
    """A language's character class and common word distributions. The last word bin covers all other words."""

    class_shares: np.ndarray
    common_words: tuple[str, ...]
    word_shares: np.ndarray


DEFAULT_RULES = QualityRules()


def fit_reference_profiles(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    top_k_words: int = 16,
    max_languages: int = 200,
) -> dict[str, ReferenceProfile]:
    """Fit a reference profile per language, ignoring documents with no words or a null language.

    Each character class uses its median share across documents, which is robust to low-quality outliers.
    """
    collect_languages(documents, lang_col, max_languages)
    labelled = documents.select(
        sanitize_text(text_col).alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
    ).dropna()
    key_schema = "lang string, word string, class int, share int"
    counts_df = materialize(
        aggregate_counts(labelled, _count_profile_features, key_schema), "make-up"
    )
    words_df = counts_df.where("word is not null")
    classes_df = counts_df.where("word is null")

    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words_df = words_df.withColumn("rank", rank).where(F.col("rank") <= top_k_words)
    medians_df = classes_df.groupBy("lang", "class").agg(
        F.percentile("share", 0.5, F.col("count")).alias("median")
    )

    def collect_list_by_lang(df: DataFrame, output_col: str, *fields: str) -> DataFrame:
        return df.groupBy("lang").agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias(output_col)
        )

    summaries = (
        words_df.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .join(
            collect_list_by_lang(top_words_df, "common", "rank", "word", "count"),
            "lang",
        )
        .join(collect_list_by_lang(medians_df, "medians", "class", "median"), "lang")
    )
    profiles = {}
    for language, total, top_words, shares in sorted(summaries.collect()):
        word_counts = [word["count"] for word in top_words]
        # Smooth by half a quantization step so the shares cannot all be zero.
        class_shares = np.array([share.median + 0.5 for share in shares])
        word_shares = np.array([*word_counts, total - sum(word_counts)]) / total
        profiles[language] = ReferenceProfile(
            class_shares / class_shares.sum(),
            tuple(w.word for w in top_words),
            word_shares,
        )
    return profiles


def with_quality(
    documents: DataFrame,
    profiles: Mapping[str, ReferenceProfile],
    text_col: str = "text",
    lang_col: str = "lang",
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Add quality metrics, ``fault`` (the first failed check, or null) and ``kept``, without a shuffle.

    Words are split on ASCII whitespace; a null text has none. The metrics are:

    - ``n_words`` and ``word_chars``: the number of words and of characters in them.
    - ``n_symbols``: occurrences of ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    - ``character_distance`` and ``word_distance``: distances in [0, 1] to the profile of ``reference_lang``.

    ``reference_lang`` is the document's language. If that is null or has no profile, it falls back to the
    language with the smallest word distance. Distances are null for texts below the minimum length, and for
    all texts if ``profiles`` is empty.

    The checks, in order, are ``too_short``, ``repetitive``, ``odd_characters`` and ``odd_words``.
    """
    result_schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "reference_lang string, character_distance double, word_distance double, fault string"
    )
    quality_udf = chunked_udf(
        documents.sparkSession,
        lambda *columns: _assess_quality(*columns, profiles, rules),
        result_schema,
    )
    assessed = with_struct_fields(
        documents, quality_udf(sanitize_text(text_col), F.col(lang_col).cast("string"))
    )
    return assessed.withColumn("kept", F.col("fault").isNull())


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, in [0, 1], between each row of counts and a reference distribution."""
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def entropy(values: np.ndarray) -> np.ndarray:
        return -(values * np.log2(np.where(values > 0, values, 1))).sum(axis=-1)

    divergence = (
        entropy((shares + reference) / 2) - (entropy(shares) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _build_histograms(
    row_count: int, rows: np.ndarray, bins: np.ndarray, bin_count: int
) -> np.ndarray:
    return np.bincount(
        rows * bin_count + bins, minlength=row_count * bin_count
    ).reshape(row_count, bin_count)


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    code_points, bounds = to_code_points(texts)
    return _build_histograms(
        len(texts),
        parent_indices(bounds),
        class_table(_CLASSES).take(code_points),
        _CLASS_COUNT,
    )


def _count_profile_features(texts: pa.Array, languages: pa.Array) -> list[pa.Array]:
    """Return partial counts per language: word frequencies, and documents by character class and share."""
    tables = []
    for language in pc.unique(languages):
        language_texts = texts.filter(pc.equal(languages, language))
        words = Words(language_texts, NON_WHITESPACE)
        distinct_words, counts = (
            words.spelled(np.arange(len(words))).value_counts().flatten()
        )
        class_counts = _count_char_classes(language_texts)[words.counts > 0]
        shares = (
            _SHARE_STEPS * class_counts // class_counts.sum(axis=1, keepdims=True)
        ).ravel()
        share_columns = {
            "class": np.arange(len(shares)) % _CLASS_COUNT,
            "share": shares,
            "count": np.ones_like(shares),
        }
        for columns in ({"word": distinct_words, "count": counts}, share_columns):
            tables.append(
                pa.table(
                    {"lang": pa.repeat(language, len(columns["count"])), **columns}
                )
            )
    combined = pa.concat_tables(tables, promote_options="default")
    return [
        combined[name].combine_chunks()
        for name in ("lang", "word", "class", "share", "count")
    ]


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_hashes = window_hashes(words.hashes, _REPEAT_NGRAM_SIZE)
    starts = np.flatnonzero(
        words.rows[: len(ngram_hashes)] == words.rows[_REPEAT_NGRAM_SIZE - 1 :]
    )
    ngram_ids = (
        pa.array(salted_hash(ngram_hashes[starts], words.rows[starts]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return words.count_per_text(
        interval_mask(len(words), repeat_starts, repeat_starts + _REPEAT_NGRAM_SIZE)
    )


def _compute_word_distances(words: Words, profile: ReferenceProfile) -> np.ndarray:
    common_words = Words(pa.array(profile.common_words, pa.string()), NON_WHITESPACE)
    positions, bins = HashSet(common_words.hashes).find(words.hashes)
    counts = _build_histograms(
        len(words.counts), words.rows[positions], bins, len(profile.word_shares)
    )
    counts[:, -1] = words.counts - counts.sum(axis=1)
    return jensen_shannon_distance(counts, profile.word_shares)


def _assess_quality(
    texts: pa.Array,
    languages: pa.Array,
    profiles: Mapping[str, ReferenceProfile],
    rules: QualityRules,
) -> tuple:
    words = Words(texts, NON_WHITESPACE)
    class_counts = _count_char_classes(texts)
    repeat_counts = _count_repeated_words(words)
    char_counts = class_counts.sum(axis=1)
    declared_langs = np.array(languages.to_pylist(), object)
    long_enough = words.counts >= max(rules.min_words, 1)
    missing_profile = np.array(
        [language not in profiles for language in declared_langs], bool
    )

    def exceeds_limit(
        distances: np.ndarray,
        limit: float,
        bins: np.ndarray | int,
        sample_sizes: np.ndarray,
    ) -> np.ndarray:
        sampling_divergence = (bins - 1) / (
            8 * math.log(2) * np.maximum(sample_sizes, 1)
        )
        return distances**2 > limit**2 + rules.noise_allowance * sampling_divergence

    reference_langs = np.full(len(texts), None)
    word_bins = np.ones(len(texts))
    char_distances, word_distances = np.full((2, len(texts)), np.nan)
    for language, profile in profiles.items():
        eligible = long_enough & (missing_profile | (declared_langs == language))
        if eligible.any():
            distances = _compute_word_distances(words, profile)
            closer = eligible & (
                np.isnan(word_distances) | (distances < word_distances)
            )
            reference_langs[closer], word_bins[closer], word_distances[closer] = (
                language,
                len(profile.word_shares),
                distances[closer],
            )
            char_distances[closer] = jensen_shannon_distance(
                class_counts[closer], profile.class_shares
            )

    faults = {
        "too_short": ~long_enough,
        "repetitive": 100 * repeat_counts > rules.max_repeated_percent * words.counts,
        "odd_characters": exceeds_limit(
            char_distances, rules.max_character_distance, _CLASS_COUNT, char_counts
        ),
        "odd_words": exceeds_limit(
            word_distances, rules.max_word_distance, word_bins, words.counts
        ),
    }
    return (
        words.counts,
        char_counts - class_counts[:, _BLANK_CLASS],
        class_counts[:, _SYMBOL_CLASS],
        [_count_duplicate_lines(text) for text in texts.to_pylist()],
        repeat_counts,
        reference_langs,
        pa.array(char_distances, from_pandas=True),
        pa.array(word_distances, from_pandas=True),
        np.select(list(faults.values()), list(faults), None),
    )
