"""Tests for quality filtering on synthetic prose and deliberately corrupted versions of it."""

import random

import numpy as np
import pytest

from tallyhouse.llm.quality import (
    fit_reference_profiles,
    jensen_shannon_distance,
    with_quality,
)
from tests.llm.corpus import LANGUAGES, make_documents_df, collect_sorted, prose
from tests.support import collect_multiset, make_df

TEXT_CORRUPTIONS = {
    "odd_characters": lambda text: text.replace(" ", "$$$ "),
    "odd_words": lambda text: " ".join(word for word in text.split() if len(word) > 4),
    "repetitive": lambda text: " ".join(text.split()[:20] * 5),
    "too_short": lambda text: " ".join(text.split()[:49]),
}


@pytest.fixture(scope="module")
def references(spark):
    """Fit reference profiles on a corpus in which 20% of the documents are corrupted."""
    rng = random.Random(1)
    transforms = [*TEXT_CORRUPTIONS.values(), *[str] * 16] * 3
    rows = [
        (transform(prose(rng, 300, language)), language)
        for language in LANGUAGES
        for transform in transforms
    ]
    return fit_reference_profiles(
        make_df(
            spark, [*rows, (" ", "blank"), ("word", None)], "text string, lang string"
        )
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[7, 0], [0, 3], [5, 5]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_reference_profiles_capture_common_words_and_ignore_corrupted_text(references):
    assert list(references) == list(LANGUAGES)
    for language, (common_words, _) in LANGUAGES.items():
        assert set(references[language].common_words[:4]) == set(common_words)
        assert sorted(references[language].class_shares)[-4] < 0.001


def test_keeps_unseen_prose_of_varying_length_and_rejects_corrupted_text(
    spark, references
):
    rng = random.Random(2)
    texts = [prose(rng, size) for size in [50, 60, 100, 1000] * 25]
    texts += [corrupt(prose(rng, 600)) for corrupt in TEXT_CORRUPTIONS.values()]
    rows = collect_sorted(
        with_quality(make_documents_df(spark, texts, "ka"), references)
    )
    assert [(row.fault, row.kept) for row in rows] == [(None, True)] * 100 + [
        (reason, False) for reason in TEXT_CORRUPTIONS
    ]


def test_uses_declared_language_profile_or_falls_back_to_nearest(spark, references):
    text = prose(random.Random(3), 400, "or")
    df = make_df(
        spark,
        [(text, lang) for lang in ("ka", "unheard", None)],
        "text string, lang string",
    )
    assert set(
        collect_multiset(with_quality(df, references), "lang", "reference_lang", "kept")
    ) == {
        ("ka", "ka", False),
        ("unheard", "or", True),
        (None, "or", True),
    }
    assert collect_multiset(
        with_quality(df, {}), "reference_lang", "word_distance", "kept"
    ) == {(None, None, True): 3}


def test_metrics_match_hand_computed_values(spark, references):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "é\u00a0😀 <a>\x0b#": (3, 7, 3, 0, 0),
        "a b c\nd\na b c\na b c \nd": (11, 11, 0, 2, 11),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        " ".join(map(str, [*range(100_000, 400_000), *range(100_000, 100_003)])): (
            300_003,
            1_800_018,
            0,
            0,
            6,
        ),
    }
    metrics_df = with_quality(make_documents_df(spark, cases), references).drop(
        "text", "lang"
    )
    assert [row[1:6] for row in collect_sorted(metrics_df)] == list(cases.values())
