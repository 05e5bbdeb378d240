"""Test language identification on synthetic languages."""

import itertools
import random

import numpy as np
import pytest

from tallyhouse.llm.language import (
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from tallyhouse.llm.viterbi import decode_labels
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    prose,
)
from tests.support import collect_multiset, make_df


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (prose(rng, 200, language), language)
        for language in LANGUAGES
        for _ in range(10)
    ]
    rows += [(None, "no text"), ("123", "no letters"), ("unlabelled", None)]
    return fit_language_model(make_df(spark, rows, "text string, lang string"))


def test_viterbi_decoding_finds_optimal_path():
    rng, penalty = np.random.default_rng(2), 1.5
    sequence_ids = np.repeat(np.arange(200), rng.integers(1, 8, 200))
    scores = -rng.exponential(2, (3, len(sequence_ids))).round()
    scores[0, rng.random(len(sequence_ids)) < 0.1] = -np.inf
    labels = decode_labels(scores, sequence_ids, penalty)

    def score_path(steps, path):
        return scores[list(path), steps].sum() - penalty * sum(
            a != b for a, b in itertools.pairwise(path)
        )

    for sequence_id in range(200):
        steps = np.flatnonzero(sequence_ids == sequence_id)
        best_score = max(
            score_path(steps, path)
            for path in itertools.product(range(3), repeat=len(steps))
        )
        assert score_path(steps, labels[steps]) == best_score


def test_predicts_language_of_unseen_texts_regardless_of_label(spark, model):
    rng = random.Random(3)
    expected = [rng.choice(list(LANGUAGES)) for _ in range(100)]
    texts = [prose(rng, 4, language).upper() for language in expected]
    assert model.languages == tuple(LANGUAGES)
    assert [
        row.lang_pred
        for row in collect_sorted(
            with_language(make_documents_df(spark, texts, "ka"), model)
        )
    ] == expected


def test_creates_spans_for_passages_but_not_loanwords(spark, model):
    rng = random.Random(4)
    parts = [
        f"{prose(rng, 30)} shobergol {prose(rng, 30)}",
        prose(rng, 15, "or"),
        "поривы",
        prose(rng, 20),
    ]
    text = "😀 " + " – ".join(part.rstrip(".") for part in parts)
    [row] = with_language(make_documents_df(spark, [text]), model).collect()
    assert [span.lang for span in row.lang_spans] == ["ka", "or", "ру", "ka"]
    assert [text[span.start : span.end] for span in row.lang_spans] == [
        part.rstrip(".") for part in parts
    ]
    letter_counts = [sum(map(str.isalpha, part)) for part in parts]
    assert (row.lang_pred, row.lang_score) == (
        "ka",
        pytest.approx((letter_counts[0] + letter_counts[3]) / sum(letter_counts)),
    )


def test_prediction_does_not_truncate_long_text(spark, model):
    rng = random.Random(5)
    text = f"{prose(rng, 1000)} " * 150 + f"{prose(rng, 1000, 'or')} " * 200
    [row] = (
        with_language(make_documents_df(spark, [text]), model).drop("text").collect()
    )
    assert (row.lang_pred, [span.lang for span in row.lang_spans]) == (
        "or",
        ["ka", "or"],
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    for row in with_language(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, "\u0301"]), model
    ).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0 <= row.lang_score <= has_letter


def test_filter_drops_mixed_unknown_language_and_empty_texts(spark, model):
    rng = random.Random(6)
    texts = [
        prose(rng, 50),
        " ".join(prose(rng, 50, language) for language in LANGUAGES),
        "日本語",
        "",
        None,
    ]
    assert collect_multiset(
        filter_by_language_score(make_documents_df(spark, texts), model)
    ) == {(0, texts[0], None): 1}


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    unlabelled_df = make_documents_df(spark, ["some words", "123"])
    empty_model = fit_language_model(unlabelled_df)
    assert collect_multiset(
        with_language(unlabelled_df, empty_model), "lang_pred", "lang_score"
    ) == {("und", 0): 2}
    assert collect_multiset(
        filter_by_language_score(unlabelled_df, empty_model), "text"
    ) == {("some words",): 1}


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            make_documents_df(spark, "abc"), lang="text", max_languages=2
        )
