"""Tests for license detection on synthetic texts that quote common notices."""

import random

import pytest

from tallyhouse.llm.license_notices import TEMPLATES, Template
from tallyhouse.llm.licenses import index_templates, with_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, collect_sorted


def detect_licenses(spark, texts, corpus=None, templates=TEMPLATES):
    index = index_templates(
        make_documents_df(spark, texts if corpus is None else corpus),
        templates=templates,
    )
    return [
        row.licenses
        for row in collect_sorted(
            with_licenses(make_documents_df(spark, texts), index).drop("text")
        )
    ]


def test_every_template_matches_its_own_text(spark):
    for template_id, matches in enumerate(
        detect_licenses(spark, [template.wording for template in TEMPLATES])
    ):
        assert [match.score for match in matches if match.template == template_id] == [
            1
        ]


def test_allows_wording_variations_but_requires_exact_key_phrases(spark):
    gpl_notice = "the terms of the GNU General Public License as published by the Free Software Foundation; either version"
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl-3"
        ],
        f"under {gpl_notice} 2": ["gpl-2"],
        f"subject to {gpl_notice.replace('either', 'Inc., in')} 3": ["gpl-3"],
        f"under {gpl_notice.replace('General', 'Lesser General')} 3": ["lgpl-3"],
        f"under {gpl_notice} 9": [],
        "GNU General Public License one two three four five six seven eight version 3": [],
        "Mozilla Public License, v. 2.0": ["mpl-2"],
        "CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
        "the mit license is not what it is under": [],
        "ends with under the": [],
        "MIT License starts the next text": [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    assert [
        [match.label for match in matches] for matches in detect_licenses(spark, cases)
    ] == list(cases.values())


def test_reports_all_match_offsets_in_long_text(spark):
    text = (
        "é😀 Under the MIT\nlicense, " + "filler " * 300_000 + "under the mit license"
    )
    [matches] = detect_licenses(spark, [text])
    assert [match.first_word for match in matches] == [1, 300_005]
    assert [text[match.start : match.end] for match in matches] == [
        "Under the MIT\nlicense",
        "under the mit license",
    ]


def test_index_anchors_on_rarest_words_without_affecting_matches(spark):
    rng = random.Random(1)
    templates = [Template("own", "{a b c} x y {d e f} z {g}")]

    def make_variant():
        return " ".join(
            f"{phrase} {'x y z '[: 2 * rng.randrange(4)] * rng.randrange(4)}"
            for phrase in phrases
        )

    phrases = ("a b c", "d e f", "g")
    texts = [f"{make_variant()} {make_variant()}" for _ in range(200)]
    corpora = {"a b c g": {5, 6, 7}, "d e f g": {0, 1, 2}, "a b c d": {6, 7, 9}}
    for corpus, rare_positions in corpora.items():
        [indexed_template] = index_templates(
            make_documents_df(spark, [corpus]), templates=templates
        )
        assert {position for _, position in indexed_template.anchors} == rare_positions
    baseline, *other_results = (
        detect_licenses(spark, texts, [corpus], templates) for corpus in corpora
    )
    assert all(result == baseline for result in other_results)
    assert {len(matches) for matches in baseline} == {0, 1, 2}


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        index_templates(
            make_documents_df(spark, []), templates=[Template("vague", "some {} words")]
        )
