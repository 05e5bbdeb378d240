"""Test decontamination of synthetic texts against a brute-force search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import (
    decontaminate,
    index_benchmark,
    with_contamination,
)
from tallyhouse.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    tokenize_words,
    prose,
)
from tests.support import collect_multiset, get_executed_plan, make_df


def build_benchmark_index(spark, items, **options):
    return index_benchmark(
        make_df(spark, items, "item_id long, text string"), **options
    )


def brute_force_contamination(text, items):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(10, len(item_words))
        windows = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(words) - size + 1):
            if words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    ("limit", "in_parts"),
    [(2**27, False), (6000, True)],
    ids=["one broadcast", "several"],
)
def test_contamination_matches_brute_force_search(spark, limit, in_parts):
    rng = random.Random(1)
    items = [
        (item_id, prose(rng, size, "or"))
        for item_id, size in enumerate([40, 30, 25, 11, 10, 9, 3, 1] * 2)
    ]
    items += [
        (100, items[0][1]),
        (2, "Same, SAME"),
        (None, "no id here"),
        (20, None),
        (21, "…"),
        (22, "?"),
        items[1],
    ]

    def sample_excerpt():
        words = (rng.choice(items)[1] or "").split()
        return (
            rng.choice([" ", ",\n"])
            .join(words[rng.randrange(3) : rng.randint(8, 40)])
            .replace("e", "E")
        )

    texts = [
        " ".join(rng.choice([sample_excerpt(), prose(rng, 5)]) for _ in range(4))
        for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0], "no id", "here"]
    index = build_benchmark_index(spark, items, max_broadcast_bytes=limit)
    assert (index.parts > 1) == in_parts
    rows = collect_sorted(with_contamination(make_documents_df(spark, texts), index))
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == [
        brute_force_contamination(text, items) for text in texts
    ]
    for row in rows:
        hit_words = [
            word
            for span in row.hit_spans
            for word in tokenize_words(row.text[span.start : span.end])
        ]
        assert len(hit_words) == row.n_hit
    clean_rows = {(row.doc_id, row.text, None) for row in rows if not row.n_hit}
    assert (
        set(collect_multiset(decontaminate(make_documents_df(spark, texts), index)))
        == clean_rows
    )


def test_span_removal_preserves_surrounding_text(spark):
    index = build_benchmark_index(spark, [(1, "two plus two"), (2, "two is four")])
    texts = ["Olé! Two plus TWO is four, 😀 two-plus-two.", "two plus three", None]
    cleaned_df = decontaminate(make_documents_df(spark, texts), index, remove="spans")
    assert [row.text for row in collect_sorted(cleaned_df)] == [
        "Olé! \n, 😀 \n.",
        "two plus three",
        None,
    ]


def test_finds_match_at_end_of_long_text_without_shuffle(spark):
    index = build_benchmark_index(spark, [(1, "the end")])
    result_df = with_contamination(
        make_documents_df(spark, ["filler " * 400_000 + "the end"]), index
    )
    assert collect_multiset(result_df, "n_words", "n_hit") == {(400_002, 2): 1}
    assert "Exchange" not in get_executed_plan(result_df.select("n_hit"))


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_multiset(
        with_contamination(
            make_documents_df(spark, ["a b"]), build_benchmark_index(spark, [])
        ),
        "n_words",
        "n_hit",
    ) == {(2, 0): 1}


def test_hash_collision_is_not_a_match():
    words = Words.normalised(pa.array(["innocent"]))
    colliding_entry = {
        "window": ["guilty"],
        "size": [1],
        "hash": words.hashes.view(np.int64),
        "item_id": ["1"],
    }
    match_starts, _ = decontamination._WindowIndex(
        pa.table(colliding_entry)
    ).occurrences(words)
    assert not len(match_starts)
