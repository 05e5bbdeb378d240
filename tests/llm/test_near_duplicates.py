"""Tests for near-duplicate clustering of synthetic texts against brute-force pairwise alignment."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import alignment, near_duplicates
from tallyhouse.llm.alignment import (
    compute_chaining_cost,
    find_matching_runs,
    is_within_edit_distance,
)
from tallyhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tallyhouse.llm.order_minhash import OrderMinHash
from tests.llm.corpus import make_documents_df, collect_sorted, tokenize_words, prose
from tests.support import collect_multiset, make_df

MINHASH = OrderMinHash()


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_value in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_value in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_value != right_value),
                    prev_costs[column + 1] + 1,
                    costs[column] + 1,
                )
            )
    return costs[-1]


def make_shingles(words):
    return [tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))]


def are_near(left, right):
    max_length = max(len(left), len(right))
    return (
        5 * (Counter(left) & Counter(right)).total() >= 4 * max_length
        and 5 * edit_distance(left, right) <= max_length
    )


def brute_force_clusters(texts):
    sequences, cluster_ids = [
        make_shingles(tokenize_words(text)) for text in texts
    ], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and are_near(sequences[a], sequences[b]):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = prose(
            rng, rng.randrange(2), "or"
        ).split()
    return " ".join(words)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(0, 8),
)
def test_banded_alignment_matches_full_edit_distance(left, right, max_distance):
    assert is_within_edit_distance(np.array(left), np.array(right), max_distance) == (
        edit_distance(left, right) <= max_distance
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(0, 3), max_size=20), st.lists(st.integers(0, 3), max_size=8)
)
def test_chaining_cost_of_overlapping_runs_equals_edit_distance(left, right):
    runs = find_matching_runs(np.array(left), np.array(right), np.arange(-20, 21))
    assert compute_chaining_cost(runs, len(left), len(right)) == edit_distance(
        left, right
    )


def test_edit_distance_threshold_is_exact_for_block_edits():
    rng = random.Random(7)
    for _ in range(150):
        original = rng.choices(range(200), k=70)
        edited = list(original)
        for _ in range(rng.randint(1, 4)):
            source = rng.randrange(70)
            target = rng.randrange(70)
            edited[target : target + rng.randrange(9)] = original[
                source : source + rng.randrange(9)
            ]
        distance = edit_distance(original, edited)
        assert is_within_edit_distance(np.array(original), np.array(edited), distance)
        assert not is_within_edit_distance(
            np.array(original), np.array(edited), distance - 1
        )


@pytest.mark.parametrize(("moved_words", "near"), [(45_000, True), (55_000, False)])
def test_long_texts_skip_banded_alignment(monkeypatch, moved_words, near):
    monkeypatch.delattr(alignment, "_band_is_passable")
    words = np.random.default_rng(8).integers(2**32, size=500_000, dtype=np.uint32)
    reordered = np.concatenate(
        (np.roll(words[:140_000], -moved_words), words[140_000:])
    )
    assert MINHASH.are_near(MINHASH.kmers(words), MINHASH.kmers(reordered)) == near


def test_verification_is_exact_on_repetitive_texts():
    rng = random.Random(1)
    for _ in range(300):
        original = rng.choices(range(1, 3), k=60)
        edited = [word for word in original if rng.random() < 0.95] + rng.choices(
            range(1, 3), k=3
        )
        kmers = (
            MINHASH.kmers(np.array(words, np.uint32)) for words in (original, edited)
        )
        assert MINHASH.are_near(*kmers) == are_near(
            make_shingles(original), make_shingles(edited)
        )


def test_sketches_are_sensitive_to_kmer_order_and_multiplicity():
    minhash = OrderMinHash(sketches=1000)
    words = np.random.default_rng(2).integers(2**32, size=2000, dtype=np.uint32)

    def estimate_similarity(other_words):
        return np.mean(
            minhash.sketch(minhash.kmers(words))
            == minhash.sketch(minhash.kmers(other_words))
        )

    assert estimate_similarity(words[:1800]) == pytest.approx(0.9**3, abs=0.05)
    # Three k-mers keep their relative order only if they lie in the same half.
    assert estimate_similarity(np.roll(words, 1000)) == pytest.approx(
        2 * 0.5**3, abs=0.05
    )
    assert estimate_similarity(np.tile(words, 2)) == pytest.approx(0.5**3, abs=0.05)


def test_clusters_match_brute_force(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    original = prose(rng, 80)
    boilerplate = prose(rng, 60)
    chain = [prose(rng, 70)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    # Cover variants near the threshold (without their original), a chain of edits, and texts that are mostly boilerplate.
    texts = [
        apply_random_edits(rng, original, rng.randint(2, 6)) for _ in range(120)
    ] + chain
    texts += [
        f" {boilerplate} ".join(prose(rng, rng.randrange(25)) for _ in range(2))
        for _ in range(60)
    ]
    texts += [
        f"{boilerplate} {original}",
        f"{original} {boilerplate}",
        *(prose(rng, size) for size in range(1, 30)),
    ]
    texts += [text.upper() for text in texts[-10:]] + [
        "la " * 50,
        "la " * 55,
        "la " * 90,
    ]
    rng.shuffle(texts)

    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), slice_kmers=1500
    )
    assert [
        row.class_id for row in collect_sorted(clusters_df)
    ] == brute_force_clusters(texts)


def test_large_clusters_and_boilerplate_need_few_comparisons(spark, monkeypatch):
    rng, probe_counts = random.Random(4), []
    original = prose(rng, 150)
    boilerplate = prose(rng, 60)
    texts = [apply_random_edits(rng, original, 2) for _ in range(1500)] + [
        f"{boilerplate} {prose(rng, 30)}" for _ in range(1500)
    ]
    original_verified_links = near_duplicates.verified_links

    def verified_links_spy(build_df, probe_df, *args):
        probe_counts.append(probe_df.count())
        return original_verified_links(build_df, probe_df, *args)

    monkeypatch.setattr(near_duplicates, "verified_links", verified_links_spy)
    cluster_ids = [
        row.class_id
        for row in collect_sorted(
            cluster_near_duplicates(make_documents_df(spark, texts))
        )
    ]
    assert cluster_ids == [0] * 1500 + list(range(1500, 3000))
    assert sum(probe_counts) < 4 * len(texts)


def test_heavily_duplicated_row_clusters_like_a_single_row(spark):
    original = prose(random.Random(6), 100)
    df = make_df(
        spark,
        [(1, original)] * 3000 + [(2, f"{original} more")],
        "doc_id long, text string",
    )
    assert collect_multiset(cluster_near_duplicates(df)) == {(1, 1): 3000, (2, 1): 1}


def test_deduplication_handles_edge_cases_and_keeps_one_row_per_cluster(spark):
    long_text = prose(random.Random(5), 200_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "?!"),
        (6, "Él, word"),
        (7, "él WORD"),
        (None, "él word"),
    ]
    rows += [
        (None, "lone"),
        (8, "twice"),
        (8, "twice"),
        (9, f"{long_text} more"),
        (10, f"less {long_text}"),
    ]
    df = make_df(
        spark,
        [(*row, "mine") for row in rows],
        "doc_id long, text string, class_id string",
    )

    expected_clusters = [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
        (6, 6),
        (7, 6),
        (None, 6),
        (None, None),
        (8, 8),
        (8, 8),
    ]
    assert collect_multiset(cluster_near_duplicates(df)) == Counter(
        [*expected_clusters, (9, 9), (10, 9)]
    )
    expected_deduplicated = Counter(
        (doc_id, "mine") for doc_id in (1, 2, 3, 5, 6, None, None, 8, 9)
    )
    assert (
        collect_multiset(drop_near_duplicates(df), "doc_id", "class_id")
        == expected_deduplicated
    )
