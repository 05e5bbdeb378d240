"""Tests for the generic operators against brute-force results, on random data with nulls, ties and a hot key."""

import itertools
import random
import string
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import ordered, peers, similarity
from tallyhouse.operators.graphs import connected_components, find_hierarchy_roots
from tallyhouse.operators.joins import semi_join, anti_join, lookup, union_by_name
from tallyhouse.operators.latest import get_last_non_null_values
from tallyhouse.operators.ordered import with_previous_row, with_running_sums
from tallyhouse.operators.sieve import sieved
from tests.support import collect_multiset, make_df


@pytest.fixture
def keyed_rows(spark, configure, monkeypatch):
    """Return sorted (key, unique position, value) rows and an unsorted DataFrame of them that spans many slices."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ordered, "SLICE_ROWS", 16)
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", "z", None]), pos, rng.randint(-5, 9))
        for pos in range(400)
    ]
    df = make_df(spark, rng.sample(rows, len(rows)), "key string, at int, value int")
    return sorted(rows, key=lambda row: (row[0] or "", row[1])), df


def test_running_sums_accumulate_across_slices(keyed_rows):
    rows, df = keyed_rows
    expected = [
        (
            key,
            pos,
            sum(v for k, p, v in rows if k == key and p >= pos),
            sum(v for k, _, v in rows if k == key),
        )
        for key, pos, _ in rows
    ]
    summed_df = with_running_sums(df, ["key"], [F.desc("at")], {"sum": F.col("value")})
    assert collect_multiset(
        summed_df, "key", "at", "sum_so_far", "sum_in_group"
    ) == Counter(expected)


def test_running_sums_number_rows_without_partition_keys(keyed_rows):
    numbered_df = with_running_sums(keyed_rows[1], [], ["at"], {"rows": F.lit(1)})
    assert collect_multiset(numbered_df, "at", "rows_so_far") == Counter(
        (pos, pos + 1) for pos in range(400)
    )


def test_previous_row_crosses_slices_but_not_keys(keyed_rows):
    rows, df = keyed_rows
    expected = {
        row[1]: prev[1] if prev[0] == row[0] else None
        for prev, row in itertools.pairwise(rows)
    }
    lagged_df = with_previous_row(df, ["key"], ["at"]).select("at", "previous.at")
    assert dict(lagged_df.collect()) == {rows[0][1]: None, **expected}


def test_joins_are_null_safe(spark):
    df = make_df(spark, [("a",), ("a",), ("",), (None,)], "key string")
    lookup_df = make_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert collect_multiset(lookup(df, lookup_df, ["key"])) == {
        ("a", 1): 2,
        ("", None): 1,
        (None, 2): 1,
    }
    assert collect_multiset(semi_join(df, lookup_df, ["key"])) == {
        ("a",): 2,
        (None,): 1,
    }
    assert collect_multiset(anti_join(df, lookup_df, ["key"])) == {("",): 1}


def test_union_matches_columns_by_name(spark):
    dfs = [
        make_df(spark, [(1, 2)], "a int, b int"),
        make_df(spark, [(3, 4)], "c int, a int"),
    ]
    assert collect_multiset(union_by_name(dfs)) == {(1, 2, None): 1, (4, None, 3): 1}


def test_last_non_null_values_may_come_from_different_rows(spark):
    rows = [
        (1, None, "undated", "undated"),
        (1, 1, "old", None),
        (1, 2, "new", None),
        (2, 1, None, None),
    ]
    latest_df = get_last_non_null_values(
        make_df(spark, rows, "key int, at int, x string, y string"), ["key"], ["at"]
    )
    assert collect_multiset(latest_df) == {(1, "new", "undated"): 1, (2, None, None): 1}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(f"chain {n:03}", f"chain {n + 1:03}") for n in range(120)] + [
        ("hub", f"spoke {n}") for n in range(50)
    ]
    edges += [tuple(map(str, rng.sample(range(150), 2))) for _ in range(80)]
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    actual = defaultdict(set)
    for node, component_id in connected_components(
        make_df(spark, edges, "a string, b string")
    ).collect():
        actual[component_id].add(node)
    assert {frozenset(nodes) for nodes in actual.values()} == set(components.values())
    assert all(component_id in nodes for component_id, nodes in actual.items())


def test_hierarchy_roots_handle_deep_chains_and_cycles(spark):
    rng = random.Random(5)
    parents = {f"deep {n}": f"deep {n + 1}" for n in range(40)} | {
        "self": "self",
        "a tail": "self",
    }
    parents |= {f"ring {n}": f"ring {(n + 1) % 11}" for n in range(11)}
    parents |= {str(n): str(rng.randrange(85)) for n in range(80)}

    def walk_to_root(node):
        path = [node]
        while path[-1] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        is_cycle = path[-1] in parents
        root = min(path[path.index(parents[path[-1]]) :]) if is_cycle else path[-1]
        return node, root, path.index(root), is_cycle

    edges_df = make_df(spark, parents.items(), "node string, parent string")
    assert collect_multiset(find_hierarchy_roots(edges_df)) == Counter(
        map(walk_to_root, parents)
    )


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.mark.parametrize(
    "crowd_texts", [32, 1], ids=["whole signatures", "split signatures"]
)
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(
    spark, monkeypatch, crowd_texts
):
    monkeypatch.setattr(similarity, "CROWD_TEXTS", crowd_texts)
    rng = random.Random(6)

    def add_typo(text):
        pos = rng.randint(0, len(text))
        return (
            text[:pos]
            + rng.choice(["", "a", "b", "é", "😀"])
            + text[pos + rng.randrange(2) :]
        )

    texts = {""}
    for length in (1, 3, 6, 9, 10, 11, 17, 24):
        word = "".join(rng.choices("abc é", k=length))
        texts |= {
            word,
            *(add_typo(word) for _ in range(5)),
            *(add_typo(add_typo(word)) for _ in range(12)),
        }
    candidates = [
        (a, b)
        for a, b in itertools.combinations(sorted(texts), 2)
        if abs(len(a) - len(b)) <= 2
    ]
    expected = [
        (a, b, edit_distance(a, b)) for a, b in candidates if edit_distance(a, b) <= 2
    ]
    matches_df = similarity.find_fuzzy_matches(
        make_df(spark, [(text,) for text in texts], "text string")
    )
    assert collect_multiset(matches_df) == Counter(expected)


def test_long_common_prefix_does_not_skew_blocking_keys(spark):
    rng = random.Random(8)
    names = {
        "REGIONAL MEDICAL SUPPLY " + "".join(rng.choices(string.ascii_uppercase, k=6))
        for _ in range(4000)
    }
    keys_df, _ = similarity.build_blocking_keys(
        make_df(spark, [(name,) for name in names], "text string")
    )
    assert (
        keys_df.groupBy("key").count().agg({"count": "max"}).first()[0]
        <= similarity.CROWD_TEXTS
    )


@pytest.mark.parametrize(
    ("threshold", "most_passing"), [("10m", 1200), ("4k", 6000), ("-1", 20_001)]
)
def test_key_prefilter_has_no_false_negatives_and_bounded_false_positives(
    spark, configure, threshold, most_passing
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = spark.range(-1, 20_000).selectExpr("nullif(id, -1) as id")
    keys_df = df.where("id is null or id % 20 = 0")
    retained_rows = collect_multiset(sieved(df, keys_df, 1001))
    assert collect_multiset(keys_df) <= retained_rows
    assert retained_rows.total() <= most_passing


def test_shared_members_are_counted_once_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_SETS", 4)
    rng = random.Random(7)
    sets = {
        f"set {n:02}": {*rng.sample(range(60), 5), *([-1, -2] if n % 5 else [])}
        for n in range(30)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if sets[a] & sets[b]
    ]
    memberships_df = make_df(
        spark,
        [(name, member) for name in sets for member in sets[name]],
        "set string, member int",
    )
    assert collect_multiset(similarity.count_shared_members(memberships_df)) == Counter(
        expected
    )


@pytest.mark.parametrize("inline_names", [1000, 1], ids=["short list", "long list"])
def test_peer_filter_is_case_insensitive_and_does_not_duplicate_rows(
    spark, monkeypatch, inline_names
):
    monkeypatch.setattr(peers, "INLINE_NAMES", inline_names)
    df = make_df(spark, [(" é ",), (" é ",), ("B Inc",), ("",), (None,)], "name string")
    peers_df = make_df(
        spark, [("É",), ("é ",), ("b",), (" ",), (None,)], "manufacturer_name string"
    )
    assert collect_multiset(peers.filter_peers(df, peers_df, "name")) == {(" é ",): 2}
    assert collect_multiset(
        peers.filter_peers(df, peers_df.where("manufacturer_name = ' '"), "name")
    ) == collect_multiset(df)
