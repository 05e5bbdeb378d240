"""Tests for URL filtering on synthetic URLs against brute-force rule matching."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import urls
from tallyhouse.llm.urls import with_verdicts
from tests.llm.corpus import collect_sorted
from tests.support import collect_multiset, get_executed_plan, make_df


def apply_url_rules(spark, page_urls, rules, **options):
    pages_df = make_df(spark, enumerate(page_urls), "page_id long, url string")
    return with_verdicts(
        pages_df,
        make_df(spark, rules, "host string, path string, verdict string"),
        **options,
    )


def brute_force_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    host = host.lower()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "block", len(rule[0])),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, "allow")
    )


@pytest.mark.parametrize(
    "colliding",
    [False, True],
    ids=["broadcast rules", "shuffled rules, colliding prefixes"],
)
def test_verdicts_match_brute_force(spark, configure, monkeypatch, colliding):
    if colliding:
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(urls, "_prefix", lambda digest: F.substring(digest, 1, 1))
    rng = random.Random(1)

    def make_host():
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))

    def make_path():
        return "/" + "".join(rng.choices("1é/", k=rng.randrange(4)))

    rules = [
        (
            make_host(),
            rng.choice([make_path(), make_path(), ""]),
            rng.choice(urls.VERDICTS),
        )
        for _ in range(150)
    ]
    suffixes = rng.choices(["", "?/", "#"], k=900)
    page_urls = [
        f"x://{make_host().title()}{rng.choice([make_path(), ''])}{suffix}"
        for suffix in suffixes
    ]
    verdicts_df = apply_url_rules(spark, page_urls, rules + rules[:9])
    assert [row[2:] for row in collect_sorted(verdicts_df)] == [
        brute_force_verdict(url, rules) for url in page_urls
    ]
    assert not re.search("Python|NestedLoop|Cartesian", get_executed_plan(verdicts_df))


def test_skewed_url_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.sql.shuffle.partitions": "32"})
    pages_df = spark.range(90_000).selectExpr(
        "id", "'http://example.org/' || if(id % 3 = 0, 'hot', string(id)) as url"
    )
    rules = [("org", "/", "allow"), ("example.org", "/hot", "block")]
    verdicts_df = with_verdicts(
        pages_df, make_df(spark, rules, "host string, path string, verdict string")
    )
    assert collect_multiset(verdicts_df, "rule") == {
        ("org/",): 60_000,
        ("example.org/hot",): 30_000,
    }
    assert (
        max(
            collect_multiset(
                verdicts_df.select(F.spark_partition_id(), "rule")
            ).values()
        )
        < 9000
    )


def test_handles_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "block"),
        "example.org/": ("", "", None, "block"),
        "://example.org": ("example.org", "", None, "block"),
        "a://ÉX.Example.org/A?b://c": ("Éx.example.org", "/A", "example.org/", "allow"),
        "http://notexample.org/": ("notexample.org", "/", None, "block"),
        "http://ann@example.org.:80/": ("example.org", "/", "example.org/", "allow"),
        "http://example.org@evil.test/": ("evil.test", "/", None, "block"),
        "http://example.org/"
        + "\n/"
        * 50_000: ("example.org", "/" + "\n/" * 50_000, "example.org/", "allow"),
    }
    verdicts_df = apply_url_rules(
        spark, cases, [("EXAMPLE.org", "/", "allow")], default="block"
    )
    assert [row[2:] for row in collect_sorted(verdicts_df)] == list(cases.values())


def test_uses_default_verdict_without_rules(spark):
    assert apply_url_rules(spark, ["http://a:1/b"], [], bare_hosts=False).first()[
        2:
    ] == ("a:1", "/b", None, "allow")


@pytest.mark.parametrize(
    "rule",
    [(None, "/", "block"), ("a", "b", "block"), ("a", "/", "deny"), ("a", "/", None)],
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="1 rules lack"):
        apply_url_rules(spark, [], [rule])
