"""URL filtering against an allow/block rule table of any size, using only built-in Spark functions.

A rule has a host and a path. It matches URLs on that host or its subdomains whose path starts with the
rule's path. Each distinct URL is expanded into lookup expressions (a host suffix plus a path prefix) that
could equal a rule. These are joined to the rules on the first four bytes of their SHA-256, and candidate matches
are verified against the full digest. Rule or verdict tables too large to broadcast use a shuffle join, with
hot sites and URLs salted to avoid skew.

URLs are never truncated. Duplicate rows get identical results, empty input produces empty output,
and output columns overwrite input columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.characters import ascii_lower
from tallyhouse.operators.joins import estimate_size_bytes
from tallyhouse.operators.salting import skew_aware_join
from tallyhouse.workspace import materialize_and_measure

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_USERINFO_AND_PORT_PATTERN = r"(?s)^.*@|\.?(:[0-9]*)?\z"


def with_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = ALLOW,
    bare_hosts: bool = True,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. The longest matching rule wins; ties go to block
    rules, then to the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.
    A null rule path matches every path. A rule with a missing host or an unknown verdict raises ``ValueError``.

    The host follows the first ``://`` and is ASCII-lowercased; ``bare_hosts`` strips its userinfo, port and
    trailing dot. The path ends before ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    url_text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    host = ascii_lower(F.regexp_extract(url_text, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url_text, _HOST_AND_PATH_PATTERN, 2)
    host = (
        F.regexp_replace(host, _USERINFO_AND_PORT_PATTERN, "") if bare_hosts else host
    )
    parsed_pages = pages.withColumns({"host": host, "path": path}).drop(
        "rule", "verdict"
    )

    hashed_rules, rule_bytes, label_counts, path_lengths = _materialize_hashed_rules(
        rules
    )
    distinct_urls = parsed_pages.select("host", "path").distinct()
    expanded = distinct_urls.withColumn(
        "expression", F.explode(_build_lookup_expressions(label_counts, path_lengths))
    )
    probes = expanded.select(
        "host", "path", F.sha2("expression", 256).alias("own_digest")
    )
    probes = probes.withColumn("prefix", _prefix("own_digest"))
    candidates = skew_aware_join(probes, hashed_rules, ["prefix"], "inner", rule_bytes)
    # Digests have a fixed length, so startswith tests equality without Spark adding them to the short join key.
    matches = candidates.where(F.startswith("own_digest", "digest"))
    best_matches = matches.groupBy("host", "path").agg(
        F.max("precedence").alias("winner")
    )

    verdicts = best_matches.select("host", "path", "winner.rule", "winner.verdict")
    verdicts, metrics = materialize_and_measure(
        verdicts, "url-verdicts", size=estimate_size_bytes(verdicts)
    )
    joined = skew_aware_join(
        parsed_pages, verdicts, ["host", "path"], table_bytes=metrics["size"]
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _prefix(digest_col: str) -> Column:
    return F.conv(F.substring(digest_col, 1, 8), 16, 10).cast("long")


def _materialize_hashed_rules(
    rules: DataFrame,
) -> tuple[DataFrame, int, list[int], list[int]]:
    """Hash, materialize and validate the rules.

    Returns the rule table, its estimated size in bytes, and the distinct host label counts and path lengths.
    """
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict = F.col("verdict")
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule).alias("length"),
        verdict,
        F.length(host).alias("host"),
        rule.alias("rule"),
    )
    hashed = rules.select(
        F.sha2(rule, 256).alias("digest"),
        precedence.alias("precedence"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        (host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)") & verdict.isin(*VERDICTS))
        .eqNullSafe(True)
        .alias("sound"),
    ).withColumn("prefix", _prefix("digest"))
    materialized, metrics = materialize_and_measure(
        hashed,
        "url-rules",
        size=estimate_size_bytes(hashed),
        unsound=F.count_if(~F.col("sound")),
        labels=F.collect_set("labels"),
        lengths=F.collect_set("path_length"),
    )
    if metrics["unsound"]:
        raise ValueError(
            f"{metrics['unsound']} rules lack a host, a path from / or one of the verdicts {VERDICTS}."
        )
    rule_lookup = materialized.select("prefix", "digest", "precedence")
    return (
        rule_lookup,
        metrics["size"],
        sorted(metrics["labels"]),
        sorted(metrics["lengths"]),
    )


def _build_lookup_expressions(
    label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Combine each ``host`` suffix with each ``path`` prefix, limited to the lengths that occur in the rules."""
    host, path = F.col("host"), F.col("path")
    counts = F.lit(label_counts).cast("array<int>")
    suffixes = F.transform(
        counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )

    def append_path_prefixes(suffix: Column) -> Column:
        return F.transform(
            lengths, lambda length: F.concat(suffix, F.left(path, length))
        )

    return F.flatten(F.transform(F.array_distinct(suffixes), append_path_prefixes))
