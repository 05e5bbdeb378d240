"""Fuzzy string matching and set overlap counts without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    lookup,
    materialize_with_join_hint,
    with_group_aggregates,
)

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 10
CROWD_TEXTS = 32
TILE_SETS = 128

# (extra, shift) pairs: for a string that is longer by `extra` characters, `shift` is how far the
# first edit may have moved the substring between the two edits.
_ALIGNMENTS = ((0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 1))


def find_fuzzy_matches(texts: DataFrame) -> DataFrame:
    """Return ``text_a`` < ``text_b`` and ``distance`` for all distinct ``text`` pairs within Levenshtein distance 2.

    Each string is split into ten segments, and two edits can affect at most two of them. Every match
    therefore agrees outside some pair of segments, and only such candidates are compared. There are
    no false negatives, and the work per string is independent of its length.
    """
    shorter, longer = build_blocking_keys(texts)
    return (
        shorter.toDF("shorter", "key")
        .join(longer.toDF("longer", "key").hint("shuffle_hash"), "key")
        .where(
            F.struct(F.length("shorter"), "shorter")
            < F.struct(F.length("longer"), "longer")
        )
        .select(
            F.least("shorter", "longer").alias("text_a"),
            F.greatest("shorter", "longer").alias("text_b"),
        )
        .withColumn("distance", F.levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE))
        .where(F.col("distance") > 0)
        .distinct()
    )


def build_blocking_keys(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return blocking keys for each ``text`` as the shorter and as the longer of a pair; matches share a ``key``.

    Names with a long common substring share a signature when their differing segments are ignored. These
    oversized blocks are subdivided by the variants left after deleting up to two characters from those segments.
    """
    repartitioned = _repartition_for_fanout(texts, "text")
    sides = _segment_signatures(repartitioned, [(0, 0)]), _segment_signatures(
        repartitioned, _ALIGNMENTS
    )
    hot_signatures = (
        sides[0].groupBy("signature").count().where(F.col("count") > CROWD_TEXTS)
    )
    hot_signatures = materialize_with_join_hint(hot_signatures, "crowded-signatures")

    def expand_deletions(variants: Column) -> Column:
        def generate_single_deletions(text: Column) -> Column:
            positions = F.sequence(F.lit(1), F.length(text) + 1)
            return F.transform(
                positions, lambda position: F.overlay(text, F.lit(""), position, 1)
            )

        return F.array_distinct(
            F.flatten(F.transform(variants, generate_single_deletions))
        )

    variants = expand_deletions(expand_deletions(F.array("ignored")))
    variant = F.explode(
        F.when(F.col("count").isNotNull(), variants).otherwise(F.lit([""]))
    )
    expanded_sides = (
        lookup(side, hot_signatures, ["signature"]).withColumn("remains", variant)
        for side in sides
    )
    shorter, longer = (
        side.select("text", F.xxhash64("signature", "remains").alias("key"))
        for side in expanded_sides
    )
    return shorter, longer


def count_shared_members(memberships: DataFrame) -> DataFrame:
    """Return ``set_a`` < ``set_b`` and their intersection size ``shared``, given distinct ``set``, ``member`` rows.

    Only overlapping pairs are generated. Members of exactly the same sets are counted together. When a
    member belongs to many sets, those sets are split into tiles so that pair generation spreads across tasks.
    """
    shared = with_group_aggregates(
        memberships, ["member"], F.count("*").alias("sets")
    ).where(F.col("sets") > 1)
    tile = F.pmod(F.xxhash64("set"), F.ceil(F.col("sets") / TILE_SETS)).alias("tile")
    tiles = shared.groupBy("member", tile).agg(F.sort_array(F.collect_list("set")))
    tile_pairs = (
        tiles.toDF("member", "tile", "left")
        .join(tiles.toDF("member", "other_tile", "right"), "member")
        .where(F.col("tile") <= F.col("other_tile"))
        .groupBy(
            "left", "right", (F.col("tile") == F.col("other_tile")).alias("same_tile")
        )
        .agg(F.count("*").alias("members"))
    )
    return (
        _repartition_for_fanout(tile_pairs, "left", "right")
        .withColumn("one", F.explode("left"))
        .withColumn("other", F.explode("right"))
        .where(~F.col("same_tile") | (F.col("one") < F.col("other")))
        .groupBy(
            F.least("one", "other").alias("set_a"),
            F.greatest("one", "other").alias("set_b"),
        )
        .agg(F.sum("members").alias("shared"))
    )


def _repartition_for_fanout(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition across all cores before a fan-out; otherwise Spark would assign the small input to one task."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *by)


def _segment_signatures(
    texts: DataFrame, alignments: Sequence[tuple[int, int]]
) -> DataFrame:
    """Hash the substrings outside two ``ignored`` segments, aligned to a match that is ``extra`` characters shorter."""
    segment_pairs_sql = ", ".join(
        f"struct({i} as i, {j} as j)" for i, j in combinations(range(NUM_SEGMENTS), 2)
    )
    alignments_sql = ", ".join(
        f"struct({extra} as extra, {shift} as shift)" for extra, shift in alignments
    )
    variants = (
        texts.selectExpr("text", f"inline(array({alignments_sql}))")
        .withColumn("length", F.length("text") - F.col("extra"))
        .where(F.col("length") >= 0)
        .selectExpr("*", f"inline(array({segment_pairs_sql}))")
    )

    def extract_segments(
        start_segment: Column,
        end_segment: Column,
        start_shift: Column,
        end_shift: Column,
    ) -> Column:
        start, stop = (
            F.floor(bound * F.col("length") / NUM_SEGMENTS).cast("int")
            for bound in (start_segment, end_segment)
        )
        return F.substr(
            "text", start + start_shift + 1, stop + end_shift - start - start_shift
        )

    i, j, shift, extra = map(F.col, ("i", "j", "shift", "extra"))
    prefix = extract_segments(F.lit(0), i, F.lit(0), F.lit(0))
    middle = extract_segments(i + 1, j, shift, shift)
    suffix = extract_segments(j + 1, F.lit(NUM_SEGMENTS), extra, extra)
    ignored = F.concat(
        extract_segments(i, i + 1, F.lit(0), shift),
        extract_segments(j, j + 1, shift, extra),
    )
    signature = F.xxhash64("length", i, j, prefix, middle, suffix)
    return variants.select(
        "text", signature.alias("signature"), ignored.alias("ignored")
    )
