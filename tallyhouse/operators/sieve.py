"""Bloom filtering that removes most non-matching rows before a join or aggregation shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.workspace import materialize_and_measure

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3
# Upper bound on the size of one Bloom filter word in a broadcast hash table.
_WORD_BYTES = 64


def sieved(
    rows: DataFrame, keys: DataFrame, key_count: int, held_back: bool = False
) -> DataFrame:
    """Return all rows whose key is in ``keys``, plus false positives; with ``held_back``, return the complement.

    Uses a Bloom filter sized for ``key_count`` keys and stored as one 64-bit word per row. Its size is capped at the
    session's broadcast threshold, beyond which more keys only raise the false positive rate.
    """
    max_words = rows.sparkSession._jconf.autoBroadcastJoinThreshold() // _WORD_BYTES
    word_count = min(key_count // _KEYS_PER_WORD + 1, max_words)
    if word_count < 1:
        return rows.limit(0) if held_back else rows
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = F.expr(
        f"shiftrightunsigned({key_hash}, {6 * _BITS_PER_KEY}) % {word_count}"
    )
    bits = [
        F.expr(f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))")
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_filter = keys.groupBy(word_index.alias("_place")).agg(
        F.bit_or(mask).alias("_word")
    )
    might_contain = (word_index == bloom_filter["_place"]) & (
        mask.bitwiseAND(bloom_filter["_word"]) == mask
    )
    return rows.join(
        F.broadcast(bloom_filter),
        might_contain,
        "left_anti" if held_back else "left_semi",
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicate candidates (all rows with a repeated key, plus false positives) and the rest.

    This costs one extra scan of the key columns and shuffles only the key hashes.
    """
    hashed = rows.withColumn("_key_hash", F.xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_key_hash").count().where(F.col("count") > 1).drop("count")
    )
    materialized, metrics = materialize_and_measure(
        duplicate_hashes, "repeated-keys", count=F.count("*")
    )
    apply_bloom_filter = partial(sieved, hashed, materialized, metrics["count"])
    return apply_bloom_filter().drop("_key_hash"), apply_bloom_filter(
        held_back=True
    ).drop("_key_hash")
