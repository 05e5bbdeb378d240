"""Deduplicate to one row per key using ordering columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.packing import ColumnPacking

# Approximate row count at which a key overloads a single task, and that key's expected count in the sample.
HOT_KEY_ROWS = 100_000
_HOT_KEY_SAMPLES = 20

# Approximate maximum rows to rank per task. Ranking and then writing this many payments takes about 400 MB.
RANKED_ROWS = 300_000


def build_ranking_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Build a struct of the non-key columns that sorts by ``order_by``, then by the remaining columns.

    Nulls sort first. Every column is compared, so only identical rows tie.
    """
    return F.struct(*_get_ranking_columns(df, keys, order_by))


def build_ranking_packing(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> ColumnPacking:
    """Build the packing used to shuffle the columns of ``build_ranking_struct``."""
    return ColumnPacking.of(df, _get_ranking_columns(df, keys, order_by))


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    in_ranges: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, treating null as a regular key.

    This is a plain max aggregation, so each input task shuffles at most one row per key.
    With ``bounded``, only hot keys are pre-aggregated and the shuffle gives each task up to about ``RANKED_ROWS``
    rows, so sort size does not grow with the input. ``in_ranges`` does the same using range partitioning.
    """
    packing = build_ranking_packing(df, keys, order_by)

    def pack_rows(rows_df: DataFrame) -> DataFrame:
        return rows_df.select(*keys, packing.packed().alias("_row"))

    def get_max_per_key(packed_df: DataFrame) -> DataFrame:
        return packed_df.groupBy(*keys).agg(F.max("_row").alias("_row"))

    hot_key_hashes, num_partitions = (
        _estimate_hot_keys_and_tasks(df, keys) if in_ranges or bounded else ([], None)
    )
    if hot_key_hashes:
        is_hot_key = F.xxhash64(*keys).isin(hot_key_hashes)
        candidates_df = pack_rows(df.where(~is_hot_key)).union(
            get_max_per_key(pack_rows(df.where(is_hot_key)))
        )
    else:
        candidates_df = pack_rows(df)
    if in_ranges or bounded:
        repartition = (
            candidates_df.repartitionByRange if in_ranges else candidates_df.repartition
        )
        candidates_df = repartition(*[num_partitions] * bool(num_partitions), *keys)
    latest_df = get_max_per_key(candidates_df)
    return (
        packing.unpack(latest_df, "_row", nullable=False)
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def get_last_non_null_values(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last non-null value per key for every column not in ``keys`` or ``order_by``."""
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    return df.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col(name).isNotNull(), F.struct(*order_by, name)))[
                name
            ].alias(name)
            for name in value_cols
        ]
    )


def _get_ranking_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [
        *order_by,
        *(name for name in df.columns if name not in keys and name not in order_by),
    ]


def _estimate_hot_keys_and_tasks(
    df: DataFrame, keys: Sequence[str]
) -> tuple[list[int], int | None]:
    """Sample ``df`` for hot key hashes and the task count the other keys need (None if Spark's default suffices)."""
    spark = df.sparkSession
    sample_fraction = _HOT_KEY_SAMPLES / HOT_KEY_ROWS
    key_counts_df = (
        df.select(F.xxhash64(*keys).alias("hash"))
        .sample(sample_fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    is_hot_key = F.col("count") >= _HOT_KEY_SAMPLES
    hot_key_hashes, non_hot_row_count = key_counts_df.agg(
        F.collect_list(F.when(is_hot_key, F.col("hash"))),
        F.zeroifnull(F.sum(F.when(~is_hot_key, F.col("count")))),
    ).first()
    num_tasks = math.ceil(non_hot_row_count / sample_fraction / RANKED_ROWS)
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, spark._jconf.numShufflePartitions()
    )
    return hot_key_hashes, num_tasks if num_tasks > min_parallelism else None
