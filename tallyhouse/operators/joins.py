"""Null-safe, skew-tolerant joins and unions.

A join side is broadcast only when Spark's statistics or ``estimate_size_bytes`` put it under the
session's ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.workspace import materialize_and_measure

# Per-value overhead in a row, on top of the value's string length.
_SLOT_BYTES = 16


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    column_sizes = [
        F.zeroifnull(F.octet_length(F.col(name).cast("string"))) + _SLOT_BYTES
        for name in df.columns
    ]
    return F.zeroifnull(F.sum(reduce(operator.add, column_sizes)))


def can_broadcast(spark: SparkSession, size_bytes: float) -> bool:
    """Return whether ``size_bytes`` is within the session's broadcast threshold."""
    return size_bytes <= spark._jconf.autoBroadcastJoinThreshold()


def with_join_hint(df: DataFrame, size_bytes: float) -> DataFrame:
    """Hint a broadcast join if the upper bound ``size_bytes`` allows it, otherwise a sort-merge join.

    Spark's own estimate for a highly compressed table, or for one of its columns, is often far too low.
    """
    return df.hint(
        "broadcast" if can_broadcast(df.sparkSession, size_bytes) else "merge"
    )


def materialize_with_join_hint(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and add a size-based join hint, so the other side avoids a shuffle if it is small."""
    materialized_df, metrics = materialize_and_measure(
        df, label, size=estimate_size_bytes(df)
    )
    return with_join_hint(materialized_df, metrics["size"])


def measure_with_join_hint(df: DataFrame) -> DataFrame:
    """Like ``materialize_with_join_hint`` without materializing, for a DataFrame that is cheap to read twice."""
    return with_join_hint(df, df.agg(estimate_size_bytes(df)).first()[0])


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to its match in ``lookup_df``, which must have one row per key.

    A null-safe join does not share partitioning with an aggregation before or after it, even on the same
    keys. Adaptive query execution needs this to split the rows of a hot key across tasks.
    """
    return _null_safe_join(df, lookup_df, keys, how)


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``other_df``, which is expected to have one row per key."""
    return _null_safe_join(df, other_df.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, which is expected to have one row per key."""
    return _null_safe_join(df, other_df.select(*keys), keys, "left_anti")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group to one task, as a window would."""
    return lookup(df, df.groupBy(*keys).agg(*aggregates), keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
