"""Running sums and previous-row lookups that scale to groups of any size.

A window function sorts each group in a single task. These operators instead split the sorted rows into
bounded slices, compute within each slice, and carry only a summary across slice boundaries. The slices are
materialized because their range boundaries are sampled and must be the same for every consumer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.workspace import materialize

SLICE_ROWS = 2**16

_SLICE = "_slice"


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running sum ``<name>_so_far`` and a group total ``<name>_in_group`` for each name in ``sums``.

    The summed values must not be null. Summing 1 yields row numbers. With no keys, all rows form one group.
    """
    value_cols = {f"_{name}": value for name, value in sums.items()}
    partition_key = F.struct(_SLICE, *keys).alias("_piece")
    sliced = _with_slice_id(df.withColumns(value_cols), keys, order_by)

    group_window = Window.partitionBy(*keys)
    preceding_slices = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = sliced.groupBy(_SLICE, *keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = subtotals.select(
        partition_key,
        *[
            F.zeroifnull(F.sum(f"_{name}").over(preceding_slices)).alias(
                f"{name}_so_far"
            )
            for name in sums
        ],
        *[
            F.sum(f"_{name}").over(group_window).alias(f"{name}_in_group")
            for name in sums
        ],
    )

    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"{name}_so_far": F.col(f"{name}_so_far")
        + F.sum(f"_{name}").over(running_window)
        for name in sums
    }
    return (
        sliced.select("*", partition_key)
        .join(offsets, "_piece")
        .withColumns(running_sums)
        .drop("_piece", _SLICE, *value_cols)
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's key and sort columns, or null for a group's first row."""
    sliced = _with_slice_id(df, keys, order_by)
    sort_key = F.struct(*keys, *order_by)
    slice_ends = sliced.groupBy(_SLICE).agg(F.max(sort_key).alias("_end"))
    previous_ends = slice_ends.select(
        _SLICE, F.lag("_end").over(Window.orderBy(_SLICE)).alias("_carried")
    )

    slice_window = Window.partitionBy(_SLICE).orderBy(*keys, *order_by)
    joined = sliced.join(previous_ends, _SLICE).withColumn(
        "previous", F.coalesce(F.lag(sort_key).over(slice_window), "_carried")
    )
    in_same_group = F.struct(
        *[F.col("previous")[key].alias(key) for key in keys]
    ) == F.struct(*keys)
    return joined.withColumn("previous", F.when(in_same_group, F.col("previous"))).drop(
        _SLICE, "_carried"
    )


def _with_slice_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return materialize(
        sorted_df.withColumn(
            _SLICE, F.expr(f"monotonically_increasing_id() div {SLICE_ROWS}")
        ),
        "slices",
    )
