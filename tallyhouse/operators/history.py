"""Track attribute history as a type 2 slowly changing dimension (SCD).

Rows are first aggregated to one per key and day, so each window partition is bounded by the
number of days, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill_daily_values(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, tie_breaker: str
) -> DataFrame:
    """Return one row per key and date, with ``value_col`` forward-filled.

    Each day takes the non-null value with the greatest ``tie_breaker``, or the previous value if it has
    none. Values with a null date are ignored. ``version_no`` is the running count of changes,
    ``starts_version`` flags the days with a change, and ``current_value`` is the key's latest value.
    """
    candidate = F.when(
        F.col(value_col).isNotNull() & F.col(date_col).isNotNull(),
        F.struct(tie_breaker, value_col),
    )
    daily_df = df.groupBy(*keys, date_col).agg(
        F.max(candidate)[value_col].alias("_reported")
    )

    date_window = Window.partitionBy(*keys).orderBy(date_col)

    def get_last_non_null(frame_end: int) -> Column:
        return F.last("_reported", ignorenulls=True).over(
            date_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    filled_df = daily_df.select(
        *keys,
        date_col,
        get_last_non_null(Window.currentRow).alias(value_col),
        (
            F.col("_reported").isNotNull()
            & ~F.col("_reported").eqNullSafe(get_last_non_null(-1))
        ).alias("starts_version"),
        get_last_non_null(Window.unboundedFollowing).alias("current_value"),
    )
    return filled_df.withColumn(
        "version_no",
        F.nullifzero(F.count_if("starts_version").over(date_window)).cast("int"),
    )


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, tie_breaker: str
) -> DataFrame:
    """Return one row per version of a key's value, valid from its first day until the next version starts."""
    version_starts_df = forward_fill_daily_values(
        df.dropna(subset=[date_col, value_col]), keys, date_col, value_col, tie_breaker
    ).where("starts_version")
    next_start = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    periods_df = version_starts_df.select(
        *keys,
        "version_no",
        value_col,
        F.col(date_col).alias("valid_from"),
        next_start.alias("valid_to"),
    )
    return periods_df.withColumn("is_current", F.col("valid_to").isNull())
