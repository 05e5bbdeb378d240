"""Diagnostic reports for investigating failed checks and the effects of data cleansing."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import compact_key, unknown_member_key
from tallyhouse.functions.money import total
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.functions.text import blank_to_null
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.packing import ColumnPacking
from tallyhouse.operators.sieve import split_duplicate_candidates


def find_duplicate_ids(conformed: DataFrame) -> DataFrame:
    """Return each duplicated payment id with its cause: conflict, double load or restatement."""
    group_columns = ["payment_id", "_ingest_run_id", "payment_category"]
    payload = ColumnPacking.of(
        conformed, [name for name in conformed.columns if name not in group_columns]
    ).packed()
    duplicate_candidates, _ = split_duplicate_candidates(conformed, ["payment_id"])
    distinct_rows = duplicate_candidates.groupBy(*group_columns, payload).agg(
        F.count("*").alias("copies")
    )
    load_stats = distinct_rows.groupBy("payment_id", "_ingest_run_id").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.bool_or(F.col("payment_category") == "GENERAL").alias("general"),
        F.bool_or(F.col("payment_category") == "RESEARCH").alias("research"),
    )
    row_count = F.sum("rows")
    exact_copies = F.sum("rows") - F.sum("distinct_rows")
    cause = F.when(F.max("distinct_rows") > 1, "conflict").when(
        exact_copies > 0, "double_load"
    )
    id_stats = load_stats.groupBy("payment_id").agg(
        row_count.alias("row_count"),
        (row_count - 1).alias("surplus_rows"),
        exact_copies.alias("exact_copies"),
        F.count("*").alias("loads"),
        (
            F.bool_or("general").cast("bigint") + F.bool_or("research").cast("bigint")
        ).alias("categories"),
        cause.otherwise("restatement").alias("cause"),
    )
    return id_stats.where(F.col("row_count") > 1)


def count_parse_outcomes(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]], by: str
) -> DataFrame:
    """Count the missing, unparseable and parsed values of each column in ``parsers``, grouped by ``by``."""
    outcomes = [
        F.struct(
            F.lit(name).alias("column_name"),
            blank_to_null(name).isNull().alias("is_missing"),
            F.when(
                parse(F.col(name)).isNull() & blank_to_null(name).isNotNull(),
                F.col(name),
            ).alias("unreadable"),
        )
        for name, parse in parsers.items()
    ]
    unpivoted = df.select(by, F.inline(F.array(*outcomes)))
    outcome_counts = unpivoted.groupBy(*unpivoted.columns).agg(
        F.count("*").alias("rows")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    is_unparseable = F.col("unreadable").isNotNull()
    most_common_unparseable = F.min(
        F.when(is_unparseable, F.struct(-F.col("rows"), "unreadable"))
    )["unreadable"]
    return outcome_counts.groupBy(by, "column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(F.col("is_missing")).alias("missing_rows"),
        count_rows_where(is_unparseable).alias("unreadable_rows"),
        count_rows_where(~F.col("is_missing") & ~is_unparseable).alias("typed_rows"),
        most_common_unparseable.alias("commonest_unreadable"),
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null, blank and padded counts, maximum length and approximate cardinality."""
    value, trimmed = F.col("value"), F.trim("value")
    return _aggregate_text_columns(
        df,
        F.count("is_cell").alias("row_count"),
        (F.count("is_cell") - F.count(value)).alias("null_rows"),
        F.count_if(trimmed == "").alias("blank_rows"),
        F.count_if((trimmed != "") & (trimmed != value)).alias("padded_rows"),
        F.max(F.length(value)).alias("max_length"),
        F.hll_sketch_estimate(distinct_sketch(value)).alias("approx_distinct"),
    )


def measure_text_completeness(df: DataFrame) -> DataFrame:
    """Return the row count, non-null count and total value length of each string column."""
    return _aggregate_text_columns(
        df,
        F.count("is_cell").alias("table_rows"),
        F.count("value").alias("filled_rows"),
        F.zeroifnull(F.sum(F.length("value"))).alias("total_length"),
    )


def measure_key_coverage(
    fact: DataFrame, members: Mapping[str, DataFrame]
) -> DataFrame:
    """Measure referential integrity against each dimension in a single pass over the fact table.

    ``members`` maps each dimension name to a DataFrame of only its key column, named as in the fact table.
    """

    def tag_key(dimension: str) -> Column:
        return F.struct(
            F.lit(dimension).alias("dimension"),
            compact_key(members[dimension].columns[0]).alias("key"),
        )

    fact_keys = fact.select(
        F.inline(F.array(*map(tag_key, members))), F.lit(1).alias("fact"), "amount_usd"
    )
    dim_keys = [
        df.select(F.inline(F.array(tag_key(name))), F.lit(1).alias("member"))
        for name, df in members.items()
    ]
    placeholders = fact.sparkSession.range(1).select(
        F.explode(F.lit(list(members))).alias("dimension")
    )
    key_stats = (
        union_by_name([fact_keys, *dim_keys, placeholders])
        .groupBy("dimension", "key")
        .agg(
            F.count("fact").alias("facts"),
            F.count("member").alias("members"),
            F.sum("amount_usd").alias("usd"),
        )
    )

    def sum_where(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    is_orphan = (F.col("members") == 0) & (F.col("facts") > 0)
    is_unknown = (F.col("members") > 0) & (
        F.col("key") == compact_key(unknown_member_key())
    )
    key_column = F.coalesce(
        *[
            F.when(F.col("dimension") == name, df.columns[0])
            for name, df in members.items()
        ]
    )
    return key_stats.groupBy("dimension").agg(
        key_column.alias("key_column"),
        F.sum("members").alias("members"),
        sum_where("members", F.col("facts") == 0).alias("unused_members"),
        sum_where("facts", ~is_orphan).alias("matched_facts"),
        sum_where("facts", is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        total("usd", is_orphan).alias("orphan_usd"),
        sum_where("facts", is_unknown).alias("unknown_facts"),
        total("usd", is_unknown).alias("unknown_usd"),
    )


def _aggregate_text_columns(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate each string column's ``value``. A placeholder row per column (null ``is_cell``) handles empty input."""
    names = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.select(
        F.posexplode(F.array(*names)).alias("place", "value"),
        F.lit(True).alias("is_cell"),
    )
    placeholders = df.sparkSession.range(0, len(names), numPartitions=1).selectExpr(
        "cast(id as int) as place"
    )
    column_name = F.get(F.lit(names), "place").alias("column_name")
    return (
        union_by_name([unpivoted, placeholders])
        .groupBy("place")
        .agg(column_name, *aggregates)
        .drop("place")
    )
