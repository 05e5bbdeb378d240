"""Continuously monitor bronze data quality checks, aggregated by load day."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.plans.versions import load_day
from tallyhouse.quality.expectations import MINIMUM_ROWS
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.feeds import TriggerConfig, start_bronze_stream

COUNT_COLUMNS = ("row_count", "null_id_rows", "surplus_rows", "incomplete_rows")


def monitor_bronze(
    spark: SparkSession,
    bronze_path: str,
    results_path: str,
    checkpoint_path: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain a table of total, null-id, duplicate and incomplete row counts, plus a status, per load day.

    Previously seen ids are stored next to the checkpoint and partitioned by day, so duplicates are
    detected however late they arrive and each batch reads only the partitions it affects.
    """
    seen_ids = Table(spark, f"{checkpoint_path}/seen_ids")
    results = Table(spark, results_path)
    return start_bronze_stream(
        spark,
        bronze_path,
        f"{checkpoint_path}/stream",
        partial(count_batch, seen_ids, results),
        trigger,
    )


def count_batch(
    seen_ids: Table, results: Table, rows: DataFrame, batch_name: str
) -> None:
    """Add a batch's counts to both tables idempotently, even if an earlier attempt failed partway."""
    batch_days_filter = F.col("load_day").isin(
        [row[0] for row in rows.select(load_day()).distinct().collect()]
    )
    if not seen_ids.has_label(batch_name):
        id_counts_df = _count_by_day_and_id(
            rows, seen_ids, batch_days_filter
        ).withColumn("batch", F.lit(batch_name))
        seen_ids.append(seen_ids.draft(id_counts_df, ["load_day"]), label=batch_name)
    if results.has_label(batch_name):
        return

    batch_counts_df = seen_ids.read().where(
        batch_days_filter & (F.col("batch") == batch_name)
    )
    dfs = [batch_counts_df, results.read()] if results.exists() else [batch_counts_df]
    daily_counts_df = (
        union_by_name(dfs)
        .groupBy("load_day")
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )
    has_error = (
        (F.col("null_id_rows") > 0)
        | (F.col("surplus_rows") > 0)
        | (F.col("row_count") < MINIMUM_ROWS)
    )
    status = (
        F.when(has_error, "error")
        .when(F.col("incomplete_rows") > 0, "warn")
        .otherwise("ok")
    )
    results.replace(
        results.draft(daily_counts_df.withColumn("status", status)), label=batch_name
    )


def _count_by_day_and_id(
    rows: DataFrame, seen_ids: Table, batch_days_filter: Column
) -> DataFrame:
    """Compute the batch's ``COUNT_COLUMNS`` per day and id. ``is_first`` flags ids not yet seen on that day."""
    key_cols = ["load_day", "record_id"]
    dated_df = rows.withColumn("load_day", load_day())
    is_incomplete = (
        F.col("program_year").isNull()
        | F.col("total_amount_of_payment_usdollars").isNull()
    )
    counts_df = dated_df.groupBy(key_cols).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_incomplete).alias("incomplete_rows"),
    )

    if seen_ids.exists():
        seen_df = (
            seen_ids.read()
            .where(batch_days_filter & F.col("is_first"))
            .select(*key_cols, F.lit(False).alias("is_first"))
        )
        counts_df = lookup(counts_df, seen_df.hint("merge"), key_cols).fillna(
            {"is_first": True}
        )
    else:
        counts_df = counts_df.withColumn("is_first", F.lit(True))
    return counts_df.withColumns(
        {
            "null_id_rows": F.when(
                F.col("record_id").isNull(), F.col("row_count")
            ).otherwise(0),
            "surplus_rows": F.col("row_count") - F.col("is_first").cast("int"),
        }
    )
