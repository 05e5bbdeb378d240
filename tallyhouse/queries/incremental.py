"""Queries that update tables incrementally instead of rebuilding them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.datasets import PAYMENT_DATASETS
from tallyhouse.functions.money import total
from tallyhouse.plans import bronze, gold, silver
from tallyhouse.plans.landing import land
from tallyhouse.plans.merge import build_change_log, merge_into_silver
from tallyhouse.plans.star import fact_payment
from tallyhouse.plans.versions import load_day
from tallyhouse.queries import inputs
from tallyhouse.sources.compaction import compact
from tallyhouse.sources.reports import create_report_df
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import make_temp_path, map_concurrently, run_concurrently

PAYMENT_OVERVIEW_COLUMNS = (
    "payment_id",
    "payment_category",
    "program_year",
    "payment_date",
    "amount_usd",
    "nature_of_payment",
    "recipient_key",
    "manufacturer_name_norm",
    "change_type",
    "_ingest_timestamp",
    "_ingest_run_id",
)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver without the first and last load days, then merge the last, the first (late) and the last again."""
    conformed = inputs.read_conformed(spark, data_dir)
    batch = _batch_by_day(conformed)
    table = Table(spark, inputs.new_lakehouse(spark).silver_payments)
    silver.write_silver(conformed.where(batch == "initial"), table.path, cluster=True)
    for batch_name in ("newest", "late", "newest"):
        merge_into_silver(conformed.where(batch == batch_name), table.path)
    return table.read().select(*PAYMENT_OVERVIEW_COLUMNS, batch.alias("batch"))


def publication_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the source files, upsert them into silver, and return the per-payment change log."""
    lakehouse = inputs.new_lakehouse(spark)
    run_id = "run-2"
    existing_bronze = inputs.bronze(spark, data_dir)
    _, landing_result, loaded_at = run_concurrently(
        spark,
        lambda: silver.write_silver(
            silver.conform_all(existing_bronze), lakehouse.silver_payments, cluster=True
        ),
        lambda: land(
            spark,
            inputs.source_path(spark, data_dir),
            lakehouse.landing,
            run_id,
            allow_empty=True,
        ),
        lambda: bronze.next_load_timestamp(existing_bronze.values()),
    )

    def load_dataset(target: silver.BronzeSource) -> None:
        dataset = PAYMENT_DATASETS[target.category]
        files = bronze.get_landed_files(
            spark, dataset, lakehouse.landing, landing_result.manifest_path
        )
        bronze.load_bronze(
            files, dataset, target.path, lakehouse.quarantine, run_id, loaded_at
        )

    new_sources = silver.bronze_sources(lakehouse.bronze)
    map_concurrently(spark, load_dataset, new_sources)
    conformed = silver.conform_all(silver.read_sources(spark, new_sources))
    return build_change_log(merge_into_silver(conformed, lakehouse.silver_payments))


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema without the last day's loads, apply them incrementally, and count the changes."""
    conformed = inputs.read_conformed(spark, data_dir)
    is_latest_batch = _batch_by_day(conformed) == "newest"
    lakehouse = inputs.new_lakehouse(spark)
    silver_path = lakehouse.silver_payments
    star_path = lakehouse.star(inputs.RUN_ID)
    silver.write_silver(conformed.where(~is_latest_batch), silver_path, cluster=True)
    gold.build_star(spark, silver_path, star_path, inputs.RUN_ID, compact_tables=False)

    changes = merge_into_silver(conformed.where(is_latest_batch), silver_path)
    updates = gold.update_star(Table(spark, silver_path).read(), changes, star_path)
    metrics = (
        "rows_before",
        "inserted",
        "updated",
        "deleted",
        "unchanged",
        "rows_after",
    )
    rows = [
        (update.entity, *(getattr(update, name) for name in metrics))
        for update in updates
    ]
    return create_report_df(
        spark,
        rows,
        ", ".join(["entity string", *(f"{name} bigint" for name in metrics)]),
    )


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table with separate files per load, compact them, and report statistics per year partition."""
    table = Table(spark, make_temp_path(spark, "fact"))
    load_key = F.concat(F.lit("load-"), F.md5("_ingest_run_id"))
    table.replace(
        table.draft(
            fact_payment(inputs.payments(spark, data_dir)), ["program_year"], load_key
        )
    )
    compact(table)

    grouped = (
        table.read()
        .withColumn("file", F.input_file_name())
        .groupBy("program_year", "_ingest_run_id", "file")
    )
    subtotals = grouped.agg(F.count("*").alias("rows"), total().alias("amount_usd"))
    return subtotals.groupBy("program_year").agg(
        F.sum("rows").alias("fact_rows"),
        total().alias("total_usd"),
        F.count_distinct("_ingest_run_id").alias("loads"),
        F.count_distinct("file").alias("data_files"),
    )


def _batch_by_day(conformed: DataFrame) -> Column:
    """Label rows by load day: ``newest`` for the last day, ``late`` for the first, otherwise ``initial``."""
    first_day, last_day = conformed.agg(F.min(load_day()), F.max(load_day())).first()
    return (
        F.when(load_day() == last_day, "newest")
        .when(load_day() == first_day, "late")
        .otherwise("initial")
    )
