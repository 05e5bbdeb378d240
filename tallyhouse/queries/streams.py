"""Queries that run the streaming jobs over all available data and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import GENERAL, OWNERSHIP, RESEARCH
from tallyhouse.plans.bronze import count_by_file, read_quarantine
from tallyhouse.plans.landing import LandingScope, land
from tallyhouse.queries import inputs
from tallyhouse.queries.incremental import PAYMENT_OVERVIEW_COLUMNS
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.ingest import stream_into_bronze
from tallyhouse.streaming.monitor import monitor_bronze
from tallyhouse.streaming.upsert import stream_high_scrutiny_totals, stream_into_silver

DELIVERIES = (
    LandingScope([GENERAL.code]),
    LandingScope([RESEARCH.code, OWNERSHIP.code]),
)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files in two deliveries, restarting the stream in between, and count rows per file."""
    lakehouse = inputs.new_lakehouse(spark)
    source_path = inputs.source_path(spark, data_dir)
    checkpoint = lakehouse.stream_checkpoint("bronze")
    for delivery_no, scope in enumerate(DELIVERIES, start=1):
        land(
            spark,
            source_path,
            lakehouse.landing,
            f"delivery-{delivery_no}",
            scope,
            allow_empty=True,
        )
        stream_into_bronze(
            spark, lakehouse.landing, lakehouse.bronze, lakehouse.quarantine, checkpoint
        )
    tables = [
        Table(spark, lakehouse.bronze_table(dataset)) for dataset in (GENERAL, RESEARCH)
    ]
    bronze_dfs = [table.read() for table in tables if table.exists()]
    return count_by_file(bronze_dfs, read_quarantine(spark, lakehouse.quarantine))


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming upsert from both bronze tables into silver and return the current payments."""
    lakehouse = inputs.new_lakehouse(spark)
    sources = inputs.bronze_sources(spark, data_dir)
    stream_into_silver(
        spark, sources, lakehouse.silver_payments, lakehouse.stream_checkpoint("silver")
    )
    return (
        Table(spark, lakehouse.silver_payments).read().select(*PAYMENT_OVERVIEW_COLUMNS)
    )


def stream_high_scrutiny_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both bronze tables into running totals of speaking and consulting spend."""
    lakehouse = inputs.new_lakehouse(spark)
    sources = inputs.bronze_sources(spark, data_dir)
    totals_table = Table(spark, lakehouse.high_scrutiny_totals)
    checkpoint = lakehouse.stream_checkpoint("silver")
    stream_high_scrutiny_totals(
        spark, sources, lakehouse.silver_payments, totals_table.path, checkpoint
    )
    return totals_table.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze quality checks on a stream of general payments and return one result per load date."""
    lakehouse = inputs.new_lakehouse(spark)
    bronze_path = inputs.table_path(spark, data_dir, GENERAL.table)
    monitor_bronze(
        spark,
        bronze_path,
        lakehouse.bronze_monitor,
        lakehouse.stream_checkpoint("quality"),
    )
    return Table(spark, lakehouse.bronze_monitor).read()
