"""Queries for ingesting source files into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.datasets import DATASETS, GENERAL, OWNERSHIP, RESEARCH, Dataset
from tallyhouse.plans import bronze
from tallyhouse.plans.landing import LandingScope, has_valid_file_name
from tallyhouse.plans.silver import to_published_schema
from tallyhouse.quality.diagnostics import measure_text_completeness
from tallyhouse.queries import inputs
from tallyhouse.sources.records import read_records
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import materialize, make_temp_path, map_concurrently


def bronze_general_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the general payment extracts into bronze, and return the declared columns of the stored rows."""
    return _load_dataset(spark, data_dir, GENERAL)


def bronze_research_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the research payment extracts into bronze, and return the declared columns of the stored rows."""
    return _load_dataset(spark, data_dir, RESEARCH)


def bronze_ownership_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ownership extracts into bronze, and return the declared columns of the stored rows."""
    return _load_dataset(spark, data_dir, OWNERSHIP)


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine source records that don't match their file's header, preserving the raw text."""
    records = read_records(
        inputs.source_folder(spark, data_dir).where(has_valid_file_name()).lines()
    )
    corrupt_records = materialize(
        records.where("is_corrupt").select("file_name", "record_text"),
        "corrupt-records",
    )
    path = make_temp_path(spark, "quarantine")

    def write_quarantine(dataset: Dataset) -> None:
        bronze.quarantine(
            corrupt_records.where(LandingScope([dataset.code]).covers()),
            dataset,
            path,
            inputs.RUN_ID,
        )

    map_concurrently(spark, write_quarantine, DATASETS.values())
    return bronze.read_quarantine(spark, path)


def bronze_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's record count against loaded and quarantined records, with a control total."""
    return bronze.reconcile_files(
        inputs.source_folder(spark, data_dir).where(has_valid_file_name())
    )


def source_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, added or reordered columns in the headers of payment extracts."""
    is_payment_file = LandingScope([GENERAL.code, RESEARCH.code]).covers()
    return bronze.detect_header_drift(
        inputs.source_folder(spark, data_dir).where(is_payment_file)
    )


def schema_merge_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the three bronze tables to one table with schema evolution, and report each column's completeness."""
    target = Table(spark, make_temp_path(spark, "all-extracts"))
    table_names = [dataset.table for dataset in DATASETS.values()]
    staged_writes = map_concurrently(
        spark,
        lambda name: target.draft(inputs.table(spark, data_dir, name)),
        table_names,
    )
    source_exprs = []
    for name, staged_write in zip(table_names, staged_writes, strict=True):
        target.append(staged_write)
        source_exprs.append(
            F.when(F.col("column_name").isin(staged_write.layout.schema.names), name)
        )
    column_stats = measure_text_completeness(target.read()).withColumn(
        "first_source", F.coalesce(*source_exprs)
    )
    return column_stats.select(
        "column_name", "first_source", "table_rows", "filled_rows", "total_length"
    )


def _load_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    lakehouse = inputs.new_lakehouse(spark)
    files = inputs.source_folder(spark, data_dir).where(
        LandingScope([dataset.code]).covers()
    )
    table = Table(spark, f"{lakehouse.bronze}/{dataset.table}")
    bronze.load_bronze(files, dataset, table.path, lakehouse.quarantine, inputs.RUN_ID)
    file_name = bronze.source_file_name().alias("_ingest_source_file")
    return to_published_schema(table.read()).select(
        *dataset.columns, file_name, "_ingest_run_id"
    )
