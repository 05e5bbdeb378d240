"""Queries that inspect and land source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import landing
from tallyhouse.queries import inputs
from tallyhouse.sources.filesystem import Location
from tallyhouse.workspace import make_temp_path

AUDITED_SCOPE = landing.LandingScope(program_years=(2024, 2025))
HEAD_LIMITS = (100, landing.DEFAULT_HEAD_RECORDS)


def source_file_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each source file as accepted, outside the audited years, or rejected for an invalid name."""
    catalogue_df = landing.catalogue_files(
        inputs.source_folder(spark, data_dir), AUDITED_SCOPE
    )
    return catalogue_df.select(
        "file_name", "status", "dataset", "program_year", "size_bytes"
    )


def land_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy validly named source files to the landing zone unchanged and return the manifest."""
    result = landing.land(
        spark,
        inputs.source_path(spark, data_dir),
        make_temp_path(spark, "landing"),
        inputs.RUN_ID,
    )
    manifest_df = landing.read_manifest(spark, result.manifest_path)
    return manifest_df.select(
        "file_name",
        *landing.FILE_NAME_PARTS,
        "size_bytes",
        "content_fingerprint",
        "run_id",
    )


def landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the source files and return a one-row summary of the stored manifest."""
    result = landing.land(
        spark,
        inputs.source_path(spark, data_dir),
        make_temp_path(spark, "landing"),
        inputs.RUN_ID,
        allow_empty=True,
    )
    summary_df = landing.summarize_manifest(
        landing.read_manifest(spark, result.manifest_path)
    )
    rejected_count = F.lit(len(result.rejected)).cast("bigint")
    return summary_df.select(
        F.lit(result.run_id).alias("run_id"),
        "*",
        rejected_count.alias("files_rejected"),
    )


def landing_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new, republished and withdrawn extracts by comparing source and landed file sizes and fingerprints."""
    landed_folder = inputs.landed_folder(spark, data_dir)
    return landing.detect_changes(inputs.source_folder(spark, data_dir), landed_folder)


def landing_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted landing, copying only files that are missing or differ in size."""
    landing_dir = Location(spark, make_temp_path(spark, "landing"))
    inputs.landed_folder(spark, data_dir).copy_to(landing_dir)
    result = landing.land(
        spark,
        inputs.source_path(spark, data_dir),
        landing_dir.path,
        inputs.RUN_ID,
        trust_sizes=True,
    )
    return landing.read_manifest(spark, result.manifest_path).select(
        "file_name", "size_bytes", "landed_bytes_before", "action", "landed_fingerprint"
    )


def source_head_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a short and a long head extract of each validly named file, for trial runs."""
    valid_files = inputs.source_folder(spark, data_dir).where(
        landing.has_valid_file_name()
    )
    return landing.write_head_extracts(
        valid_files, make_temp_path(spark, "extracts"), HEAD_LIMITS
    )
