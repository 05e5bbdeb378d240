"""Queries covering the bronze-to-silver transformation of payments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import entities
from tallyhouse.datasets import OWNERSHIP
from tallyhouse.operators.peers import filter_peers
from tallyhouse.plans import ownership, silver, versions
from tallyhouse.quality.diagnostics import count_parse_outcomes
from tallyhouse.queries import inputs
from tallyhouse.sources.tables import Table

SNAPSHOT_CUTOFF = datetime(2026, 7, 1)


def conformed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union general and research payments under a common schema, leaving values unchanged."""
    return inputs.read_conformed(spark, data_dir)


def cleansed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast all bronze payment rows. Unparseable values become null."""
    return inputs.read_versions(spark, data_dir)


def recipient_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipient key for each combination of profile ID, hospital ID and provider number."""
    return entities.count_recipient_id_combinations(
        inputs.read_versions(spark, data_dir)
    )


def manufacturer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List manufacturer name variants that match after normalizing case and removing legal suffixes."""
    return entities.get_name_variants(inputs.read_versions(spark, data_dir))


def peer_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter bronze payments to the listed peer manufacturers."""
    peers_df = inputs.table(spark, data_dir, "peer_manufacturers")
    return filter_peers(
        inputs.read_conformed(spark, data_dir), peers_df, "manufacturer_name"
    ).select(
        "payment_id",
        "payment_category",
        "program_year",
        "amount_usd",
        "manufacturer_id",
        "manufacturer_name",
        "change_type",
        "_ingest_run_id",
    )


def typing_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse failures in the amount, count, year and date columns per source file."""
    return count_parse_outcomes(
        inputs.read_conformed(spark, data_dir),
        silver.COLUMN_PARSERS,
        by="_ingest_source_file",
    )


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the silver table, with one cleansed, typed and keyed row per current payment."""
    return Table(
        spark, inputs.lakehouse_with_silver(spark, data_dir).silver_payments
    ).read()


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and dollar amounts between bronze and silver."""
    return versions.reconcile_versions(inputs.read_versions(spark, data_dir))


def research_study_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the satellite table of study and investigator attributes for current research payments."""
    satellite_table = Table(spark, inputs.new_lakehouse(spark).research_studies)
    silver.build_study_satellite(
        spark, inputs.bronze_sources(spark, data_dir), satellite_table.path
    )
    return satellite_table.read()


def silver_ownership_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the current ownership interests, with types and join keys that match the payments."""
    interests_table = Table(spark, inputs.new_lakehouse(spark).ownership_interests)
    ownership.build_interests(
        spark, inputs.table_path(spark, data_dir, OWNERSHIP.table), interests_table.path
    )
    return interests_table.read()


def fact_source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each current payment to its source file, load and originally reported amount."""
    return versions.build_lineage(_read_accepted_versions(spark, data_dir))


def silver_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of payments as of mid-2026, showing how each has changed since."""
    return versions.snapshot_as_of(
        _read_accepted_versions(spark, data_dir), SNAPSHOT_CUTOFF
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize added, restated and removed payments and their dollar impact by load date."""
    return versions.roll_forward(_read_accepted_versions(spark, data_dir))


def reporting_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per manufacturer, payments first reported late or under a year that differs from the payment date."""
    return versions.summarize_timeliness(_read_accepted_versions(spark, data_dir))


def _read_accepted_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_versions(spark, inputs.accepted(spark, data_dir))
