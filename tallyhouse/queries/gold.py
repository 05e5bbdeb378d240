"""Queries for the star schema and related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import gold, star, workpapers
from tallyhouse.quality.diagnostics import measure_key_coverage
from tallyhouse.queries import inputs
from tallyhouse.sources.reports import create_report_df
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import make_temp_path


def gold_dim_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recipient dimension from each recipient's latest payment."""
    return star.dim_recipient(inputs.payments(spark, data_dir))


def gold_dim_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manufacturer dimension, keyed on the normalized name."""
    return star.dim_manufacturer(inputs.payments(spark, data_dir))


def gold_dim_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nature-of-payment dimension, with speaking and consulting flagged."""
    return star.dim_nature(inputs.payments(spark, data_dir))


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, covering every day from the first payment to the last."""
    return star.dim_date(inputs.payments(spark, data_dir))


def gold_fact_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact table, with surrogate keys that are stable across rebuilds."""
    return star.fact_payment(inputs.payments(spark, data_dir))


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the four dimensions and the fact table, and report each table's row count."""
    lakehouse = inputs.lakehouse_with_silver(spark, data_dir)
    path = lakehouse.star(inputs.RUN_ID)
    builds = gold.build_star(spark, lakehouse.silver_payments, path, inputs.RUN_ID)

    def format_partition_columns(entity: str) -> str | None:
        return ",".join(Table(spark, f"{path}/{entity}").layout().partition_by) or None

    rows = [
        (build.entity, i, build.rows_written, format_partition_columns(build.entity))
        for i, build in enumerate(builds, start=1)
    ]
    return create_report_df(
        spark,
        rows,
        "entity string, build_order int, rows_written bigint, partitioned_by string",
    )


def gold_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dimension with an unknown member, and report the fact table's foreign key coverage."""
    lakehouse = inputs.lakehouse_with_silver(spark, data_dir)
    path = lakehouse.star(inputs.RUN_ID)
    dimensions = list(star.DIMENSIONS)
    builds = gold.build_star(
        spark,
        lakehouse.silver_payments,
        path,
        inputs.RUN_ID,
        dimensions,
        compact_tables=False,
        unknown_members=True,
    )
    fact = star.fact_payment(Table(spark, lakehouse.silver_payments).read())
    member_added = F.col("dimension").isin(
        [build.entity for build in builds if build.unknown_member_added]
    )
    return measure_key_coverage(
        fact, star.get_dimension_keys(gold.read_star(spark, path, dimensions))
    ).select(
        "dimension",
        "members",
        member_added.alias("member_added"),
        "matched_facts",
        "unknown_facts",
        "unknown_usd",
    )


def dim_recipient_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipients with the most recent non-null value of each attribute."""
    return star.get_last_known_recipients(inputs.payments(spark, data_dir))


def dim_recipient_specialty_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each recipient's specialty history with validity periods (SCD Type 2)."""
    return star.build_specialty_history(inputs.payments(spark, data_dir))


def payment_specialty_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with the recipient's specialty as of the payment date and their current specialty."""
    columns = [
        "payment_id",
        "recipient_key",
        "payment_date",
        "amount_usd",
        "recipient_specialty",
    ]
    return star.with_specialty_as_of(
        inputs.payments(spark, data_dir).select(columns)
    ).drop("recipient_specialty")


def recipient_manufacturer_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table, with one row per financial relationship between a recipient and a manufacturer."""
    return star.build_relationship_bridge(inputs.payments(spark, data_dir))


def audit_workpaper_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the speaking and consulting payments as delimited files, and read them back."""
    path = make_temp_path(spark, "workpapers")
    workpapers.export_workpapers(inputs.payments(spark, data_dir), path)
    return workpapers.read_workpapers(spark, path)
