"""Input readers for the queries.

A data directory stores each table as ``<name>.parquet``, either a file or a directory of files. It can also be
a lakehouse, identified by its root or settings file. In that case reports scan only the required columns of the
published silver table, so they never see a rejected run. Only diagnostics read bronze regardless of run status.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import DATASETS, PAYMENT_DATASETS
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.plans import gold, silver
from tallyhouse.plans.runs import RunLog, RunRejectedError
from tallyhouse.plans.star import ENTITIES
from tallyhouse.settings import Settings
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.folders import Folder, open_folder
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import make_temp_path

RUN_ID = "run-1"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve the path of a table in the data directory."""
    settings = _resolve_settings(data_dir)
    configured_names = {
        dataset.table: settings.dataset(code).table
        for code, dataset in DATASETS.items()
    }
    bronze_location = Location(spark, settings.lakehouse.bronze) / configured_names.get(
        name, name
    )
    return (
        bronze_location.path
        if bronze_location.exists()
        else f"{settings.root}/{name}.parquet"
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name."""
    return Table(spark, table_path(spark, data_dir, name)).read()


def source_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the line table that holds the incoming source files."""
    return table_path(spark, data_dir, "source_lines")


def source_folder(spark: SparkSession, data_dir: str) -> Folder:
    """Open the incoming source files."""
    return open_folder(spark, source_path(spark, data_dir))


def landed_folder(spark: SparkSession, data_dir: str) -> Folder:
    """Open the previously landed files, which are stored as a line table."""
    return open_folder(spark, table_path(spark, data_dir, "landed_lines"))


def bronze_sources(spark: SparkSession, data_dir: str) -> list[silver.BronzeSource]:
    """Return the bronze sources for general and research payments."""
    paths = {
        category: table_path(spark, data_dir, dataset.table)
        for category, dataset in PAYMENT_DATASETS.items()
    }
    return [silver.BronzeSource(path, category) for category, path in paths.items()]


def bronze(spark: SparkSession, data_dir: str) -> dict[silver.BronzeSource, DataFrame]:
    """Read the general and research bronze tables, keyed by source."""
    return silver.read_sources(spark, bronze_sources(spark, data_dir))


def read_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all bronze payment rows, conformed to a common schema."""
    return silver.conform_all(bronze(spark, data_dir))


def read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all bronze payment rows, cleansed and cast to their target types."""
    return silver.cleanse(read_conformed(spark, data_dir))


def accepted(spark: SparkSession, data_dir: str) -> str:
    """Return ``data_dir`` for reports that read bronze directly. Raise if bronze contains rows from a rejected run."""
    lakehouse = _resolve_settings(data_dir).lakehouse
    for notice in Location(spark, lakehouse.failure_notices).entries():
        tables = (
            Table(spark, table_path(spark, data_dir, dataset.table))
            for dataset in DATASETS.values()
        )
        if (
            any(tbl.has_label(notice.name) for tbl in tables)
            and RunLog(spark, lakehouse, notice.name).failed_gates
        ):
            raise RunRejectedError(
                f"This report reads bronze, which holds the rows of the rejected run {notice.name}"
            )
    return data_dir


def read_latest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive silver payments from the current bronze data, without applying the quality gates."""
    return silver.get_current_payments(read_versions(spark, data_dir))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published silver payments if ``data_dir`` is a lakehouse; otherwise derive them from bronze."""
    published = _resolve_published_star(spark, data_dir)
    return published.payments if published else read_latest_payments(spark, data_dir)


def read_payment_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read selected columns of ``payments``, which is cheaper than deriving every column from bronze."""
    published = _resolve_published_star(spark, data_dir)
    return (
        published.payments.select(*columns)
        if published
        else silver.get_current_payment_columns(read_versions(spark, data_dir), columns)
    )


def star(spark: SparkSession, data_dir: str) -> Mapping[str, DataFrame]:
    """Read the published star schema tables if ``data_dir`` is a lakehouse; otherwise derive them from bronze."""
    if published := _resolve_published_star(spark, data_dir):
        return published.tables
    payments_df = read_latest_payments(spark, data_dir)
    return {name: entity.build(payments_df) for name, entity in ENTITIES.items()}


def new_lakehouse(spark: SparkSession) -> Lakehouse:
    """Return an empty lakehouse in the shared temp directory."""
    return Lakehouse.under(make_temp_path(spark, "lakehouse"))


def lakehouse_with_silver(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse and build its silver table from the bronze tables in ``data_dir``."""
    lakehouse = new_lakehouse(spark)
    silver.build_silver(
        spark, bronze_sources(spark, data_dir), lakehouse.silver_payments, RUN_ID
    )
    return lakehouse


def lakehouse_with_star(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse with a silver table, then build and publish its star schema."""
    lakehouse = lakehouse_with_silver(spark, data_dir)
    gold.build_star(
        spark,
        lakehouse.silver_payments,
        lakehouse.star(RUN_ID),
        RUN_ID,
        compact_tables=False,
    )
    gold.publish_star(
        spark, lakehouse.gold, lakehouse.star(RUN_ID), RUN_ID, lakehouse.silver_payments
    )
    return lakehouse


def _resolve_settings(data_dir: str) -> Settings:
    return (
        Settings.load(data_dir)
        if data_dir.endswith(".toml")
        else Settings(source=data_dir, root=data_dir)
    )


def _resolve_published_star(
    spark: SparkSession, data_dir: str
) -> gold.PublishedStar | None:
    """Return the published star schema, or None outside a lakehouse. Raise if the lakehouse has no accepted run."""
    lakehouse = _resolve_settings(data_dir).lakehouse
    return (
        gold.get_published_star(spark, lakehouse.gold)
        if Location(spark, lakehouse.bronze).exists()
        else None
    )
