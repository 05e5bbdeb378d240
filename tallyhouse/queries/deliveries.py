"""Queries for config-driven ingestion of another data provider's extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.commands import refresh_all
from tallyhouse.datasets import OWNERSHIP, Dataset
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import lookup, measure_with_join_hint, union_by_name
from tallyhouse.plans import bronze, gold
from tallyhouse.plans.landing import LandingScope
from tallyhouse.plans.star import FACT
from tallyhouse.queries import inputs
from tallyhouse.settings import Settings
from tallyhouse.sources.folders import Folder, open_folder
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import make_temp_path, map_concurrently

SENDER_SETTINGS = {
    "extracts": {
        "RSRCH": {"delimiter": "|"},
        "OWNRSHP": {
            "header": False,
            "schema": dict.fromkeys(OWNERSHIP.columns, "string")
            | {"value_of_interest": "decimal(18,2)"},
        },
    },
    "silver_sources": {"GNRL": "GENERAL", "RSRCH": "RESEARCH"},
    "partition_by": dict.fromkeys(
        ["silver", "gold"], ["payment_category", "region", "program_year"]
    ),
    "enforce": False,
}


def bronze_source_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load another provider's extracts into bronze using each dataset's file layout, and profile every column."""
    settings = _build_sender_settings(spark, data_dir)
    lakehouse = settings.lakehouse
    source = open_folder(spark, settings.source)

    def load_dataset(code: str) -> tuple[Folder, Dataset, DataFrame]:
        dataset = settings.dataset(code)
        files = source.where(LandingScope([code]).covers())
        table = Table(spark, lakehouse.bronze_table(dataset))
        bronze.load_bronze(
            files, dataset, table.path, lakehouse.quarantine, inputs.RUN_ID
        )
        return files, dataset, table.read()

    load_results = map_concurrently(spark, load_dataset, settings.datasets)
    quarantined = bronze.read_quarantine(spark, lakehouse.quarantine)
    return union_by_name(
        bronze.profile_columns(*result, quarantined) for result in load_results
    )


def lakehouse_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lakehouse for another provider from settings alone, and aggregate its facts by manufacturer state."""
    settings = _build_sender_settings(spark, data_dir)
    refresh_all(spark, settings, inputs.RUN_ID)

    published = gold.get_published_star(spark, settings.lakehouse.gold)
    states = measure_with_join_hint(
        published.tables["dim_manufacturer"].select(
            "manufacturer_sk", "manufacturer_state"
        )
    )
    facts = lookup(published.tables[FACT], states, ["manufacturer_sk"])
    return facts.groupBy("payment_category", "program_year", "manufacturer_state").agg(
        F.count("*").alias("payments"),
        F.count_distinct("manufacturer_sk").alias("manufacturers"),
        F.count_distinct("recipient_sk").alias("recipients"),
        total().alias("total_usd"),
        F.lit(
            ",".join(Table(spark, f"{published.path}/{FACT}").layout().partition_by)
        ).alias("partitioned_by"),
    )


def _build_sender_settings(spark: SparkSession, data_dir: str) -> Settings:
    source = inputs.table_path(spark, data_dir, "delivery_lines")
    return Settings.of(
        {
            **SENDER_SETTINGS,
            "source": source,
            "root": make_temp_path(spark, "lakehouse"),
        }
    )
