"""Silver layer for the ownership dataset: current ownership interests in manufacturers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.datasets import PAYER_NAME
from tallyhouse.functions.keys import person_key
from tallyhouse.functions.parsing import parse_money, parse_whole_number
from tallyhouse.functions.payments import is_deletion
from tallyhouse.functions.text import blank_to_null, normalize_company
from tallyhouse.operators.joins import semi_join
from tallyhouse.sources.tables import Table


def get_current_interests(bronze_df: DataFrame) -> DataFrame:
    """Return the non-deleted rows from each record ID's latest load, cleansed and keyed like payments."""
    valid_df = bronze_df.dropna(subset=["record_id"])
    latest_loads_df = valid_df.groupBy("record_id").agg(
        F.max("_ingest_timestamp").alias("_ingest_timestamp")
    )
    return semi_join(
        valid_df.where(~is_deletion()), latest_loads_df, latest_loads_df.columns
    ).select(
        "record_id",
        parse_whole_number(F.col("program_year")).alias("program_year"),
        person_key(blank_to_null("physician_profile_id")).alias("recipient_key"),
        normalize_company(PAYER_NAME).alias("manufacturer_key"),
        blank_to_null(PAYER_NAME).alias("manufacturer_name"),
        parse_money(F.col("total_amount_invested_usdollars")).alias("invested_usd"),
        parse_money(F.col("value_of_interest")).alias("value_usd"),
        blank_to_null("terms_of_interest").alias("terms_of_interest"),
        "_ingest_timestamp",
        "_ingest_run_id",
        "_ingest_source_file",
    )


def build_interests(spark: SparkSession, bronze_path: str, target_path: str) -> int:
    """Overwrite the silver interests table and return its row count.

    Exact duplicates are dropped; conflicting rows are all kept.
    """
    interests_df = get_current_interests(Table(spark, bronze_path).read()).distinct()
    return Table(spark, target_path).write(interests_df, ["program_year"]).rows
