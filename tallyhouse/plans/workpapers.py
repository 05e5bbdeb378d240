"""Export payments as delimited files that auditors attach to their workpapers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.parsing import MONEY_TYPE
from tallyhouse.functions.payments import is_high_scrutiny
from tallyhouse.sources.delimited import read_delimited, write_delimited

# Workpaper export schema. The manufacturer name is exported as reported, not normalised.
WORKPAPER_COLUMNS = {
    "payment_id": "string",
    "program_year": "int",
    "payment_date": "date",
    "amount_usd": MONEY_TYPE,
    "nature_of_payment": "string",
    "manufacturer_name": "string",
    "recipient_key": "string",
    "recipient_last_name": "string",
    "recipient_city": "string",
    "teaching_hospital_name": "string",
    "_ingest_source_file": "string",
}


def export_workpapers(payments: DataFrame, target_path: str) -> None:
    """Write the speaking and consulting payments from silver to a new directory."""
    write_delimited(
        payments.where(is_high_scrutiny()).select(*WORKPAPER_COLUMNS), target_path
    )


def read_workpapers(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with the workpaper schema. Values round-trip unchanged, except that empty strings become null."""
    return read_delimited(
        spark,
        path,
        ", ".join(f"{name} {dtype}" for name, dtype in WORKPAPER_COLUMNS.items()),
    )
