"""Build the star schema from silver: four dimensions and the payment fact table.

Surrogate keys are hashes of business keys, so the fact and dimension tables can be built independently
without a join, and keys cited in workpapers stay stable across rebuilds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.money import total
from tallyhouse.functions.payments import (
    has_known_recipient,
    null_as_false,
    is_high_scrutiny,
    is_month_end,
)
from tallyhouse.operators.history import (
    forward_fill_daily_values,
    build_validity_periods,
)
from tallyhouse.operators.joins import lookup, measure_with_join_hint
from tallyhouse.operators.latest import get_last_non_null_values, get_latest_rows

# Maps each recipient attribute to its silver source column.
RECIPIENT_ATTRIBUTES = {
    "recipient_type": "recipient_type",
    "recipient_npi": "recipient_npi",
    "first_name": "recipient_first_name",
    "last_name": "recipient_last_name",
    "specialty": "recipient_specialty",
    "city": "recipient_city",
    "state": "recipient_state",
    "teaching_hospital_id": "teaching_hospital_id",
    "teaching_hospital_name": "teaching_hospital_name",
}
PAYMENT_ORDER = ["payment_date", "payment_id"]

# Non-key silver columns included in the fact table.
FACT_COLUMNS = (
    "payment_date",
    "program_year",
    "payment_category",
    "amount_usd",
    "number_of_payments",
    "form_of_payment",
    "related_product_indicator",
    "dispute_indicator",
    "delay_in_publication",
    "_ingest_run_id",
)


def get_latest_attributes(
    payments: DataFrame, names: Iterable[str] = RECIPIENT_ATTRIBUTES
) -> DataFrame:
    """Return the named attributes from the latest payment for each ``recipient_key``."""
    return get_latest_rows(
        _select_recipient_attributes(payments, names), ["recipient_key"], PAYMENT_ORDER
    ).drop(*PAYMENT_ORDER)


def dim_recipient(payments: DataFrame) -> DataFrame:
    """Build one row per recipient, with attributes from its latest payment."""
    latest_df = get_latest_attributes(payments)
    columns: list[Column | str] = ["recipient_key", *RECIPIENT_ATTRIBUTES]
    columns.insert(
        columns.index("last_name") + 1,
        F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
    )
    return _with_surrogate_key(
        latest_df.select(*columns, recipient_class()), "recipient_sk", "recipient_key"
    )


def dim_manufacturer(payments: DataFrame) -> DataFrame:
    """Build one row per normalised name, since manufacturer ids change. Each attribute takes its maximum value."""
    attributes = [
        F.max(name).alias(name)
        for name in ("manufacturer_name", "manufacturer_id", "manufacturer_state")
    ]
    manufacturers_df = payments.groupBy(manufacturer_key()).agg(*attributes)
    return _with_surrogate_key(manufacturers_df, "manufacturer_sk", "manufacturer_key")


def dim_nature(payments: DataFrame) -> DataFrame:
    """Build one row per reported nature of payment, flagging speaking and consulting as high scrutiny."""
    natures_df = payments.select("nature_of_payment").dropna().distinct()
    return _with_surrogate_key(
        natures_df.withColumn("is_high_scrutiny", is_high_scrutiny()),
        "nature_sk",
        "nature_of_payment",
    )


def dim_date(payments: DataFrame) -> DataFrame:
    """Build one row per day from the first payment date to the last, so that time series have no gaps."""
    date_range_df = payments.agg(
        F.sequence(F.min("payment_date"), F.max("payment_date")).alias("days")
    )
    calendar_df = date_range_df.select(F.explode("days").alias("date")).withColumns(
        {
            "calendar_year": F.year("date"),
            "calendar_quarter": F.quarter("date"),
            "calendar_month": F.month("date"),
            "month_name": F.date_format("date", "MMMM"),
            "year_month": F.date_format("date", "yyyy-MM"),
            "day_of_month": F.day("date"),
            "day_of_week": F.dayofweek("date"),
            "day_name": F.date_format("date", "EEEE"),
            "is_month_end": is_month_end("date"),
        }
    )
    return _with_surrogate_key(calendar_df, "date_sk", "date")


def fact_payment(payments: DataFrame) -> DataFrame:
    """Build one narrow fact row per payment, with a foreign key to each dimension."""
    keys = [
        surrogate_key(dimension.silver_key).alias(dimension.surrogate_key)
        for dimension in DIMENSIONS.values()
    ]
    return payments.select("payment_id", *keys, *FACT_COLUMNS)


@dataclass(frozen=True)
class Entity:
    """A star schema table. ``key`` is its business key, populated from the silver column ``silver_key``.

    If ``rows_are_independent`` is true, each row depends only on the payments with the same key.
    """

    build: Callable[[DataFrame], DataFrame]
    key: str
    silver_key: str
    surrogate_key: str | None = None
    rows_are_independent: bool = True


DIMENSIONS = {
    "dim_recipient": Entity(
        dim_recipient, "recipient_key", "recipient_key", "recipient_sk"
    ),
    "dim_manufacturer": Entity(
        dim_manufacturer,
        "manufacturer_key",
        "manufacturer_name_norm",
        "manufacturer_sk",
    ),
    "dim_nature": Entity(
        dim_nature, "nature_of_payment", "nature_of_payment", "nature_sk"
    ),
    "dim_date": Entity(
        dim_date, "date", "payment_date", "date_sk", rows_are_independent=False
    ),
}
FACT = "fact_payment"
ENTITIES = {**DIMENSIONS, FACT: Entity(fact_payment, "payment_id", "payment_id")}


def manufacturer_key() -> Column:
    """Alias the normalised manufacturer name in silver to the column name used in gold and reports."""
    return F.col("manufacturer_name_norm").alias("manufacturer_key")


def recipient_class() -> Column:
    """Classify a recipient as a teaching hospital or an individual."""
    return F.nvl2(
        "teaching_hospital_id", F.lit("Teaching Hospital"), F.lit("Individual")
    ).alias("recipient_class")


def get_dimension_keys(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Select the surrogate key column of each dimension."""
    return {
        name: tables[name].select(dimension.surrogate_key)
        for name, dimension in DIMENSIONS.items()
    }


def denormalize_payments(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join business keys to the fact table under their silver names, so that reports can run on a stored star schema."""
    payments = tables[FACT]
    for name, dimension in DIMENSIONS.items():
        if dimension.silver_key not in FACT_COLUMNS:
            dim_df = tables[name].select(
                dimension.surrogate_key,
                F.col(dimension.key).alias(dimension.silver_key),
            )
            payments = lookup(
                payments, measure_with_join_hint(dim_df), [dimension.surrogate_key]
            )
    return payments


def get_last_known_recipients(payments: DataFrame) -> DataFrame:
    """Return the latest non-null value of each attribute per recipient, so that nulls don't overwrite known values."""
    last_known_df = get_last_non_null_values(
        _select_recipient_attributes(payments), ["recipient_key"], PAYMENT_ORDER
    )
    return _with_surrogate_key(last_known_df, "recipient_sk", "recipient_key")


def build_specialty_history(payments: DataFrame) -> DataFrame:
    """Build each known recipient's specialty history as contiguous, non-overlapping validity periods (SCD Type 2)."""
    attributes_df = _select_recipient_attributes(payments.where(has_known_recipient()))
    return build_validity_periods(
        attributes_df, ["recipient_key"], "payment_date", "specialty", "payment_id"
    )


def with_specialty_as_of(payments: DataFrame) -> DataFrame:
    """Add the recipient's specialty as of the payment date, along with their current specialty."""
    known_df = payments.where(has_known_recipient())
    daily_df = forward_fill_daily_values(
        known_df, ["recipient_key"], "payment_date", "recipient_specialty", "payment_id"
    ).select(
        "recipient_key",
        "payment_date",
        "version_no",
        F.col("recipient_specialty").alias("specialty_at_payment"),
        F.col("current_value").alias("current_specialty"),
    )
    has_changed = null_as_false(
        F.col("specialty_at_payment") != F.col("current_specialty")
    )
    return lookup(payments, daily_df, ["recipient_key", "payment_date"]).withColumn(
        "has_changed", has_changed
    )


def build_relationship_bridge(payments: DataFrame) -> DataFrame:
    """Build a bridge table with one row per recipient-manufacturer pair that has payments."""
    pairs_df = payments.groupBy("recipient_key", manufacturer_key()).agg(
        F.count("*").alias("payments"),
        total(where=F.col("payment_category") == "GENERAL").alias("general_usd"),
        total(where=F.col("payment_category") == "RESEARCH").alias("research_usd"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
    )
    return _with_surrogate_key(
        pairs_df, "relationship_sk", "recipient_key", "manufacturer_key"
    )


def _select_recipient_attributes(
    payments: DataFrame, names: Iterable[str] = RECIPIENT_ATTRIBUTES
) -> DataFrame:
    attributes = (f"{RECIPIENT_ATTRIBUTES[name]} as {name}" for name in names)
    return payments.selectExpr("recipient_key", *PAYMENT_ORDER, *attributes)


def _with_surrogate_key(df: DataFrame, name: str, *business_key: str) -> DataFrame:
    return df.select(surrogate_key(*business_key).alias(name), "*")
