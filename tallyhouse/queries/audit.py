"""Audit analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import audit, digits, sampling
from tallyhouse.datasets import INVESTIGATOR_COLUMNS, OWNERSHIP
from tallyhouse.plans.ownership import get_current_interests
from tallyhouse.plans.silver import is_research, payments_with_study
from tallyhouse.plans.star import get_latest_attributes
from tallyhouse.queries import inputs
from tallyhouse.workspace import materialize

SAMPLE_UNITS = 60

_AUDIT_COLUMNS = (
    "payment_id",
    "payment_category",
    "program_year",
    "payment_date",
    "amount_usd",
    "nature_of_payment",
    "recipient_key",
    "recipient_specialty",
    "manufacturer_name_norm",
    *INVESTIGATOR_COLUMNS,
)


def round_amount_period_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with round amounts or dated at the end of a month or quarter."""
    return audit.find_round_or_month_end_payments(inputs.payments(spark, data_dir))


def specialty_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipients whose annual speaking and consulting income is a high outlier for their specialty."""
    payments = inputs.payments(spark, data_dir)
    return audit.find_specialty_outliers(
        payments, get_latest_attributes(payments, ["specialty"])
    )


def suspected_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate payments reported under different ids."""
    return audit.find_duplicate_payments(inputs.payments(spark, data_dir))


def recipient_spend_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak 30-day window of speaking and consulting spend for each recipient-manufacturer pair."""
    return audit.find_peak_spend_periods(inputs.payments(spark, data_dir))


def ownership_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipients paid by a manufacturer in which they hold an ownership interest in the same year."""
    return audit.find_payments_to_owners(
        inputs.payments(spark, data_dir), _read_interests(spark, data_dir)
    )


def investigator_sponsor_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fees paid to investigators within 90 days of research funding from the same manufacturer."""
    payments = _payments_with_study(spark, data_dir)
    return audit.find_investigator_fees(payments, payments.where(is_research()))


def recipient_review_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flagged recipients by review priority and list the audit tests that flagged each one."""
    payments = materialize(_payments_with_study(spark, data_dir), "payments")
    specialties = get_latest_attributes(payments, ["specialty"])
    return audit.rank_recipients_for_review(
        payments,
        specialties,
        payments.where(is_research()),
        _read_interests(spark, data_dir),
    )


def first_digit_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the first digits of each manufacturer's amounts for conformity to Benford's law."""
    return digits.first_digit_test(inputs.payments(spark, data_dir))


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible audit sample of each year's payments, with probability proportional to amount."""
    return sampling.sample_monetary_units(
        inputs.payments(spark, data_dir), SAMPLE_UNITS, seed=inputs.RUN_ID
    )


def _payments_with_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments_with_study(
        inputs.bronze(spark, inputs.accepted(spark, data_dir)), _AUDIT_COLUMNS
    )


def _read_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_interests(
        inputs.table(spark, inputs.accepted(spark, data_dir), OWNERSHIP.table)
    )
