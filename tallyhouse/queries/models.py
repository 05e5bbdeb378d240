"""Queries that train, save and apply models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.payments import has_positive_amount, null_as_false
from tallyhouse.models import amounts, natures, segments
from tallyhouse.plans.silver import is_research
from tallyhouse.queries import inputs
from tallyhouse.workspace import materialize, make_temp_path

TRAINING_YEAR = 2024


def recipient_peer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recipients into up to six segments by payment behaviour."""
    features_df = segments.build_recipient_features(inputs.payments(spark, data_dir))
    return segments.segment_recipients(features_df, make_temp_path(spark, "segments"))


def expected_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an amount model on 2024 payments and return predictions and residuals for 2025."""
    payments = _prepare_examples(inputs.payments(spark, data_dir), *amounts.FEATURES)
    year = F.col("program_year")
    model = amounts.fit_amount_model(
        payments.where(year == TRAINING_YEAR), make_temp_path(spark, "amount-model")
    )
    predictions_df = amounts.with_expected_amounts(
        payments.where(year == TRAINING_YEAR + 1), model
    )
    return predictions_df.select(
        "payment_id", "amount_usd", "expected_log_amount", "residual"
    )


def nature_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled 2024 general payments and predict the nature of the remaining general payments."""
    general_df = inputs.payments(spark, data_dir).where(~is_research())
    payments = _prepare_examples(
        general_df, "nature_of_payment", "form_of_payment", "recipient_type"
    )
    is_training = (
        null_as_false(F.col("program_year") == TRAINING_YEAR)
        & F.col("nature_of_payment").isNotNull()
    )
    rules = natures.fit_nature_rules(
        payments.where(is_training), make_temp_path(spark, "nature-rules")
    )
    predictions_df = natures.with_predicted_natures(payments.where(~is_training), rules)
    return predictions_df.selectExpr(
        "payment_id",
        "nature_of_payment as reported_nature",
        "predicted_nature",
        "confidence",
    )


def _prepare_examples(payments: DataFrame, *feature_cols: str) -> DataFrame:
    """Filter to payments with an ID and a positive amount, and materialize them for both training and inference."""
    valid_df = payments.where(has_positive_amount()).dropna(subset=["payment_id"])
    return materialize(
        valid_df.select("payment_id", "program_year", "amount_usd", *feature_cols),
        "examples",
    )
