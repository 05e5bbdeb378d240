"""Queries that compute rule-based payment risk scores and report on the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import risk
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.plans.star import manufacturer_key
from tallyhouse.queries import inputs
from tallyhouse.sources.tables import Table

STANDARD_RULES = risk.RiskPolicy()
STRICTER_RULES = risk.RiskPolicy(
    "v2", unusual_deviations=2.5, heavy_yearly_fees_usd=10_000
)


def fact_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment against five rules and write the scores with their evidence and rule version."""
    return _materialize_scores(_scoring_inputs(spark, data_dir), STANDARD_RULES)


def manufacturer_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank manufacturers by risk-weighted spend within each year to prioritize audits."""
    payments = _scoring_inputs(spark, data_dir)
    keys_df = payments.select(manufacturer_key()).distinct()
    manufacturers_df = keys_df.withColumn(
        "manufacturer_sk", surrogate_key("manufacturer_key")
    )
    return risk.rank_manufacturers(
        _materialize_scores(payments, STANDARD_RULES), manufacturers_df
    )


def risk_rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments that would change risk band if stricter thresholds were adopted."""
    scores_df = _materialize_scores(
        _scoring_inputs(spark, data_dir), STANDARD_RULES, STRICTER_RULES
    )
    return risk.compute_band_migration(
        scores_df, STANDARD_RULES.version, STRICTER_RULES.version
    )


def _scoring_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.materialize_scoring_inputs(
        inputs.read_payment_columns(spark, data_dir, risk.RISK_INPUTS)
    )


def _materialize_scores(payments: DataFrame, *policies: risk.RiskPolicy) -> DataFrame:
    spark = payments.sparkSession
    scores_table = Table(spark, inputs.new_lakehouse(spark).risk_scores)
    for policy in policies:
        risk.store_risk_scores(payments, scores_table.path, inputs.RUN_ID, policy)
    return scores_table.read()
