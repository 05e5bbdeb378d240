"""Estimate a payment's expected amount from its nature, form and recipient.

The expected log amount is a global mean plus one effect per feature. The effects are fitted
sequentially, each to the residuals of the previous ones, and stored as a table that reads
like "consulting fees are 40 times the overall level, and in this specialty 1.3 times that".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.payments import has_positive_amount
from tallyhouse.functions.text import fold_case
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.sources.reports import create_report_df
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import materialize, materialize_and_measure

FEATURES = (
    "nature_of_payment",
    "recipient_type",
    "form_of_payment",
    "recipient_specialty",
)
OVERALL = "overall"

# Pseudo-count of zero-effect payments per feature value, which shrinks the effects of rare values toward zero.
PRIOR_PAYMENTS = 2


def fit_amount_model(training_df: DataFrame, model_path: str) -> DataFrame:
    """Fit, save and return the model: ``feature``, ``value``, ``payments``, ``log_effect`` and ``factor``.

    Payments are aggregated once per feature combination, and all fitting uses those aggregates.
    """
    spark = training_df.sparkSession
    combinations_df = (
        training_df.where(has_positive_amount())
        .groupBy(*[fold_case(feature).alias(feature) for feature in FEATURES])
        .agg(
            F.count("*").alias("payments"),
            F.sum(F.log("amount_usd")).alias("unexplained"),
        )
    )
    mean = F.sum("unexplained") / F.sum("payments")
    residuals_df, metrics = materialize_and_measure(
        combinations_df, "amount-cells", payments=F.sum("payments"), mean=mean
    )
    intercept_rows = (
        [(OVERALL, None, metrics["payments"], metrics["mean"])]
        if metrics["payments"]
        else []
    )
    model_dfs = [
        create_report_df(
            spark,
            intercept_rows,
            "feature string, value string, payments bigint, log_effect double",
        )
    ]

    residual = F.col("unexplained") - F.col("payments") * F.col("log_effect")
    residuals_df = residuals_df.withColumn("log_effect", F.lit(metrics["mean"]))
    for feature in FEATURES:
        residuals_df = residuals_df.withColumn("unexplained", residual).drop(
            "log_effect"
        )
        effects_df = residuals_df.groupBy(feature).agg(
            F.sum("payments").alias("payments"),
            (F.sum("unexplained") / (F.sum("payments") + PRIOR_PAYMENTS)).alias(
                "log_effect"
            ),
        )
        effects_df = materialize(effects_df, "effects")
        residuals_df = lookup(residuals_df, effects_df.drop("payments"), [feature])
        model_dfs.append(
            effects_df.withColumnRenamed(feature, "value").withColumn(
                "feature", F.lit(feature)
            )
        )

    model_table = Table(spark, model_path)
    model_table.write(
        union_by_name(model_dfs).withColumn("factor", F.exp("log_effect"))
    )
    return model_table.read()


def with_expected_amounts(payments_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``expected_log_amount`` and ``residual``. An unseen value has no effect; an empty model gives null."""
    intercept_row = model_df.where(F.col("feature") == OVERALL).first()
    scored_df = payments_df.withColumn(
        "expected_log_amount",
        F.lit(intercept_row and intercept_row.log_effect).cast("double"),
    )
    for feature in FEATURES:
        effects_df = model_df.where(F.col("feature") == feature).select(
            "value", "log_effect"
        )
        scored_df = (
            lookup(
                scored_df.withColumn("value", fold_case(feature)), effects_df, ["value"]
            )
            .withColumn(
                "expected_log_amount",
                F.col("expected_log_amount") + F.coalesce("log_effect", F.lit(0.0)),
            )
            .drop("value", "log_effect")
        )
    return scored_df.withColumn(
        "residual", F.log("amount_usd") - F.col("expected_log_amount")
    )
