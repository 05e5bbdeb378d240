"""Predict a payment's nature from its amount, form and recipient type.

The model is a table of rules such as "of the 412 cash payments to physicians between 1,097 and 1,808
dollars, 44 percent were consulting fees". Each prediction uses the most specific matching rule
with sufficient support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.payments import has_positive_amount
from tallyhouse.functions.text import fold_case
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.tables import Table

# Width of each amount bucket on the natural log scale.
BAND_WIDTH = 0.5
MIN_RULE_PAYMENTS = 5

# Each rule uses a prefix of these features; ``ignored`` is the number it omits.
FEATURES = ("form", "amount_band", "kind_of_recipient")


def fit_nature_rules(training_df: DataFrame, model_path: str) -> DataFrame:
    """Fit, save and return the rules, each with its most frequent nature and that nature's probability."""
    labelled_df = _with_features(
        training_df.where(has_positive_amount()).dropna(subset=["nature_of_payment"])
    )
    counts_df = labelled_df.groupBy("nature_of_payment", *FEATURES).agg(
        F.count("*").alias("votes")
    )
    grouping_sets = [
        ["nature_of_payment", *FEATURES[:num_features]]
        for num_features in range(len(FEATURES) + 1)
    ]
    rollup_df = counts_df.groupingSets(
        grouping_sets, "nature_of_payment", *FEATURES
    ).agg(F.bit_count(F.grouping_id()).alias("ignored"), F.sum("votes").alias("votes"))

    # A pseudo-count of one in the denominator keeps a small single-class rule from reaching full confidence.
    rules_df = rollup_df.groupBy("ignored", *FEATURES).agg(
        F.exp(F.col("amount_band") * BAND_WIDTH).alias("from_usd"),
        F.exp((F.col("amount_band") + 1) * BAND_WIDTH).alias("below_usd"),
        F.sum("votes").alias("payments"),
        F.min_by(
            "nature_of_payment", F.struct(-F.col("votes"), "nature_of_payment")
        ).alias("predicted_nature"),
        (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
    )
    model_table = Table(training_df.sparkSession, model_path)
    model_table.write(
        rules_df.where(
            (F.col("payments") >= MIN_RULE_PAYMENTS)
            | (F.col("ignored") == len(FEATURES))
        )
    )
    return model_table.read()


def with_predicted_natures(payments_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add ``predicted_nature`` and ``confidence``; both are null if there are no rules."""
    prediction = F.struct("predicted_nature", "confidence")
    matched_df = _with_features(payments_df)
    prediction_cols = []
    for num_ignored in range(len(FEATURES)):
        join_keys = FEATURES[: len(FEATURES) - num_ignored]
        prediction_cols.append(f"_verdict_{num_ignored}")
        level_rules_df = rules_df.where(F.col("ignored") == num_ignored).select(
            *join_keys, prediction.alias(prediction_cols[-1])
        )
        matched_df = lookup(matched_df, level_rules_df, join_keys)

    fallback_rule = rules_df.where(F.col("ignored") == len(FEATURES)).first()
    return matched_df.select(
        *payments_df.columns,
        *[
            F.coalesce(
                F.coalesce(*prediction_cols)[name],
                F.lit(fallback_rule and fallback_rule[name]),
            ).alias(name)
            for name in ("predicted_nature", "confidence")
        ],
    )


def _with_features(payments_df: DataFrame) -> DataFrame:
    feature_exprs = (
        fold_case("form_of_payment"),
        F.floor(F.log("amount_usd") / BAND_WIDTH),
        fold_case("recipient_type"),
    )
    return payments_df.withColumns(dict(zip(FEATURES, feature_exprs, strict=True)))
