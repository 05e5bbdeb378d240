"""Sketch-based estimates that use bounded memory per group, regardless of group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import MONEY_TYPE
from tallyhouse.functions.payments import has_known_recipient
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.star import manufacturer_key
from tallyhouse.workspace import materialize_and_measure

QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}

# An estimate's rank error is at most the group size divided by this value.
RANK_ACCURACY = 5000

# The quantile sketch stores doubles, which only preserve cent precision below this dollar amount.
_DOUBLE_PRECISION_LIMIT = 1e13


def estimate_distinct_recipients(payments: DataFrame) -> DataFrame:
    """Estimate distinct recipients over a cube of manufacturer and year, where a null dimension means "all".

    HLL sketches are built once at the finest grain and merged for the other levels.
    """
    sketches = (
        payments.where(has_known_recipient())
        .select(manufacturer_key(), "program_year", "recipient_key")
        .dropna()
        .groupBy("manufacturer_key", "program_year")
        .agg(
            F.count("*").alias("payments"),
            distinct_sketch(F.col("recipient_key")).alias("sketch"),
        )
    )
    return sketches.cube("manufacturer_key", "program_year").agg(
        F.sum("payments").alias("payments"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_recipients"),
    )


def estimate_amount_percentiles(payments: DataFrame) -> DataFrame:
    """Return the exact min and max amounts and approximate ``QUANTILES`` per nature of payment and year."""
    group_keys = ["nature_of_payment", "program_year"]
    amounts = payments.select(*group_keys, "amount_usd").dropna(subset=["amount_usd"])
    as_double = F.col("amount_usd").cast("double")
    quantiles = F.percentile_approx(as_double, list(QUANTILES.values()), RANK_ACCURACY)
    stats = amounts.groupBy(group_keys).agg(
        F.count("*").alias("payments"),
        F.min("amount_usd").alias("min_usd"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        F.max("amount_usd").alias("max_usd"),
    )
    precision_loss_count = F.count_if(
        F.greatest(*map(F.abs, QUANTILES)) >= _DOUBLE_PRECISION_LIMIT
    )
    estimates, metrics = materialize_and_measure(
        stats, "percentiles", lost_cents=precision_loss_count
    )
    if not metrics["lost_cents"]:
        return estimates.withColumns(
            {name: F.col(name).cast(MONEY_TYPE) for name in QUANTILES}
        )

    # In the rare case of precision loss, a second pass recovers the exact decimal amount for each estimate.
    exact_amounts = [
        F.min(F.when(as_double == F.col(name), F.col("amount_usd"))).alias(name)
        for name in QUANTILES
    ]
    exact_columns = [name for name in estimates.columns if name not in QUANTILES]
    return (
        lookup(amounts, estimates, group_keys)
        .groupBy(exact_columns)
        .agg(*exact_amounts)
        .select(estimates.columns)
    )
