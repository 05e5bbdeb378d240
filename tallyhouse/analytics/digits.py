"""Benford's law first-digit test, for detecting amounts that are fabricated or structured to stay under a limit."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.star import manufacturer_key

BENFORD_PROPORTIONS = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}

# Maximum mean absolute deviation for each conformity level (Nigrini, "Benford's Law", 2012).
CONFORMITY_THRESHOLDS = {"close": 0.006, "acceptable": 0.012, "marginal": 0.015}


def first_digit_test(payments: DataFrame, significance: float = 0.01) -> DataFrame:
    """Compare the first significant digits of each manufacturer's positive amounts with the Benford distribution.

    Small samples can deviate widely by chance, so the result includes a G-test ``p_value``. A deviation above
    the conformity thresholds is ``nonconforming`` if ``p_value`` is below ``significance``, and ``within_chance``
    otherwise. ``untested_payments`` counts payments without a positive amount; the statistics are null for
    manufacturers that have only such payments.
    """
    first_digit = F.when(
        F.col("amount_usd") > 0,
        F.regexp_substr(F.col("amount_usd").cast("string"), F.lit("[1-9]")),
    )
    digit_counts = (
        payments.withColumn("digit", first_digit)
        .groupBy(manufacturer_key())
        .agg(
            F.count("digit").alias("payments"),
            F.count_if(F.isnull("digit")).alias("untested_payments"),
            *[
                F.count_if(F.col("digit") == str(digit)).alias(f"digit_{digit}")
                for digit in BENFORD_PROPORTIONS
            ],
        )
    )
    observed = {
        digit: F.try_divide(f"digit_{digit}", "payments")
        for digit in BENFORD_PROPORTIONS
    }
    deviations = {
        digit: observed[digit] - expected
        for digit, expected in BENFORD_PROPORTIONS.items()
    }
    max_excess = F.greatest(
        *[
            F.struct(deviation.alias("share"), F.lit(digit).alias("digit"))
            for digit, deviation in deviations.items()
        ]
    )
    half_g = sum(
        F.zeroifnull(F.col(f"digit_{digit}") * F.log(observed[digit] / expected))
        for digit, expected in BENFORD_PROPORTIONS.items()
    )
    # Chi-squared survival function, which has a closed form for eight degrees of freedom.
    p_value = F.exp(-F.col("half_g")) * sum(
        F.pow("half_g", power) / math.factorial(power) for power in range(4)
    )
    is_tested = F.col("payments") > 0
    stats = digit_counts.withColumn("half_g", F.when(is_tested, half_g)).select(
        "manufacturer_key",
        "payments",
        "untested_payments",
        (sum(map(F.abs, deviations.values())) / len(deviations)).alias(
            "mean_deviation"
        ),
        p_value.alias("p_value"),
        F.when(is_tested, max_excess["digit"]).alias("excess_digit"),
        max_excess["share"].alias("excess_share"),
    )
    conformity_labels = [
        F.when(F.col("mean_deviation") <= threshold, name)
        for name, threshold in CONFORMITY_THRESHOLDS.items()
    ]
    fallback_label = F.when(F.col("p_value") < significance, "nonconforming").when(
        is_tested, "within_chance"
    )
    return stats.withColumn(
        "conformity", F.coalesce(*conformity_labels, fallback_label)
    )
