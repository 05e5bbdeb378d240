"""Monetary unit sampling, for selecting payments to verify against agreements and receipts.

Each year's payments are sorted in pseudorandom order, and dollar units are sampled at a fixed interval
along the cumulative amount. Selection probability is therefore proportional to amount, and a payment at
least as large as the interval is always selected. The order depends only on the seed and the payment ids,
so the sample is reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.money import as_total
from tallyhouse.functions.payments import has_positive_amount
from tallyhouse.operators.joins import lookup, materialize_with_join_hint
from tallyhouse.plans.star import manufacturer_key
from tallyhouse.workspace import materialize

# Payments are spread evenly over 16^4 buckets by the leading hex digits of their sort hash.
_BUCKET_DIGITS = 4


def sample_monetary_units(
    payments: DataFrame, sample_size: int, seed: str
) -> DataFrame:
    """Sample ``sample_size`` monetary units per program year and return the payments that contain them.

    ``first_unit`` is the 1-based index of a payment's first sampled unit, and ``units`` is the number it
    contains. Bucket totals are computed first, so only the few buckets containing a sampled unit are sorted.
    """
    if sample_size < 1:
        raise ValueError(f"A sample needs at least one unit, not {sample_size}")
    output_columns = ["payment_id", "recipient_key", "manufacturer_key", "amount_usd"]
    positive_payments = payments.where(has_positive_amount()).withColumn(
        "manufacturer_key", manufacturer_key()
    )
    population = materialize(
        positive_payments.select("program_year", *output_columns), "population"
    )
    sort_hash = surrogate_key(F.lit(seed), "payment_id")
    bucketed = population.withColumns(
        {"place": sort_hash, "lot": sort_hash.substr(1, _BUCKET_DIGITS)}
    )

    def count_units_up_to(cumulative_usd: Column) -> Column:
        return F.call_function(
            "div",
            cumulative_usd * (2 * sample_size) + F.col("population_usd"),
            F.col("population_usd") * 2,
        )

    bucket_keys = ["program_year", "lot"]
    year_window = Window.partitionBy("program_year")
    bucket_totals = bucketed.groupBy(bucket_keys).agg(
        F.sum("amount_usd").alias("lot_usd")
    )
    bucket_offset = F.sum("lot_usd").over(year_window.orderBy("lot")) - F.col("lot_usd")
    buckets = bucket_totals.withColumns(
        {
            "lot_start": bucket_offset,
            "population_usd": as_total(F.sum("lot_usd").over(year_window)),
        }
    )
    sampled_buckets = buckets.where(
        count_units_up_to(F.col("lot_start") + F.col("lot_usd"))
        > count_units_up_to(F.col("lot_start"))
    )

    bucket_window = Window.partitionBy(bucket_keys).orderBy("place", "payment_id")
    candidates = lookup(
        bucketed,
        materialize_with_join_hint(sampled_buckets, "lots"),
        bucket_keys,
        "inner",
    )
    with_running_total = candidates.withColumn(
        "end", F.col("lot_start") + F.sum("amount_usd").over(bucket_window)
    )
    units_before = count_units_up_to(F.col("end") - F.col("amount_usd"))
    return with_running_total.select(
        "program_year",
        (units_before + 1).alias("first_unit"),
        (count_units_up_to(F.col("end")) - units_before).alias("units"),
        *output_columns,
        "population_usd",
    ).where(F.col("units") > 0)
