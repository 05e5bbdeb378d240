"""Audit tests over current payments, and a ranking of the recipients they flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.datasets import INVESTIGATOR_COLUMNS
from tallyhouse.functions.keys import person_key
from tallyhouse.functions.money import as_total, total
from tallyhouse.functions.payments import (
    has_known_recipient,
    has_positive_amount,
    is_high_scrutiny,
    is_month_end,
    is_round_amount,
)
from tallyhouse.operators.joins import lookup, union_by_name, with_group_aggregates
from tallyhouse.operators.ordered import with_previous_row, with_running_sums
from tallyhouse.operators.sieve import split_duplicate_candidates
from tallyhouse.plans.star import manufacturer_key
from tallyhouse.workspace import map_concurrently

RELATIONSHIP_KEYS = ["recipient_key", "manufacturer_key"]


def find_round_or_month_end_payments(payments: DataFrame) -> DataFrame:
    """Return round-amount or month-end payments, with the share of the manufacturer's payments that are both."""
    flagged = payments.select(
        "payment_id",
        "recipient_key",
        manufacturer_key(),
        "payment_date",
        "amount_usd",
        is_round_amount().alias("is_round"),
        is_month_end().alias("is_month_end"),
        (is_month_end() & (F.month("payment_date") % 3 == 0)).alias("is_quarter_end"),
    )
    rate = F.count_if(F.col("is_round") & F.col("is_month_end")) / F.count("*")
    with_rate = with_group_aggregates(
        flagged, ["manufacturer_key"], rate.alias("manufacturer_rate")
    )
    return with_rate.where(F.col("is_round") | F.col("is_month_end"))


def find_specialty_outliers(
    payments: DataFrame, recipients: DataFrame, min_peers: int = 10
) -> DataFrame:
    """Return recipients whose yearly speaking and consulting income exceeds their specialty's upper Tukey fence."""
    peer_group_keys = ["program_year", "specialty"]
    incomes = (
        payments.where(is_high_scrutiny() & has_known_recipient())
        .dropna(subset=["amount_usd", "program_year"])
        .groupBy("recipient_key", "program_year")
        .agg(total().alias("total_usd"))
        .join(recipients.select("recipient_key", "specialty").dropna(), "recipient_key")
    )
    ranked = with_running_sums(
        incomes, peer_group_keys, ["total_usd", "recipient_key"], {"peers": F.lit(1)}
    )

    def quartile(number: int) -> Column:
        is_at_quartile = F.col("peers_so_far") == F.ceil(
            F.col("peers_in_group") * number / 4
        )
        return F.max(F.when(is_at_quartile, F.col("total_usd"))).alias(f"q{number}_usd")

    with_quartiles = with_group_aggregates(
        ranked.where(F.col("peers_in_group") >= min_peers),
        peer_group_keys,
        quartile(1),
        quartile(3),
    )
    is_outlier = (F.col("total_usd") - F.col("q3_usd")) * 2 > (
        F.col("q3_usd") - F.col("q1_usd")
    ) * 3
    return with_quartiles.where(is_outlier).select(
        "recipient_key",
        *peer_group_keys,
        "total_usd",
        F.col("peers_in_group").alias("peers"),
        "q1_usd",
        "q3_usd",
    )


def find_duplicate_payments(payments: DataFrame, within_days: int = 3) -> DataFrame:
    """Return payments up to ``within_days`` after another with the same recipient, manufacturer, nature and amount."""
    duplicate_keys = [*RELATIONSHIP_KEYS, "nature_of_payment", "amount_usd"]
    order_by = ["payment_date", "payment_id"]
    eligible = (
        payments.where(has_positive_amount() & has_known_recipient())
        .withColumn("manufacturer_key", manufacturer_key())
        .select(*duplicate_keys, *order_by)
        .dropna(subset=["manufacturer_key", *order_by])
    )
    duplicate_candidates, _ = split_duplicate_candidates(eligible, duplicate_keys)
    with_previous = with_previous_row(
        duplicate_candidates, duplicate_keys, order_by
    ).select(
        "payment_id",
        F.col("previous.payment_id").alias("previous_payment_id"),
        *duplicate_keys,
        "payment_date",
        F.datediff("payment_date", "previous.payment_date").alias("days_apart"),
    )
    return with_previous.where(F.col("days_apart") <= within_days)


def find_peak_spend_periods(payments: DataFrame, period_days: int = 30) -> DataFrame:
    """Return the rolling period with the highest speaking and consulting spend per recipient and manufacturer.

    Ties go to the earliest period. Payments are pre-aggregated by day, so each window partition has at
    most one row per date.
    """
    daily_totals = (
        payments.where(
            is_high_scrutiny() & has_positive_amount() & has_known_recipient()
        )
        .groupBy("recipient_key", manufacturer_key(), "payment_date")
        .agg(F.count("*").alias("day_payments"), total().alias("day_usd"))
        .dropna()
    )
    rolling_window = (
        Window.partitionBy(RELATIONSHIP_KEYS)
        .orderBy(F.unix_date("payment_date"))
        .rangeBetween(1 - period_days, 0)
    )
    rolling_totals = daily_totals.withColumns(
        {
            "period_end": F.col("payment_date"),
            "period_payments": F.sum("day_payments").over(rolling_window),
            "period_usd": F.sum("day_usd").over(rolling_window),
        }
    )
    sort_key = F.struct(-F.col("period_usd"), "period_end")
    peak_period = F.min_by(
        F.struct("period_end", "period_payments", "period_usd"), sort_key
    )
    peaks = rolling_totals.groupBy(RELATIONSHIP_KEYS).agg(
        peak_period.alias("heaviest"), total("day_usd").alias("total_usd")
    )
    return peaks.select(*RELATIONSHIP_KEYS, "heaviest.*", "total_usd")


def find_payments_to_owners(payments: DataFrame, interests: DataFrame) -> DataFrame:
    """Return recipients paid by a manufacturer in which they hold an ownership interest that year.

    Both sides are aggregated before the join.
    """
    join_keys = [*RELATIONSHIP_KEYS, "program_year"]
    ownership_summary = interests.groupBy(join_keys).agg(
        F.count_distinct("record_id").alias("interests"),
        F.max("value_usd").alias("largest_interest_usd"),
    )
    payment_totals = payments.groupBy(
        "recipient_key", manufacturer_key(), "program_year"
    ).agg(F.count("*").alias("payments"), total().alias("total_usd"))
    return ownership_summary.join(payment_totals, join_keys)


def find_investigator_fees(
    payments: DataFrame, studies: DataFrame, within_days: int = 90
) -> DataFrame:
    """Speaking and consulting fees close in time to the same manufacturer's funding of the person's research.

    ``studies`` are research payments with their investigator columns. Fees and funding meet on a
    calendar per relationship, not payment by payment, so the work never grows with their product.
    """
    daily_keys = [*RELATIONSHIP_KEYS, "payment_date"]
    fees = payments.where(is_high_scrutiny()).select(
        "payment_id", "recipient_key", manufacturer_key(), "payment_date", "amount_usd"
    )
    investigators = F.array_distinct(F.array(*map(person_key, INVESTIGATOR_COLUMNS)))
    funding = studies.select(
        F.explode(investigators).alias("recipient_key"),
        manufacturer_key(),
        "payment_date",
        "amount_usd",
    ).withColumn("is_funding", F.lit(True))
    timeline = (
        union_by_name([funding, fees.select(daily_keys)])
        .dropna(subset=daily_keys)
        .groupBy(daily_keys)
        .agg(F.count("is_funding").alias("funded"), total().alias("funded_usd"))
        .withColumn("day", F.unix_date("payment_date"))
    )

    date_window = Window.partitionBy(RELATIONSHIP_KEYS).orderBy("day")
    centered_window = date_window.rangeBetween(-within_days, within_days)
    funding_day = F.when(F.col("funded") > 0, F.col("day"))
    days_since_funding = F.col("day") - F.max(funding_day).over(
        date_window.rangeBetween(-within_days, 0)
    )
    days_until_funding = F.min(funding_day).over(
        date_window.rangeBetween(0, within_days)
    ) - F.col("day")
    nearby_funding = timeline.select(
        *daily_keys,
        F.sum("funded").over(centered_window).alias("research_payments"),
        as_total(F.sum("funded_usd").over(centered_window)).alias("research_usd"),
        F.least(days_since_funding, days_until_funding).alias("nearest_days"),
    )
    return lookup(
        fees, nearby_funding.where(F.col("research_payments") > 0), daily_keys, "inner"
    )


def rank_recipients_for_review(
    payments: DataFrame, recipients: DataFrame, studies: DataFrame, interests: DataFrame
) -> DataFrame:
    """Rank recipients flagged by any of five audit tests, by number of tests triggered and then by total paid."""
    tests = {
        "round_month_end_payments": lambda: payments.where(
            is_round_amount() & is_month_end()
        ),
        "outlier_years": lambda: find_specialty_outliers(payments, recipients),
        "double_payments": lambda: find_duplicate_payments(payments),
        "ownership_links": lambda: find_payments_to_owners(payments, interests),
        "investigator_fees": lambda: find_investigator_fees(payments, studies),
    }

    def get_findings(test: str) -> DataFrame:
        return tests[test]().select("recipient_key", F.lit(test).alias("test"))

    signal_count = sum((F.col(test) > 0).cast("int") for test in tests)
    flagged = (
        union_by_name(
            [
                payments.select("recipient_key", "amount_usd"),
                *map_concurrently(payments.sparkSession, get_findings, tests),
            ]
        )
        .groupBy("recipient_key")
        .agg(
            *[F.count_if(F.col("test") == test).alias(test) for test in tests],
            total().alias("total_usd"),
        )
        .withColumn("signals", signal_count)
        .where(has_known_recipient() & (F.col("signals") > 0))
    )
    priority_order = [F.desc("signals"), F.desc("total_usd"), "recipient_key"]
    ranked = with_running_sums(flagged, [], priority_order, {"rows": F.lit(1)})
    return ranked.select(
        "recipient_key",
        F.col("rows_so_far").alias("review_rank"),
        "signals",
        *tests,
        "total_usd",
    )
