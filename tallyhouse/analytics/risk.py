"""Payment risk scoring based on five explainable rules.

Findings must be explainable to the auditee, so a score is simply the sum of the points for the
rules a payment triggers, and each triggered rule records its evidence. Scores are stored in a
separate fact table partitioned by rules version, so the method can be changed and rerun without
modifying the payment fact table or earlier scores.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.money import as_total, total
from tallyhouse.functions.payments import (
    has_known_recipient,
    has_positive_amount,
    is_high_scrutiny,
    is_month_end,
    is_round_amount,
)
from tallyhouse.functions.text import yes_no
from tallyhouse.operators.joins import (
    can_broadcast,
    estimate_size_bytes,
    lookup,
    with_join_hint,
    union_by_name,
)
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.operators.sieve import split_duplicate_candidates, sieved
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import materialize, materialize_and_measure, map_concurrently

# Columns required for scoring. Available in both silver and the stored star schema's payments.
RISK_INPUTS = (
    "payment_id",
    "recipient_key",
    "manufacturer_name_norm",
    "nature_of_payment",
    "program_year",
    "payment_date",
    "amount_usd",
    "dispute_indicator",
    "delay_in_publication",
)


@dataclass(frozen=True)
class RiskPolicy:
    """Thresholds for one version of the rules. Use a new ``version`` for any change."""

    version: str = "v1"
    unusual_deviations: float = 3.0
    min_comparable_payments: int = 30
    heavy_yearly_fees_usd: int = 25_000
    medium_from: int = 20
    high_from: int = 40

    def __post_init__(self) -> None:
        if not re.fullmatch(r"(?!_)[\w.-]{1,64}", self.version, re.ASCII):
            raise ValueError(
                f"A version names a folder, so it must be a plain word, not {self.version!r}"
            )


@dataclass(frozen=True)
class Rule:
    """A scoring rule with its points, trigger condition and evidence columns."""

    name: str
    points: int
    trips: Column
    evidence: tuple[str, ...]


def rules(policy: RiskPolicy) -> list[Rule]:
    """Return the five scoring rules, whose points sum to 100."""
    is_unusual = (F.col("deviations") >= policy.unusual_deviations) & (
        F.col("comparable_payments") >= policy.min_comparable_payments
    )
    is_disputed_or_delayed = yes_no("dispute_indicator") | yes_no(
        "delay_in_publication"
    )
    return [
        Rule(
            "unusual_amount",
            30,
            is_unusual,
            ("typical_usd", "deviations", "comparable_payments"),
        ),
        Rule(
            "repeated_payment",
            25,
            F.col("same_day_copies").isNotNull(),
            ("same_day_copies", "payment_date"),
        ),
        Rule(
            "heavy_fees",
            20,
            is_high_scrutiny() & F.col("yearly_fees_usd").isNotNull(),
            ("yearly_fees_usd",),
        ),
        Rule(
            "round_at_period_end",
            15,
            is_round_amount() & is_month_end(),
            ("amount_usd", "payment_date"),
        ),
        Rule(
            "disputed_or_delayed",
            10,
            is_disputed_or_delayed,
            ("dispute_indicator", "delay_in_publication"),
        ),
    ]


def materialize_scoring_inputs(payments: DataFrame) -> DataFrame:
    """Materialize ``RISK_INPUTS``. Use when ``payments`` is expensive to compute, since scoring reads it repeatedly."""
    return materialize(payments.select(*RISK_INPUTS), "payments")


def score_payments(payments: DataFrame, policy: RiskPolicy = RiskPolicy()) -> DataFrame:
    """Return one row per payment with its surrogate keys, score, risk band, triggered rules and JSON evidence."""
    risk_rules = rules(policy)
    score = sum(F.when(rule.trips, rule.points).otherwise(0) for rule in risk_rules)
    points = F.col("risk_score")
    band = F.when(points >= policy.high_from, "high").when(
        points >= policy.medium_from, "medium"
    )
    evidence = F.struct(
        *[
            F.when(rule.trips, F.struct(*rule.evidence)).alias(rule.name)
            for rule in risk_rules
        ]
    )
    return (
        _with_context(payments, policy)
        .withColumn("risk_score", score)
        .select(
            "payment_id",
            surrogate_key("recipient_key").alias("recipient_sk"),
            surrogate_key("manufacturer_name_norm").alias("manufacturer_sk"),
            "program_year",
            "amount_usd",
            F.lit(policy.version).alias("rules_version"),
            "risk_score",
            band.when(points > 0, "low").otherwise("none").alias("risk_band"),
            F.concat_ws(
                ",", *[F.when(rule.trips, rule.name) for rule in risk_rules]
            ).alias("rules_tripped"),
            F.when(points > 0, F.to_json(evidence, {"ignoreNullFields": "true"})).alias(
                "evidence"
            ),
        )
    )


def store_risk_scores(
    payments: DataFrame,
    target_path: str,
    run_id: str,
    policy: RiskPolicy = RiskPolicy(),
) -> int:
    """Score payments, overwrite only the partition for the policy's version, and return the row count."""
    table = Table(payments.sparkSession, target_path)
    scores = score_payments(payments, policy).withColumn("run_id", F.lit(run_id))
    staged = table.draft(scores, ["rules_version"])
    table.append(staged, instead_of=[f"rules_version={policy.version}"])
    return staged.rows


def rank_manufacturers(scores: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Rank manufacturers per year by ``exposure_usd``, the sum of absolute amounts weighted by ``risk_score / 100``.

    ``scores`` must contain a single rules version; ``manufacturers`` maps ``manufacturer_sk`` to ``manufacturer_key``.
    """
    measures = {
        "payments": F.count("*"),
        "flagged_payments": F.count_if(F.col("risk_score") > 0),
        "high_risk_payments": F.count_if(F.col("risk_band") == "high"),
        "total_usd": total(),
        "exposure_usd": as_total(
            F.sum(F.abs("amount_usd") * F.col("risk_score")) / 100
        ),
    }
    totals = scores.groupBy("manufacturer_sk", "program_year").agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    enriched = lookup(
        totals,
        manufacturers.select("manufacturer_sk", "manufacturer_key"),
        ["manufacturer_sk"],
    )
    order_by = [F.desc("exposure_usd"), "manufacturer_key"]
    ranked = with_running_sums(enriched, ["program_year"], order_by, {"rows": F.lit(1)})
    return ranked.select(
        "program_year",
        F.col("rows_so_far").alias("risk_rank"),
        "manufacturer_key",
        *measures,
    )


def compute_band_migration(
    scores: DataFrame, old_version: str, new_version: str
) -> DataFrame:
    """Return payment counts and totals by old and new risk band. A band is null if that version lacks the payment."""

    def band_for_version(version: str) -> Column:
        return F.max(F.when(F.col("rules_version") == version, F.col("risk_band")))

    payments = (
        scores.where(F.col("rules_version").isin(old_version, new_version))
        .groupBy("payment_id")
        .agg(
            band_for_version(old_version).alias("old_band"),
            band_for_version(new_version).alias("new_band"),
            F.max_by("amount_usd", F.col("rules_version") == new_version).alias(
                "amount_usd"
            ),
        )
    )
    return payments.groupBy("old_band", "new_band").agg(
        F.count("*").alias("payments"), total().alias("total_usd")
    )


def _with_context(payments: DataFrame, policy: RiskPolicy) -> DataFrame:
    """Enrich payments with the group-level aggregates that the rules need.

    Duplicate counts and fee totals are joined back only for groups that trigger a rule, so the joins
    rarely need to shuffle the payments.
    """
    relationship_keys = ["recipient_key", "manufacturer_name_norm"]
    eligible = payments.where(has_known_recipient() & has_positive_amount()).dropna(
        subset=relationship_keys
    )

    duplicate_keys = [
        *relationship_keys,
        "nature_of_payment",
        "amount_usd",
        "payment_date",
    ]
    duplicate_candidates, _ = split_duplicate_candidates(
        eligible.dropna(subset=["payment_date"]), duplicate_keys
    )
    duplicate_counts = duplicate_candidates.groupBy(duplicate_keys).agg(
        F.count("*").alias("same_day_copies")
    )
    yearly_keys = [*relationship_keys, "program_year"]
    fees = (
        eligible.where(is_high_scrutiny())
        .groupBy(yearly_keys)
        .agg(total().alias("yearly_fees_usd"))
        .dropna()
    )

    # Amounts have a long tail, so they are compared on a logarithmic scale.
    log_amount = F.log("amount_usd")
    baseline_keys = ["nature_of_payment", "program_year"]
    baselines = payments.groupBy(baseline_keys).agg(
        F.count(log_amount).alias("comparable_payments"),
        F.avg(log_amount).alias("log_mean"),
        F.round(F.stddev_pop(log_amount), 9).alias("log_deviation"),
        F.round(F.exp(F.avg(log_amount)), 2).alias("typical_usd"),
    )

    lookup_tables = [
        baselines,
        duplicate_counts.where(F.col("same_day_copies") > 1),
        fees.where(F.col("yearly_fees_usd") >= policy.heavy_yearly_fees_usd),
    ]

    def materialize_lookup(df: DataFrame) -> tuple[DataFrame, int]:
        materialized, metrics = materialize_and_measure(
            df, "risk-context", size=estimate_size_bytes(df)
        )
        return with_join_hint(materialized, metrics["size"]), metrics["size"]

    (baselines, _), (duplicate_counts, duplicate_bytes), (fees, fee_bytes) = (
        map_concurrently(payments.sparkSession, materialize_lookup, lookup_tables)
    )
    if can_broadcast(payments.sparkSession, fee_bytes):
        payments = lookup(payments, fees, yearly_keys)
    else:
        # Most payments are not fees and cannot trigger the fee rule, so exclude them from the shuffle.
        with_fees = lookup(payments.where(is_high_scrutiny()), fees, yearly_keys)
        payments = union_by_name([with_fees, payments.where(~is_high_scrutiny())])
    if can_broadcast(payments.sparkSession, duplicate_bytes):
        payments = lookup(payments, duplicate_counts, duplicate_keys)
    else:
        # Duplicates are rare, so an approximate key prefilter keeps nearly all other payments out of the shuffle.
        prefilter = partial(
            sieved,
            payments,
            duplicate_counts.select(duplicate_keys),
            duplicate_counts.count(),
        )
        payments = union_by_name(
            [
                lookup(prefilter(), duplicate_counts, duplicate_keys),
                prefilter(held_back=True),
            ]
        )
    payments = lookup(payments, baselines, baseline_keys)
    return payments.withColumn(
        "deviations",
        F.round(F.try_divide(log_amount - F.col("log_mean"), "log_deviation"), 2),
    )
