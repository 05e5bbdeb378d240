"""Tests for the risk rules and audit procedures, on synthetic payments designed to trigger them."""

import json

import pytest

from tallyhouse.analytics import risk
from tallyhouse.analytics.digits import first_digit_test
from tallyhouse.analytics.sampling import sample_monetary_units
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.sources.tables import Table
from tests.made_up import record, make_silver_df
from tests.support import assert_matches_sql, collect_multiset


@pytest.fixture
def payments(spark):
    normal = [record(id=f"ordinary {n}", amount=str(10 + n)) for n in range(40)]
    fee_fields = {"nature": "Consulting Fee", "person": "2"}
    suspicious = [
        record(id="huge", amount="98765"),
        *(record(id=payment_id, amount="12.34") for payment_id in ("twin 1", "twin 2")),
        record(
            id="fee 1", amount="20000", date="06/30/2024", disputed=" y", **fee_fields
        ),
        record(id="fee 2", amount="5000", **fee_fields),
        record(id="next year's fee", amount="5001", year="2025", **fee_fields),
        record(
            id="blank", amount=None, date=None, nature=None, payer=None, person=None
        ),
    ]
    return make_silver_df(spark, normal + suspicious)


def test_scores_match_reference_sql(spark, any_folder):
    scores_df = QUERIES["fact_risk_score"](spark, any_folder)
    columns = ["payment_id", "program_year", "amount_usd", "risk_score", "risk_band"]
    assert_matches_sql(
        scores_df.select(columns), any_folder, "standard_risk_scores", columns
    )


def test_each_triggered_rule_adds_points_and_records_evidence(payments):
    scores = {row.payment_id: row for row in risk.score_payments(payments).collect()}
    flagged = {
        payment_id: (row.risk_score, row.risk_band, row.rules_tripped)
        for payment_id, row in scores.items()
        if row.evidence
    }
    assert len(scores) == 47
    assert flagged == {
        "huge": (30, "medium", "unusual_amount"),
        "twin 1": (25, "medium", "repeated_payment"),
        "twin 2": (25, "medium", "repeated_payment"),
        "fee 1": (45, "high", "heavy_fees,round_at_period_end,disputed_or_delayed"),
        "fee 2": (20, "medium", "heavy_fees"),
    }
    assert json.loads(scores["fee 2"].evidence) == {
        "heavy_fees": {"yearly_fees_usd": 25000}
    }
    assert sum(rule.points for rule in risk.rules(risk.RiskPolicy())) == 100


def test_scores_are_unchanged_with_broadcast_disabled(payments, configure):
    expected = collect_multiset(risk.score_payments(payments))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert collect_multiset(risk.score_payments(payments)) == expected


def test_rebuilding_rules_version_preserves_other_versions(spark, payments, lakehouse):
    for run_id, version in (("r1", "v1"), ("r2", "v11"), ("r3", "v1")):
        risk.store_risk_scores(
            payments, lakehouse.risk_scores, run_id, risk.RiskPolicy(version)
        )
    stored_df = Table(spark, lakehouse.risk_scores).read()
    assert collect_multiset(stored_df, "rules_version", "run_id") == {
        ("v1", "r3"): 47,
        ("v11", "r2"): 47,
    }
    with pytest.raises(ValueError, match="plain word"):
        risk.RiskPolicy("../v1")


def test_amounts_clustered_below_threshold_fail_benford_test(spark):
    benford_amounts = [f"{10 ** (1 + n / 500):.2f}" for n in range(1000)]
    amounts = {
        "Natural": benford_amounts,
        "Steered": benford_amounts + ["499"] * 200,
        "Small": ["499", "9.99"],
    }
    amounts |= {"Cents": ["0.07"] * 20 + ["0", "-5"], "Refunds": ["-1", None]}
    rows = [
        record(id=f"{name} {n}", payer=name, amount=amount)
        for name in amounts
        for n, amount in enumerate(amounts[name])
    ]
    results = {
        row.manufacturer_key: row
        for row in first_digit_test(make_silver_df(spark, rows)).collect()
    }
    conformity_by_manufacturer = {
        name: (row.payments, row.conformity) for name, row in results.items()
    }
    assert conformity_by_manufacturer == {
        "NATURAL": (1000, "close"),
        "STEERED": (1200, "nonconforming"),
        "SMALL": (2, "within_chance"),
        "CENTS": (20, "nonconforming"),
        "REFUNDS": (0, None),
    }
    assert (results["STEERED"].excess_digit, results["CENTS"].excess_digit) == (4, 7)
    assert sum(row.payments + row.untested_payments for row in results.values()) == len(
        rows
    )


def test_monetary_unit_sample_has_requested_size_and_includes_large_payments(spark):
    small_payments = [record(id=str(n), amount="1") for n in range(500)]
    payments = make_silver_df(
        spark,
        [
            *small_payments,
            record(id="large", amount="500"),
            record(id="refund", amount="-900"),
        ],
    )
    samples = [sample_monetary_units(payments, 10, seed) for seed in "ab"]
    units_a, units_b = (
        dict(sample.select("payment_id", "units").collect()) for sample in samples
    )
    assert units_a["large"] == units_b["large"] == 5
    assert sum(units_a.values()) == sum(units_b.values()) == 10
    assert units_a != units_b
