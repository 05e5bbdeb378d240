"""Edge-case tests for audit rules and reports, using synthetic payments and hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from tallyhouse.analytics import audit, entities
from tallyhouse.datasets import INVESTIGATOR_COLUMNS, OWNERSHIP, PAYER_ID, RESEARCH
from tallyhouse.plans import silver, star, versions
from tallyhouse.plans.ownership import get_current_interests
from tests.made_up import make_bronze_df, make_conformed_df, record, make_silver_df
from tests.support import make_df

BASE_DATE = date(2025, 1, 1)


def format_offset_date(days: int) -> str:
    return f"{BASE_DATE + timedelta(days):%m/%d/%Y}"


def rows(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


@pytest.fixture
def paid(spark):
    """Provide a factory for silver DataFrames that assigns sequential payment IDs starting at 1."""
    return lambda *payments: make_silver_df(
        spark, [record(id=str(n), **payment) for n, payment in enumerate(payments, 1)]
    )


@pytest.fixture
def history(spark):
    return lambda *records: silver.cleanse(make_conformed_df(spark, records))


def make_honorarium_row(amount, days=0, **values) -> dict:
    return {
        "nature": "Honoraria",
        "amount": str(amount),
        "date": format_offset_date(days),
        **values,
    }


def test_flags_duplicate_within_three_days_of_previous_payment(paid):
    payments_df = paid(
        make_honorarium_row(5, 0),
        make_honorarium_row(5, 3),
        make_honorarium_row(5, 7),
        make_honorarium_row(5, 7),
        make_honorarium_row(5.01, 7),
        *[make_honorarium_row(5, 7, person=None)] * 2,
    )
    assert rows(
        audit.find_duplicate_payments(payments_df),
        "payment_id",
        "previous_payment_id",
        "days_apart",
    ) == [
        ("2", "1", 3),
        ("4", "3", 0),
    ]


def test_matches_fees_to_research_payments_within_ninety_days(spark, paid):
    fees_df = paid(
        make_honorarium_row(1, -91),
        make_honorarium_row(1, -90),
        make_honorarium_row(1, 90),
        make_honorarium_row(1, 101),
        make_honorarium_row(1, 0, payer="Quill"),
    )
    duplicate_investigators = dict.fromkeys(INVESTIGATOR_COLUMNS[:2], "1")
    grants = [
        record(
            id=f"grant {days}",
            date=format_offset_date(days),
            amount="100",
            **duplicate_investigators,
        )
        for days in (0, 10)
    ]
    studies_df = silver.payments_with_study(
        {silver.BronzeSource("", "RESEARCH"): make_bronze_df(spark, grants, RESEARCH)}
    )
    columns = "payment_id", "research_payments", "research_usd", "nearest_days"
    assert rows(audit.find_investigator_fees(fees_df, studies_df), *columns) == [
        ("2", 1, 100, 90),
        ("3", 2, 200, 80),
    ]


def test_peak_spend_uses_thirty_day_window_and_picks_earliest_on_tie(paid):
    within_window = (
        make_honorarium_row(10, -10),
        make_honorarium_row(20, 19),
        make_honorarium_row(30, 200),
    )
    outside_window = (
        make_honorarium_row(10, -10, person="2"),
        make_honorarium_row(20, 20, person="2"),
        make_honorarium_row(-50, 20, person="2"),
    )
    columns = (
        "recipient_key",
        "period_end",
        "period_payments",
        "period_usd",
        "total_usd",
    )
    assert rows(
        audit.find_peak_spend_periods(paid(*within_window, *outside_window)), *columns
    ) == [
        ("PHYS:1", date(2025, 1, 20), 2, 30, 60),
        ("PHYS:2", date(2025, 1, 21), 1, 20, 30),
    ]


def test_outlier_must_exceed_upper_iqr_fence_with_at_least_ten_peers(paid):
    # With ten peers, Q1 and Q3 are the third and eighth totals, so the upper fence is 80 + 1.5 * (80 - 30) = 155.
    baseline_totals = [10, 20, 30, 40, 50, 60, 70, 80]
    totals = {
        "Heart": [*baseline_totals, 155, 155.01],
        "Eyes": [*baseline_totals, 9000],
    }
    payments_df = paid(
        *(
            make_honorarium_row(usd, person=f"{specialty} {usd}", specialty=specialty)
            for specialty in totals
            for usd in totals[specialty]
        )
    )
    outliers_df = audit.find_specialty_outliers(
        payments_df, star.dim_recipient(payments_df)
    )
    assert rows(outliers_df, "recipient_key", "peers", "q1_usd", "q3_usd") == [
        ("PHYS:Heart 155.01", 10, 30, 80)
    ]


def test_flags_round_amounts_and_month_and_quarter_ends(paid):
    payments_df = paid(
        make_honorarium_row(200, date="02/29/2024"),
        make_honorarium_row(100, date="02/28/2024"),
        make_honorarium_row(150, -1),
        make_honorarium_row(100.01, 0),
    )
    columns = (
        "payment_id",
        "is_round",
        "is_month_end",
        "is_quarter_end",
        "manufacturer_rate",
    )
    assert rows(audit.find_round_or_month_end_payments(payments_df), *columns) == [
        ("1", True, True, False, 0.25),
        ("2", True, False, False, 0.25),
        ("3", False, True, True, 0.25),
    ]


def test_tied_ownership_rows_are_evaluated_individually_without_join_fanout(
    spark, paid
):
    ownership_rows = [
        *(
            record(2, id="tied", value_of_interest="7"),
            record(2, id="tied", value_of_interest="99", change="DELETE"),
        ),
        *(
            record(1, id="lowered", value_of_interest="50"),
            record(2, id="lowered", value_of_interest="3"),
        ),
        *(
            record(1, id="sold", value_of_interest="80"),
            record(2, id="sold", change="DELETE"),
        ),
        record(2, id=None, value_of_interest="90"),
    ]
    interests_df = get_current_interests(
        make_bronze_df(
            spark,
            [row | {"physician_profile_id": " 1"} for row in ownership_rows],
            OWNERSHIP,
        )
    )
    owners_df = audit.find_payments_to_owners(
        paid(
            make_honorarium_row(10),
            make_honorarium_row(20),
            make_honorarium_row(40, year="2025"),
        ),
        interests_df,
    )
    assert rows(owners_df, "*") == [("PHYS:1", "ZORVEX", 2024, 2, 7, 2, 30)]


def test_snapshot_includes_only_rows_ingested_strictly_before_cutoff(history):
    cutoff = datetime(2026, 1, 2)
    history_df = history(
        record(id="just in", _ingest_timestamp=cutoff - timedelta(microseconds=1)),
        record(2, id="just out"),
        *(record(1, id="raised"), record(2, id="raised", amount="11")),
        *(record(1, id="respelled"), record(2, id="respelled", payer="ZORVEX LLC")),
        *(record(1, id="gone"), record(3, id="gone", change="DELETE")),
        *(record(1, id="back", change="DELETE"), record(3, id="back")),
    )
    assert rows(
        versions.snapshot_as_of(history_df, cutoff),
        "payment_id",
        "amount_usd",
        "status_now",
        "amount_now_usd",
    ) == [
        ("gone", 10, "deleted", None),
        ("just in", 10, "same", 10),
        ("raised", 10, "restated", 11),
        ("respelled", 10, "same", 10),
    ]


def test_roll_forward_and_reconciliation_totals_match(history):
    history_df = history(
        *(record(1, id="a", amount="10"), record(2, id="a", amount="15")),
        *(
            record(1, id="b", amount="20"),
            record(3, id="b", amount="20", change="DELETE"),
        ),
        record(3, id="c", amount="1"),
    )
    assert rows(versions.roll_forward(history_df), "*") == [
        (date(2026, 1, 1), 2, 0, 0, 30, 2, 30),
        (date(2026, 1, 2), 0, 1, 0, 5, 2, 35),
        (date(2026, 1, 3), 1, 0, 1, -19, 2, 16),
    ]
    assert rows(versions.reconcile_versions(history_df), "*")[0] == (
        "GENERAL",
        5,
        2,
        1,
        2,
        3,
        66,
        30,
        20,
        16,
    )


def test_corporate_families_use_latest_entry_and_resolve_cycles_to_min_name(
    spark, paid
):
    parent_links = [
        ("A Inc", "Old"),
        ("a", "B"),
        ("B", "Top"),
        ("X", "Z"),
        ("Z", "Y"),
        ("Y", "Z"),
    ]
    entries = [(entry_id, *link) for entry_id, link in enumerate(parent_links)]
    crosswalk_df = make_df(
        spark, entries, "entry_id long, manufacturer_name string, parent_name string"
    )
    payments_df = paid(
        make_honorarium_row(1, payer="A"),
        make_honorarium_row(2, payer="Top"),
        make_honorarium_row(4, payer="X"),
    )
    assert rows(
        entities.resolve_corporate_families(payments_df, crosswalk_df), "*"
    ) == [
        ("A", "TOP", 2, False, 1, 3),
        ("TOP", "TOP", 0, False, 2, 3),
        ("X", "Y", 2, True, 4, 4),
    ]


def test_transposition_has_edit_distance_two_and_shared_ids_link_entities(paid):
    name_id_pairs = [
        ("Zorvex", "1"),
        ("Zorvex", "2"),
        ("Zrovex", "1"),
        ("Renamed", "2"),
        ("Zorvexpro", None),
    ]
    payments_df = paid(
        *(
            make_honorarium_row(1, payer=name, **{PAYER_ID: payer_id})
            for name, payer_id in name_id_pairs
        )
    )
    assert rows(entities.find_similar_names(payments_df), "*") == [
        ("ZORVEX", "ZROVEX", 2, 2, 1, True)
    ]
    assert rows(
        entities.resolve_manufacturer_entities(payments_df),
        "manufacturer_key",
        "entity_key",
        "entity_ids",
    ) == [
        ("RENAMED", "ZORVEX", 2),
        ("ZORVEX", "ZORVEX", 2),
        ("ZORVEXPRO", "ZORVEXPRO", 0),
        ("ZROVEX", "ZORVEX", 2),
    ]
