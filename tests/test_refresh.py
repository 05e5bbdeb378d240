"""End-to-end refresh tests on synthetic publications, covering accepted, rejected and interrupted runs."""

from pathlib import Path

import pytest

from tallyhouse.datasets import GENERAL
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.plans.gold import get_published_star
from tallyhouse.plans.landing import LandingScope
from tallyhouse.plans.refresh import STAGES, RefreshOptions, refresh
from tallyhouse.plans.replay import replay
from tallyhouse.quality.gate import read_results
from tallyhouse.sources.tables import MissingTableError, Table
from tests import made_up
from tests.made_up import make_valid_publication
from tests.support import collect_multiset, make_df


@pytest.fixture
def run(spark, lakehouse, tmp_path):
    def run_refresh(run_id, files, on_progress=lambda step: None, **options):
        source = made_up.write_files(tmp_path / run_id, files)
        return refresh(
            spark, source, lakehouse, run_id, RefreshOptions(**options), on_progress
        )

    return run_refresh


def get_stage_statuses(report) -> list[str]:
    return [outcome.status for outcome in report.stages.values()]


def test_silver_is_skipped_unless_both_bronze_gates_pass(spark, lakehouse, run):
    files = make_valid_publication()
    duplicated_files = {
        **files,
        made_up.extract_name(GENERAL, edition=2): files[made_up.extract_name(GENERAL)],
    }
    assert (
        get_stage_statuses(run("r1", duplicated_files))
        == ["succeeded"] * 3 + ["failed", "succeeded"] + ["skipped"] * 4
    )
    assert not Table(spark, lakehouse.silver_of("r1")).exists()
    with pytest.raises(MissingTableError):
        get_published_star(spark, lakehouse.gold)


def test_repeatedly_interrupted_run_executes_each_stage_once(spark, lakehouse, run):
    interrupt_steps = {"landing", "bronze_general_load", "gate_bronze_research"}
    interrupt_steps |= {"silver_payments", "dim_nature", "gate_gold_fact"}
    completed_steps, attempts = [], 0

    def interrupt_once(step):
        completed_steps.append(step)
        if step in interrupt_steps and completed_steps.count(step) == 1:
            raise InterruptedError

    while not interrupt_steps <= set(completed_steps):
        attempts += 1
        with pytest.raises(InterruptedError):
            run("r1", make_valid_publication(), interrupt_once)

    assert attempts >= 5
    assert run("r1", make_valid_publication(), interrupt_once).accepted
    assert sorted(step for step in completed_steps if step in STAGES) == sorted(STAGES)
    assert read_results(spark, lakehouse.check_results).count() == 16
    assert (
        get_published_star(spark, lakehouse.gold).tables["fact_payment"].count() == 2000
    )


def test_trial_run_is_reported_as_subset(spark, lakehouse, run):
    report = run(
        "r1",
        make_valid_publication(),
        head_records=5,
        land_in_place=True,
        enforce=False,
    )
    assert (report.accepted, report.served, report.covers_subset) == (True, True, True)
    assert report.stages["gold_star_schema"].row_count == 10
    assert report.stages["gate_gold_fact"].checks_failed == 1
    assert get_published_star(spark, lakehouse.gold).subset == ["head extracts"]


def test_subset_replaces_full_star_schema_only_on_request(spark, lakehouse, run):
    later_year_csv = made_up.make_csv_text(
        GENERAL.columns, [made_up.record(id="later", payer="Quill")]
    )
    files = {
        **make_valid_publication(),
        made_up.extract_name(GENERAL, 2025): later_year_csv,
    }
    assert run("full", files).served
    subset_options = {
        "head": {"head_records": 5},
        "peers": {"peers": make_df(spark, [("Quill",)], "manufacturer_name string")},
        "year": {"scope": LandingScope(program_years=[2025])},
    }
    for run_id, options in subset_options.items():
        report = run(run_id, files, enforce=False, **options)
        assert (report.accepted, report.covers_subset, report.served) == (
            True,
            True,
            False,
        )
        assert get_published_star(spark, lakehouse.gold).run_id == "full"

    assert run(
        "year", files, enforce=False, replace_full_star=True, **subset_options["year"]
    ).served
    star = get_published_star(spark, lakehouse.gold)
    assert (star.run_id, star.subset, star.payments.count()) == (
        "year",
        ["files in scope"],
        1,
    )


def test_same_size_correction_reaches_gold_and_earlier_run_can_be_replayed(
    spark, lakehouse, run, tmp_path
):
    assert run("r1", make_valid_publication(amount="10.00")).served
    assert run("r2", make_valid_publication(amount="70.00")).served
    assert collect_multiset(
        get_published_star(spark, lakehouse.gold).tables["fact_payment"], "amount_usd"
    ) == {(70,): 2000}

    target = Lakehouse.under(str(tmp_path / "replayed"))
    assert replay(spark, lakehouse, "r1", target).total_usd == 20_000
    with pytest.raises(ValueError, match="apart from the current tables"):
        replay(spark, lakehouse, "r1", lakehouse)
    [archived_file] = Path(lakehouse.landing).glob("_replaced/*GNRL*/1/*.csv")
    archived_file.write_text(archived_file.read_text().replace("10.00", "99.00"))
    with pytest.raises(OSError, match="no longer as the manifest describes"):
        replay(spark, lakehouse, "r1", target)
    archived_file.unlink()
    with pytest.raises(OSError, match="no longer as the manifest describes"):
        replay(spark, lakehouse, "r1", target)
    Path(lakehouse.landing, archived_file.name).unlink()
    with pytest.raises(FileNotFoundError, match="are gone"):
        replay(spark, lakehouse, "r2", target)
