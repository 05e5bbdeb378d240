"""Tests for the CLI and its settings, using a synthetic publication."""

import json
from pathlib import Path

import pytest

from tallyhouse.analytics.risk import RiskPolicy
from tallyhouse.cli import main
from tallyhouse.datasets import GENERAL, OWNERSHIP
from tallyhouse.plans.gold import get_published_star
from tallyhouse.quality.expectations import GATES
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.settings import Settings
from tallyhouse.sources.tables import Table
from tests import made_up
from tests.made_up import extract_name, make_csv_text, record
from tests.support import collect_multiset

EXAMPLES = sorted((Path(__file__).parents[1] / "examples").glob("*.toml"))


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner for a temporary deployment. It returns the parsed JSON output, or None on failure."""
    made_up.write_files(
        tmp_path / "source", made_up.make_valid_publication(nature="Honoraria")
    )

    def run_command(command_line, extra_settings=""):
        settings_path = tmp_path / "settings.toml"
        settings_path.write_text(
            f"source = '{tmp_path}/source'\nroot = '{tmp_path}/lakehouse'\n{extra_settings}"
        )
        exit_code = main([*command_line.split(), "--settings", str(settings_path)])
        return None if exit_code else json.loads(capsys.readouterr().out)

    return run_command


def test_command_fails_when_refresh_is_rejected(command, caplog):
    assert command("refresh --run-id r1", "peers = ['Nobody']") is None
    assert "Run r1 was rejected" in caplog.text
    assert command("satellites --run-id r1") is None


def test_command_fails_when_stage_input_is_missing(command, caplog):
    assert command("gold --run-id r1") is None
    assert "No table has been stored" in caplog.text


def test_stages_can_run_individually(spark, command, tmp_path, lakehouse):
    ownership_csv = make_csv_text(OWNERSHIP.columns, [record(id="1")])
    made_up.write_files(tmp_path / "source", {extract_name(OWNERSHIP): ownership_csv})
    assert command("land --run-id r1")["files_landed"] == 3
    row_counts = [
        command(f"bronze {code} --run-id r1")["rows_written"]
        for code in ("GNRL", "RSRCH", "OWNRSHP")
    ]
    assert row_counts == [1000, 1000, 1]
    assert command("silver --run-id r1")["rows_out"] == 2000
    assert command("satellites --run-id r1")["rows_written"] == {
        "research_studies": 1000,
        "ownership_interests": 1,
    }
    assert command("gold --run-id r1")["rows_written"]["dim_nature"] == 2
    assert command("gate gate_gold_fact --run-id r1")["summary"] == "3/3 checks passed"
    assert command("serve --run-id r1") is None
    assert all(command(f"gate {gate} --run-id r1") for gate in list(GATES)[:-1])
    strict_gate = "[[gates.gate_gold_fact]]\ntype = 'row_count_min'\nvalue = 5000"
    assert command("gate gate_gold_fact --run-id r1", strict_gate) is None
    assert command("serve --run-id r1", "enforce = false") is None
    assert command("gate gate_gold_fact --run-id r1")
    assert command("gold --entities fact_payment --run-id r1")
    assert command("serve --run-id r1") is None
    assert command("gate gate_gold_fact --run-id r1")
    assert command("serve --run-id r1")
    assert command("silver --run-id r1") is None
    assert command("score --run-id r1")["rows_written"] == 2000

    custom_gate = "[[gates.payers]]\ntype = 'unique'\ncolumns = ['manufacturer_name']"
    assert (
        command(
            f"gate payers --table {lakehouse.silver_of('r1')} --run-id other",
            custom_gate,
        )
        is None
    )

    correction_csv = make_csv_text(
        GENERAL.columns, [record(id="GNRL-0", change="DELETE"), record(id="new")]
    )
    made_up.write_files(
        tmp_path / "source", {extract_name(GENERAL, 2025): correction_csv}
    )
    assert command("land --run-id r2", "program_years = [2025]")["files_landed"] == 1
    assert command("bronze GNRL --append --run-id r2")["rows_written"] == 2

    def get_published_ids():
        star = get_published_star(spark, lakehouse.gold)
        dfs = (star.payments, star.tables["fact_payment"])
        return [
            set(
                collect_multiset(
                    df.where("payment_id in ('GNRL-0', 'new')"), "payment_id"
                )
            )
            for df in dfs
        ]

    assert command("merge --run-id r2", strict_gate) is None
    assert get_published_ids() == [{("GNRL-0",)}] * 2
    assert command("merge --run-id r2")["payments"] == {"deleted": 1, "inserted": 1}
    assert get_published_ids() == [{("new",)}] * 2
    assert command("stream silver")
    assert collect_multiset(Table(spark, lakehouse.high_scrutiny_totals).read()) == {
        ("ZORVEX", 2024, 999, 9990): 1
    }


def test_streaming_ingestion_compaction_and_quality_monitoring(
    spark, command, tmp_path, lakehouse, capsys
):
    for edition in (2, 3):
        late_csv = make_csv_text(GENERAL.columns, [record(id=f"late {edition}")])
        made_up.write_files(
            tmp_path / "source", {extract_name(GENERAL, edition=edition): late_csv}
        )
        assert command(f"land --run-id r{edition}")
        assert command("stream bronze")

    assert main(["compact", lakehouse.bronze_table(GENERAL)]) == 0
    assert json.loads(capsys.readouterr().out)["partitions_compacted"] == 1
    assert command("stream quality")
    assert (
        sum(
            row.row_count
            for row in Table(spark, lakehouse.bronze_monitor).read().collect()
        )
        == 1002
    )


def test_queries_command_lists_all_queries(capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_rejects_invalid_run_id(command):
    with pytest.raises(SystemExit):
        command("land --run-id ../elsewhere")


@pytest.mark.parametrize("mistake", ["enfroce = false", "datasets = ['GENERAL']"])
def test_rejects_unknown_settings(command, mistake):
    with pytest.raises(ValueError, match="unknown settings"):
        command("refresh", mistake)


def test_rejects_settings_without_silver_source(command):
    with pytest.raises(ValueError, match="at least one source"):
        command("refresh", "silver_sources = {}")


@pytest.mark.parametrize("path", EXAMPLES, ids=lambda path: path.stem)
def test_example_settings_are_valid(spark, path):
    settings = Settings.load(path)
    assert settings.lakehouse.silver == f"{settings.root}/silver"
    assert settings.refresh_options(spark).gates.keys() >= settings.gates.keys()
    assert RiskPolicy(**settings.risk).version
