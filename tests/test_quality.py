"""Tests for the data quality checks and the quality gate."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.quality.checks import (
    CHECK_TYPES,
    evaluate_expectations,
    row_check,
    find_violating_rows,
)
from tallyhouse.quality.gate import GateFailedError, read_results, run_gate
from tallyhouse.sources.tables import MissingTableError, Table
from tests.support import collect_multiset, get_executed_plan, make_df

UNIQUE_CHECK = {"type": "unique", "columns": ["id"]}
NOT_NULL_CHECK = {"type": "not_null", "columns": ["id", "kind"]}
NON_NEGATIVE_CHECK = {"type": "non_negative", "columns": ["amount"], "severity": "warn"}


@pytest.fixture
def rows(spark):
    values = [
        (1, "a", 1.0),
        (1, "b", -1.0),
        (None, None, None),
        (None, None, float("nan")),
        (2, " ", 0.0),
    ]
    return make_df(spark, values, "id int, kind string, amount double")


@pytest.fixture
def gate(spark, rows, lakehouse):
    def run(checks, run_id="r1", table=rows, **options):
        return run_gate(
            spark, "gate", table, checks, lakehouse.check_results, run_id, **options
        )

    return run


def test_each_check_type_reports_expected_result(spark, rows):
    checks = [
        UNIQUE_CHECK,
        {"type": "unique", "columns": ["id", "kind"]},
        NOT_NULL_CHECK,
        NON_NEGATIVE_CHECK,
        {"type": "accepted_values", "columns": ["kind"], "values": ["a", None]},
        {
            "type": "referential",
            "columns": ["id"],
            "parent": make_df(spark, [(1,), (1,), (None,)], "id int"),
        },
        {"type": "row_count_min", "value": 5},
    ]
    assert [
        (result.passed, result.observed, result.detail)
        for result in evaluate_expectations(rows, checks).collect()
    ] == [
        (False, 2, "2 surplus rows on key ['id'] (5 total, 3 distinct)"),
        (False, 1, "1 surplus rows on key ['id', 'kind'] (5 total, 4 distinct)"),
        (False, 2, "2 rows with NULL in ['id', 'kind']"),
        (False, 1, "1 negative values in amount"),
        (False, 2, "2 rows in kind outside accepted values"),
        (False, 1, "1 rows without a parent for ['id']"),
        (True, 5, "row count 5 vs minimum 5"),
    ]


def test_checks_share_single_column_pruned_scan(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    table.write(rows)
    plan = get_executed_plan(
        evaluate_expectations(
            table.read(),
            [UNIQUE_CHECK, NON_NEGATIVE_CHECK, {"type": "row_count_min", "value": 1}],
        )
    )
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<id:int,amount:double>" in plan


def test_failing_gate_persists_results_before_raising(spark, gate, lakehouse):
    with pytest.raises(GateFailedError) as exc_info:
        gate([UNIQUE_CHECK, NON_NEGATIVE_CHECK, NOT_NULL_CHECK])
    assert str(exc_info.value).splitlines() == [
        "2 data quality check(s) failed:",
        "  - [unique] 2 surplus rows on key ['id'] (5 total, 3 distinct)",
        "  - [not_null] 2 rows with NULL in ['id', 'kind']",
    ]
    result_counts = collect_multiset(
        read_results(spark, lakehouse.check_results), "run_id", "gate", "checked_at"
    )
    assert [(*run_key[:2], count) for run_key, count in result_counts.items()] == [
        ("r1", "gate", 3)
    ]


def test_warnings_and_unenforced_errors_never_raise(gate):
    assert len(gate([NON_NEGATIVE_CHECK]).warnings) == 1
    assert gate([UNIQUE_CHECK], enforce=False).summary == "0/1 checks passed"


def test_results_are_appended_once_per_run(spark, gate, lakehouse):
    for run_id in ("r1", "r2", "r2"):
        gate([NON_NEGATIVE_CHECK], run_id, once_per_run=True)
    assert collect_multiset(read_results(spark, lakehouse.check_results), "run_id") == {
        ("r1",): 1,
        ("r2",): 1,
    }


def test_no_results_are_persisted_without_table_or_valid_checks(spark, gate, lakehouse):
    with pytest.raises(MissingTableError):
        gate([UNIQUE_CHECK], table=lakehouse.silver_payments)
    with pytest.raises(ValueError, match="uniqe.*unique"):
        gate([{"type": "uniqe"}])
    with pytest.raises(ValueError, match="eror"):
        gate([{**UNIQUE_CHECK, "severity": "eror"}])
    assert gate([]).results == []
    assert not Table(spark, lakehouse.check_results).exists()


def test_custom_check_type_runs_in_gate_and_reports_violating_rows(gate, rows):
    def build_even_check(expectation):
        return row_check(
            {name: F.col(name) % 2 == 1 for name in expectation["columns"]},
            "odd values",
        )

    checks = [{"type": "even", "columns": ["id"]}, NOT_NULL_CHECK, UNIQUE_CHECK]
    check_types = {**CHECK_TYPES, "even": build_even_check}
    assert (
        gate(checks, enforce=False, check_types=check_types).results[0].detail
        == "2 odd values"
    )
    assert collect_multiset(
        find_violating_rows(rows, checks, check_types),
        "check_no",
        "id",
        "failed_columns",
    ) == {
        (1, 1, "id"): 2,
        (2, None, "id,kind"): 2,
    }
