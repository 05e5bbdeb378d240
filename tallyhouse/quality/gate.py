"""Data quality gates: validate a table and persist the results for auditing before enforcing them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name
from tallyhouse.quality.checks import (
    CHECK_TYPES,
    ERROR,
    RESULT_FIELDS,
    WARN,
    CheckTypes,
    Expectation,
    evaluate_expectations,
)
from tallyhouse.sources.reports import create_report_df
from tallyhouse.sources.tables import Table

log = logging.getLogger(__name__)

RESULTS_SCHEMA = f"""
    run_id string, gate string, {RESULT_FIELDS}, rows_checked bigint, checked_at timestamp, loaded_at timestamp_ntz
"""
SUMMARY_SCHEMA = """
    gate string, checks_total bigint, checks_passed bigint, checks_failed bigint,
    errors string, warnings string, summary string, failure_message string
"""


@dataclass(frozen=True)
class GateReport:
    """A gate's results, one row per check in declared order."""

    gate: str
    results: Sequence[Row]

    @property
    def rows_checked(self) -> int | None:
        return self.results[0].rows_checked if self.results else None

    @property
    def checks_passed(self) -> int:
        return len(self.results) - self.checks_failed

    @property
    def checks_failed(self) -> int:
        return sum(not result.passed for result in self.results)

    @property
    def errors(self) -> list[Row]:
        return self._failed(ERROR)

    @property
    def warnings(self) -> list[Row]:
        return self._failed(WARN)

    @property
    def summary(self) -> str:
        return f"{self.checks_passed}/{len(self.results)} checks passed"

    @property
    def failure_message(self) -> str | None:
        """The exception message for an enforced gate, or None if no error-severity check failed."""
        heading = f"{len(self.errors)} data quality check(s) failed:"
        items = [f"  - [{error.check_type}] {error.detail}" for error in self.errors]
        return "\n".join([heading, *items]) if items else None

    def _failed(self, severity: str) -> list[Row]:
        return [
            result
            for result in self.results
            if result.severity == severity and not result.passed
        ]


class GateFailedError(RuntimeError):
    """Raised when an enforced gate fails an error-severity check, after its results have been persisted."""

    def __init__(self, report: GateReport):
        super().__init__(report.failure_message)
        self.report = report


def run_gate(
    spark: SparkSession,
    gate: str,
    table: str | DataFrame,
    expectations: Sequence[Expectation],
    results_path: str,
    run_id: str,
    enforce: bool = True,
    check_types: CheckTypes = CHECK_TYPES,
    once_per_run: bool = False,
) -> GateReport:
    """Validate a stored table or a DataFrame and append the results to the results table.

    With ``once_per_run``, the append is idempotent: it is skipped if an earlier attempt of this run wrote the results.
    """
    df = Table(spark, table).read() if isinstance(table, str) else table
    if not expectations:
        log.warning("Gate %s has no checks, so it lets everything through", gate)
        return GateReport(gate, [])
    results = evaluate_expectations(df, expectations, check_types)
    report = GateReport(gate, results.collect())

    target = Table(spark, results_path)
    label = f"{run_id}/{gate}"
    if not (once_per_run and target.has_label(label)):
        report_df = create_report_df(spark, report.results, results.schema).coalesce(1)
        target.append(
            target.draft(
                _with_gate_metadata(
                    report_df.select(F.lit(run_id).alias("run_id"), "*"), gate
                )
            ),
            label=label,
        )

    log.info("Gate %s of run %s: %s", gate, run_id, report.summary)
    for failure in (*report.errors, *report.warnings):
        log.warning(
            "Gate %s, check %d (%s): %s",
            gate,
            failure.check_no,
            failure.severity,
            failure.detail,
        )
    if enforce and report.errors:
        raise GateFailedError(report)
    return report


def run_gate_per_load(
    spark: SparkSession,
    gate: str,
    table_path: str,
    expectations: Sequence[Expectation],
    results_path: str,
) -> int:
    """Validate each load of a bronze table separately in one pass and return the number of results appended."""
    bronze_df = (
        Table(spark, table_path).read().withColumn("run_id", F.col("_ingest_run_id"))
    )
    results = evaluate_expectations(
        bronze_df,
        expectations,
        by=["run_id"],
        also=[F.min("_ingest_timestamp").alias("loaded_at")],
    )
    if not expectations or bronze_df.isEmpty():
        return 0
    return (
        Table(spark, results_path)
        .write(_with_gate_metadata(results, gate), mode="append")
        .rows
    )


def read_results(spark: SparkSession, results_path: str) -> DataFrame:
    """Read the results table (empty if no gate has run). ``loaded_at`` is only set for per-load results."""
    table = Table(spark, results_path)
    empty_df = create_report_df(spark, [], RESULTS_SCHEMA)
    return union_by_name([empty_df, table.read()]) if table.exists() else empty_df


def summarize_gates(results: DataFrame) -> DataFrame:
    """Summarize one run's results by ``gate``. The input has one row per declared check, so it is safe to collect."""
    sorted_results = sorted(
        results.collect(), key=lambda result: (result.gate, result.check_no)
    )
    reports = [
        GateReport(gate, list(rows))
        for gate, rows in groupby(sorted_results, lambda result: result.gate)
    ]
    rows = [
        (
            report.gate,
            len(report.results),
            report.checks_passed,
            report.checks_failed,
            "; ".join(error.detail for error in report.errors) or None,
            "; ".join(warning.detail for warning in report.warnings) or None,
            report.summary,
            report.failure_message,
        )
        for report in reports
    ]
    return create_report_df(results.sparkSession, rows, SUMMARY_SCHEMA)


def with_failing_streaks(results: DataFrame) -> DataFrame:
    """Add ``failing_streak``: the number of consecutive loads, ending with this one, that failed the check."""
    window = Window.partitionBy("gate", "check_no").orderBy("loaded_at", "run_id")
    numbered = results.withColumn(
        "_load_no", F.row_number().over(window).cast("bigint")
    )
    last_passed_load = F.max(
        F.when(F.col("passed"), F.col("_load_no")).otherwise(0)
    ).over(window)
    return numbered.withColumn(
        "failing_streak", F.col("_load_no") - last_passed_load
    ).drop("_load_no")


def _with_gate_metadata(results: DataFrame, gate: str) -> DataFrame:
    return results.withColumns(
        {"gate": F.lit(gate), "checked_at": F.current_timestamp()}
    )
