"""Queries that run the data quality gates without enforcement and diagnose failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.datasets import GENERAL, RESEARCH
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import star
from tallyhouse.quality import diagnostics
from tallyhouse.quality.checks import (
    CHECK_TYPES,
    Expectation,
    Measure,
    evaluate_expectations,
    row_check,
    find_violating_rows,
)
from tallyhouse.quality.expectations import GATES, MINIMUM_ROWS, SILVER_PAYMENTS
from tallyhouse.quality.gate import (
    run_gate_per_load,
    read_results,
    run_gate,
    summarize_gates,
    with_failing_streaks,
)
from tallyhouse.queries import inputs
from tallyhouse.workspace import map_concurrently

BRONZE_GATES = {
    "gate_bronze_general": GENERAL.table,
    "gate_bronze_research": RESEARCH.table,
}


def gate_bronze_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bronze general payments and return the stored results."""
    return _run_gate_and_read_results(
        spark, "gate_bronze_general", inputs.table_path(spark, data_dir, GENERAL.table)
    )


def gate_bronze_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bronze research payments and return the stored results."""
    return _run_gate_and_read_results(
        spark,
        "gate_bronze_research",
        inputs.table_path(spark, data_dir, RESEARCH.table),
    )


def gate_silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the grain, keys and value ranges of silver payments and return the stored results."""
    return _run_gate_and_read_results(
        spark, "gate_silver_payments", inputs.read_latest_payments(spark, data_dir)
    )


def gate_gold_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the keys, grain and row count of the payment fact table and return the stored results."""
    return _run_gate_and_read_results(
        spark,
        "gate_gold_fact",
        star.fact_payment(inputs.read_latest_payments(spark, data_dir)),
    )


def dq_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row for each of the four gates, including the error message it would raise."""
    payments_df = inputs.read_latest_payments(spark, data_dir)
    tables = {
        gate: inputs.table(spark, data_dir, name) for gate, name in BRONZE_GATES.items()
    }
    tables |= {
        "gate_silver_payments": payments_df,
        "gate_gold_fact": star.fact_payment(payments_df),
    }
    return summarize_gates(
        union_by_name(
            evaluate_expectations(tables[gate], GATES[gate]).withColumn(
                "gate", F.lit(gate)
            )
            for gate in GATES
        )
    )


def dq_results_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each bronze load separately and report how many consecutive loads have failed each check."""
    results_path = inputs.new_lakehouse(spark).check_results

    def validate_loads(gate: str) -> int:
        return run_gate_per_load(
            spark,
            gate,
            inputs.table_path(spark, data_dir, BRONZE_GATES[gate]),
            GATES[gate],
            results_path,
        )

    map_concurrently(spark, validate_loads, BRONZE_GATES)
    history_df = with_failing_streaks(read_results(spark, results_path)).replace(
        BRONZE_GATES, subset=["gate"]
    )
    output_cols = [
        "run_id",
        "loaded_at",
        "check_no",
        "check_type",
        "severity",
        "passed",
        "observed",
        "failing_streak",
    ]
    return history_df.select(F.col("gate").alias("table_name"), *output_cols)


def dq_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity per dimension, reporting orphaned fact rows and unused members."""
    tables = inputs.star(spark, data_dir)
    coverage_df = diagnostics.measure_key_coverage(
        tables[star.FACT], star.get_dimension_keys(tables)
    )
    report_df = coverage_df.select(
        "dimension",
        "key_column",
        "orphan_rows",
        "orphan_keys",
        "orphan_usd",
        "unused_members",
    )
    return report_df.withColumn("passed", F.col("orphan_rows") == 0)


def dq_custom_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on order tables, using a composite key, a foreign key check and a custom check type."""
    orders_path = inputs.table_path(spark, data_dir, "orders")
    expectations = {
        "lineitem": [
            {"type": "unique", "columns": ["l_orderkey", "l_linenumber"]},
            {"type": "not_null", "columns": ["l_partkey", "l_suppkey"]},
            {
                "type": "accepted_values",
                "columns": ["l_returnflag"],
                "values": ["A", "N"],
            },
            {
                "type": "referential",
                "columns": ["l_orderkey"],
                "parent": orders_path,
                "parent_columns": ["o_orderkey"],
            },
            {"type": "in_range", "columns": ["l_discount"], "min": 0.0, "max": 0.08},
        ],
        "customer": [
            {
                "type": "non_negative",
                "columns": ["c_acctbal"],
                "severity": "warn",
                "number": 6,
            }
        ],
        "orders": [{"type": "row_count_min", "value": MINIMUM_ROWS, "number": 7}],
    }
    results_path = inputs.new_lakehouse(spark).check_results
    check_types = {**CHECK_TYPES, "in_range": _in_range}

    def validate_table(name: str) -> None:
        table = inputs.table_path(spark, data_dir, name)
        run_gate(
            spark,
            name,
            table,
            expectations[name],
            results_path,
            inputs.RUN_ID,
            enforce=False,
            check_types=check_types,
        )

    map_concurrently(spark, validate_table, expectations)
    return read_results(spark, results_path).selectExpr(
        "check_no",
        "gate as table_name",
        "check_type",
        "columns",
        "severity",
        "passed",
        "observed",
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate payment IDs in bronze as conflicts, duplicate loads or restatements."""
    return diagnostics.find_duplicate_ids(inputs.read_conformed(spark, data_dir))


def dq_violating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver payments that violate each row-level check, with their source files."""
    return find_violating_rows(
        inputs.read_latest_payments(spark, data_dir), SILVER_PAYMENTS
    ).select(
        "check_no",
        "payment_id",
        "check_type",
        "severity",
        "failed_columns",
        "amount_usd",
        "_ingest_run_id",
        "_ingest_source_file",
    )


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze string column for nulls, blanks, padding, length and approximate cardinality."""
    return union_by_name(
        diagnostics.profile_text_columns(inputs.table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in BRONZE_GATES.values()
    )


def _in_range(expectation: Expectation) -> Measure:
    """Check that values are between ``min`` and ``max``. Nulls pass; NaN fails because it sorts above all numbers."""
    min_value = expectation["min"]
    max_value = expectation["max"]
    violations = {
        name: ~F.col(name).between(min_value, max_value)
        for name in expectation["columns"]
    }
    return row_check(violations, f"values outside {min_value} to {max_value}")


def _run_gate_and_read_results(
    spark: SparkSession, gate: str, table: str | DataFrame
) -> DataFrame:
    results_path = inputs.new_lakehouse(spark).check_results
    run_gate(
        spark, gate, table, GATES[gate], results_path, inputs.RUN_ID, enforce=False
    )
    output_cols = [
        "run_id",
        "check_no",
        "check_type",
        "columns",
        "severity",
        "passed",
        "observed",
        "detail",
    ]
    return read_results(spark, results_path).select(output_cols)
