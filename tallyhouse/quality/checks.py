"""Data quality check types and single-pass evaluation of expectations against a table.

An expectation is a plain mapping::

    {"type": "unique", "columns": ["payment_id"], "severity": "error"}

Its severity defaults to ``error``, and its ``number`` in the results defaults to its position in the list.
A check type is a function that converts an expectation to a ``Measure``. To add one, pass
``check_types={**CHECK_TYPES, "name": function}`` wherever expectations are evaluated.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.tables import Table

ERROR = "error"
WARN = "warn"
RESULT_FIELDS = "check_no int, check_type string, columns string, severity string, passed boolean, observed bigint, detail string"

Expectation = Mapping[str, Any]


@dataclass(frozen=True)
class Measure:
    """A check defined as aggregate expressions over a table.

    Row-level checks also provide ``faults``, which maps each column to its violation condition.
    ``prepare`` adds any columns that the check needs without dropping rows.
    """

    observed: Column
    passed: Column
    detail: Column
    faults: Mapping[str, Column] = field(default_factory=dict)
    prepare: Callable[[DataFrame], DataFrame] | None = None


CheckTypes = Mapping[str, Callable[[Expectation], Measure]]


def row_check(violations: Mapping[str, Column], description: str) -> Measure:
    """Build a check that no row matches a violation condition. Its detail is the count followed by ``description``."""
    observed = F.count_if(reduce(operator.or_, violations.values()))
    return Measure(
        observed,
        observed == 0,
        F.format_string("%d %s", observed, F.lit(description)),
        violations,
    )


def not_null(expectation: Expectation) -> Measure:
    """Check that ``columns`` contain no nulls. Blank strings pass."""
    columns = list(expectation["columns"])
    return row_check(
        {name: F.col(name).isNull() for name in columns}, f"rows with NULL in {columns}"
    )


def non_negative(expectation: Expectation) -> Measure:
    """Check that ``columns`` contain no negative values. Nulls pass."""
    columns = expectation["columns"]
    return row_check(
        {name: F.col(name) < 0 for name in columns},
        f"negative values in {','.join(columns)}",
    )


def accepted_values(expectation: Expectation) -> Measure:
    """Check that ``columns`` contain only the listed ``values``. Nulls pass."""
    columns = expectation["columns"]
    values = [value for value in expectation["values"] if value is not None]
    violations = {
        name: F.col(name).isNotNull() & ~F.col(name).isin(values) for name in columns
    }
    return row_check(violations, f"rows in {','.join(columns)} outside accepted values")


def referential(expectation: Expectation) -> Measure:
    """Check that each key exists in ``parent_columns`` of ``parent`` (a table path or DataFrame). Keys with nulls pass."""
    columns = list(expectation["columns"])
    parent_columns = expectation.get("parent_columns", columns)
    match_col = f"_found_{uuid.uuid4().hex}"

    def join_parent_keys(df: DataFrame) -> DataFrame:
        parent = expectation["parent"]
        parent_df = (
            Table(df.sparkSession, parent).read() if isinstance(parent, str) else parent
        )
        keys_df = parent_df.select(*parent_columns).toDF(*columns).distinct()
        return lookup(df, keys_df.withColumn(match_col, F.lit(True)), columns)

    is_orphan = reduce(
        operator.and_,
        [F.col(name).isNotNull() for name in columns],
        F.col(match_col).isNull(),
    )
    spec = row_check(
        dict.fromkeys(columns, is_orphan), f"rows without a parent for {columns}"
    )
    return replace(spec, prepare=join_parent_keys)


def unique(expectation: Expectation) -> Measure:
    """Check that ``columns`` form a unique key, treating nulls as equal. The observed value is the surplus row count."""
    columns = list(expectation["columns"])
    n_rows = F.count("*")
    n_keys = F.count_distinct(F.struct(*columns))
    if len(columns) == 1:
        # Counting the column without wrapping it in a struct lets Spark reuse the existing partitioning.
        n_keys = F.count_distinct(*columns) + (F.count(*columns) < n_rows).cast(
            "bigint"
        )
    template = "%d surplus rows on key %s (%d total, %d distinct)"
    return Measure(
        n_rows - n_keys,
        n_rows == n_keys,
        F.format_string(template, n_rows - n_keys, F.lit(str(columns)), n_rows, n_keys),
    )


def row_count_min(expectation: Expectation) -> Measure:
    """Check that the table has at least ``value`` rows. The observed value is the row count."""
    n_rows = F.count("*")
    minimum = F.lit(int(expectation["value"]))
    return Measure(
        n_rows,
        n_rows >= minimum,
        F.format_string("row count %d vs minimum %d", n_rows, minimum),
    )


CHECK_TYPES: CheckTypes = {
    check.__name__: check
    for check in (
        not_null,
        non_negative,
        accepted_values,
        referential,
        unique,
        row_count_min,
    )
}


def evaluate_expectations(
    df: DataFrame,
    expectations: Sequence[Expectation],
    check_types: CheckTypes = CHECK_TYPES,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row of ``rows_checked`` and ``RESULT_FIELDS`` per expectation, computed in a single aggregation.

    If ``by`` is given, each group is checked separately. ``also`` lists additional aggregates to include.
    """
    prepared_df, specs = _prepare_checks(df, expectations, check_types)
    results = [
        F.struct(
            *_check_metadata_columns(check_no, expectation),
            spec.passed,
            spec.observed,
            spec.detail,
        ).cast(f"struct<{RESULT_FIELDS}>")
        for check_no, (expectation, spec) in enumerate(
            zip(expectations, specs, strict=True), start=1
        )
    ]
    results_array = (
        F.array(*results).cast(f"array<struct<{RESULT_FIELDS}>>").alias("_results")
    )
    aggregated_df = prepared_df.groupBy(*by).agg(
        F.count("*").alias("rows_checked"), results_array, *also
    )
    return aggregated_df.select("*", F.inline("_results")).drop("_results")


def find_violating_rows(
    df: DataFrame,
    expectations: Sequence[Expectation],
    check_types: CheckTypes = CHECK_TYPES,
) -> DataFrame:
    """Return each row once per row-level check it fails, with the check metadata and ``failed_columns``."""
    prepared_df, specs = _prepare_checks(df, expectations, check_types)
    results = [
        F.struct(
            *_check_metadata_columns(check_no, expectation),
            F.concat_ws(
                ",", *[F.when(cond, name) for name, cond in spec.faults.items()]
            ).alias("failed_columns"),
        )
        for check_no, (expectation, spec) in enumerate(
            zip(expectations, specs, strict=True), start=1
        )
    ]
    has_violation = reduce(
        operator.or_,
        [cond for spec in specs for cond in spec.faults.values()],
        F.lit(False),
    )
    results_df = prepared_df.where(has_violation).select(
        *df.columns, F.inline(F.array(*results))
    )
    return results_df.where(F.col("failed_columns") != "")


def _prepare_checks(
    df: DataFrame, expectations: Sequence[Expectation], check_types: CheckTypes
) -> tuple[DataFrame, list[Measure]]:
    unknown_types = {
        expectation["type"] for expectation in expectations
    } - check_types.keys()
    if unknown_types:
        raise ValueError(
            f"No check type is called {sorted(unknown_types)}; there are {sorted(check_types)}"
        )
    unknown_severities = {
        expectation.get("severity") or ERROR for expectation in expectations
    } - {ERROR, WARN}
    if unknown_severities:
        raise ValueError(
            f"A check of severity {sorted(unknown_severities)} would never be enforced; use {ERROR} or {WARN}"
        )
    specs = [
        check_types[expectation["type"]](expectation) for expectation in expectations
    ]
    for spec in specs:
        df = spec.prepare(df) if spec.prepare else df
    return df, specs


def _check_metadata_columns(check_no: int, expectation: Expectation) -> list[Column]:
    return [
        F.lit(expectation.get("number", check_no)).alias("check_no"),
        F.lit(expectation["type"]).alias("check_type"),
        F.lit(",".join(expectation.get("columns") or "-")).alias("columns"),
        F.lit(expectation.get("severity") or ERROR).alias("severity"),
    ]
