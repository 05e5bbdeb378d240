"""Tests that approximate results match exact values within their stated error bounds."""

from tallyhouse.queries.catalog import QUERIES
from tests.support import connect_duckdb


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_profile_is_exact_except_for_distinct_counts(spark, any_folder):
    connection = connect_duckdb(any_folder)
    profiles = QUERIES["approx_bronze_profile"](spark, any_folder).collect()
    assert len(profiles) == sum(
        len(connection.table(name).columns) - 1
        for name in ("gnrl_payments", "rsrch_payments")
    )
    for table, column, *exact_metrics, approx_distinct in profiles:
        values = [
            value for (value,) in connection.table(table).select(column).fetchall()
        ]
        non_nulls = [value for value in values if value is not None]
        blank_count = sum(not text.strip(" ") for text in non_nulls)
        padded_count = sum(text.strip(" ") not in ("", text) for text in non_nulls)
        assert exact_metrics == [
            len(values),
            len(values) - len(non_nulls),
            blank_count,
            padded_count,
            max(map(len, non_nulls), default=None),
        ]
        assert is_close(approx_distinct, len(set(non_nulls)))
